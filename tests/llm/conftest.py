import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillflow.llm.word_cache import DEFAULT_TOKENIZER
from tillflow.operators.sequences import MIN_SLICE_ROWS_SETTING
from tillflow.session import overridden


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster-scale execution: disable auto-broadcast joins and partition coalescing, and split hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        MIN_SLICE_ROWS_SETTING: "1",
    }
    with overridden(spark, settings):
        yield
