import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from awkward_shop import build_edge_case_shop
from shop_builder import ShopBuilder

from tillflow.folders import cleanup_scratch
from tillflow.session import build_session, overridden
from tillflow.sources.topics import COMPRESSION_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        COMPRESSION_SETTING: "none",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tillflow tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    cleanup_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing one week of sample shop data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return build_edge_case_shop(tmp_path_factory.mktemp("awkward")).dir


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_shop_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop(spark, tmp_path) -> Iterator[ShopBuilder]:
    """Yield a shop with one row per dimension and no facts. The data is tiny, so use few shuffle partitions."""
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield ShopBuilder(tmp_path / "shop").with_dimensions()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")
