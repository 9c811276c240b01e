import random
from hashlib import sha256

import numpy as np
import pytest
from brute_force import remove_repeated_spans
from corpus_builder import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_texts,
    with_conflicting_columns,
)
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.llm import jobs
from tillflow.llm.difference_cover import build_suffix_array
from tillflow.llm.repeats import remove_repeated_substrings
from tillflow.llm.suffix_buckets import WindowPartitioner
from tillflow.llm.tasks import configure_workers


def assert_matches_brute_force(
    spark, texts: dict, min_length: int, **size_options
) -> None:
    rows = remove_repeated_substrings(
        documents(spark, texts), min_length, **size_options
    ).collect()
    actual = {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in rows
    }
    assert actual == remove_repeated_spans(texts, min_length)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 255, 2**30]), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_handles_edge_case_long_and_overlapping_texts(spark):
    passage = generate_prose(1)[:100]
    long_text = generate_prose(2, 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage[:60],
        passage[60:],
        passage,
        f"<{passage[:99]}>",
        f"<{passage}>",
        long_text,
        long_text[7:] * 2,
    ]
    assert_matches_brute_force(
        spark, {n - 3: text for n, text in enumerate(texts)}, 100
    )


@pytest.mark.parametrize("length", [1, 9, 30])
def test_split_buckets_and_small_blocks_match_brute_force(
    spark, as_on_a_cluster, length
):
    rng = random.Random(length)
    motifs = ["".join(rng.choices("abé", k=rng.randint(1, 40))) for _ in range(12)]
    texts = {
        doc_id: "".join(rng.choices(motifs, k=rng.randint(0, 8)))
        for doc_id in rng.sample(range(999), 60)
    }
    assert_matches_brute_force(spark, texts, length, bucket_copies=12, block_bytes=2000)


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    configure_workers(spark)
    data_col = (
        F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit(generate_prose(1, 40)))
        .cast("binary")
        .alias("data")
    )
    chunks_df = spark.range(2000).select(
        F.col("id").alias("doc_id"),
        *map(F.expr, ["0L text_hash", "0L start"]),
        data_col,
    )
    bucketed_df = WindowPartitioner(
        window=100, anchor=32, bucket_copies=50, block_bytes=10**5, seed=0
    ).deal(chunks_df, 10**6)
    documents_per_bucket = bucketed_df.groupBy("bucket").agg(
        F.count_distinct("doc_id").alias("documents")
    )
    assert 0 < documents_per_bucket.agg(F.max("documents")).first()[0] <= 200


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [
        (None, "abcde"),
        (1, "abcde"),
        (1, "abcde"),
        (2, "ébcdè"),
        (3, "©bcdé!"),
        (4, "wxyz1"),
        (4, "wxyz2"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "cut", "spans", "text_hash", "kept_text"
    )
    result = (
        remove_repeated_substrings(docs_df, 4)
        .orderBy("doc_id", F.length("kept_text"))
        .collect()
    )
    assert [row.kept_text for row in result[:5]] == ["", "abcde", "abcde", "ébcdè", "!"]
    assert result[4].kept_bytes == b"\xc2\xa9!"
    assert [len(row.kept_text) for row in result[5:]] == [1, 5]
    assert {
        row[name]
        for row in result
        for name in ("row", "cut", "spans", "text_hash", "odd.name")
    } == {"extra"}


def test_handles_empty_input_and_texts_below_min_length(spark):
    assert_matches_brute_force(spark, {}, 100)
    assert_matches_brute_force(spark, {1: "short", 2: "short", 3: None}, 100)


def test_suffix_array_dedup_matches_brute_force_on_sample(spark, sample_dir):
    texts = read_stored_texts(sample_dir)
    byte_sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            byte_sizes[doc_id],
            byte_sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in remove_repeated_spans(texts, 100).items()
    ]
    assert (
        sorted(map(tuple, jobs.suffix_array_dedup(spark, sample_dir).collect()))
        == expected
    )
