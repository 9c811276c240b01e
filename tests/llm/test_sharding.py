from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from corpus_builder import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    generate_prose,
    read_stored_texts,
    with_conflicting_columns,
)
from pyspark.sql import functions as F

from tillflow.llm import jobs
from tillflow.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_fisher_yates_permutations_are_uniformly_distributed(spark):
    counts = (
        spark.range(12_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")).alias("deck"))
        .count()
        .collect()
    )
    assert [sorted(permutation) for permutation, _ in counts] == [[0, 1, 2, 3]] * 24
    # 49.7 is the 99.9th percentile of the chi-square distribution with 23 degrees of freedom.
    assert sum((count - 500) ** 2 / 500 for _, count in counts) < 49.7


def test_shuffle_order_is_random_seeded_and_independent_of_partitioning(
    spark, as_on_a_cluster
):
    def get_shuffled_ids(num_partitions: int, seed: int) -> list[int]:
        docs_df = spark.range(1003, numPartitions=num_partitions).selectExpr(
            "id AS doc_id", "'same' AS text"
        )
        shuffled_df = shuffle_into_shards(docs_df, 8, seed, bucket_rows=40)
        assert "Python" not in physical_plan(shuffled_df)
        rows = shuffled_df.collect()
        assert_balanced_and_contiguous(rows, 8)
        return [
            row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]

    baseline_ids = get_shuffled_ids(1, seed=0)
    assert baseline_ids == get_shuffled_ids(7, seed=0) != get_shuffled_ids(7, seed=1)
    assert (
        sorted(baseline_ids) == list(range(1003))
        and abs(np.corrcoef(baseline_ids, range(1003))[0, 1]) < 0.1
    )


def test_shuffle_preserves_edge_case_rows_and_spreads_duplicates_across_shards(
    spark, output
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000), *["x"] * 100]),
        *[(7, "again")] * 50,
        (None, "a"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "bucket", "draw", "record", "count", "slot"
    )
    shuffled_rows = shuffle_into_shards(docs_df, 4, bucket_rows=10).collect()
    assert Counter((row.doc_id, row.text) for row in shuffled_rows) == Counter(rows)
    assert {row.shard for row in shuffled_rows if row.text == "again"} == {0, 1, 2, 3}
    assert {
        row[name]
        for row in shuffled_rows
        for name in ("bucket", "draw", "record", "odd.name")
    } == {"extra"}
    assert_balanced_and_contiguous(shuffled_rows, 4)


@pytest.mark.parametrize("count", [0, 3])
def test_write_shards_handles_fewer_rows_than_shards(spark, output, count):
    written_rows = write_shards(
        documents(spark, dict.fromkeys(range(count))), output, 8
    ).collect()
    assert len(written_rows) == count
    assert_balanced_and_contiguous(written_rows, 8)


def test_sample_shard_files_are_sorted_by_slot(
    spark, as_on_a_cluster, sample_dir, output
):
    manifest_rows = jobs.shuffled_shards(spark, sample_dir, output).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in read_stored_texts(sample_dir).items()
    ]
    assert sorted(row[:3] for row in manifest_rows) == sorted(expected)
    assert_balanced_and_contiguous(manifest_rows, jobs.NUM_SHARDS)
    for shard in range(jobs.NUM_SHARDS):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(sum(row.shard == shard for row in manifest_rows)))
