import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from brute_force import cluster_fingerprints, find_connected_components, compute_simhash
from corpus_builder import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_texts,
    with_conflicting_columns,
)

from tillflow.llm import jobs
from tillflow.llm.near_duplicates import (
    covering_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
    shingle_simhash,
    find_spanning_edges,
)


def test_shingle_simhash_matches_reference():
    for text in [*EDGE_CASE_TEXTS, "a b c", "a b c d", generate_prose(1, 40_000)]:
        assert shingle_simhash((text or "").encode(), 3) % 2**64 == compute_simhash(
            text
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_covering_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in (0, covering_masks(0, radius)[-1]):
        masks, free_bits = covering_masks(fixed_mask, radius), [
            1 << bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("bucket_size", [8, 1000])
def test_spanning_edges_give_same_components_as_brute_force(
    spark, as_on_a_cluster, bucket_size
):
    rng = random.Random(2)
    centers = [0, -1, rng.getrandbits(63)]
    fingerprints = {
        rng.choice(centers) ^ sum(1 << bit for bit in rng.sample(range(63), n % 6))
        for n in range(400)
    }
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)})),
        2,
        bucket_size,
    ).collect()
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        {fp: fp for fp in fingerprints}, 2
    )


def test_clustering_handles_null_blank_and_duplicate_rows(spark):
    rows = [
        (5, None),
        (3, " "),
        (9, "A b"),
        (9, "A b"),
        (7, "a\nB"),
        (None, "a b"),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component", "leader"
    )
    assignment_counts = Counter(
        (row.doc_id, row.component_id)
        for row in cluster_near_duplicates(docs_df).collect()
    )
    assert assignment_counts == {
        (5, 3): 1,
        (3, 3): 1,
        (9, 7): 2,
        (7, 7): 1,
        (None, 7): 1,
        (None, None): 1,
    }


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    texts = [
        (4, generate_prose(1, 3000)),
        (2, generate_prose(1, 3000) + " more"),
        (8, generate_prose(2)),
        (8, generate_prose(2)),
        (9, generate_prose(2)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "leader")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        sorted(row.doc_id for row in deduplicated_df.collect()),
        deduplicated_df.columns,
    ) == ([2, 8], docs_df.columns)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, {})).count() == 0


def test_sample_clusters_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: shingle_simhash(text.encode(), 3) % 2**64
        for doc_id, text in read_stored_texts(sample_dir).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in sorted(
            cluster_fingerprints(fingerprints, 2).items()
        )
    ]
    assert (
        sorted(map(tuple, jobs.simhash_classes(spark, sample_dir).collect()))
        == expected
    )
