import random
from collections import Counter

import pyarrow as pa
import pytest
from brute_force import hamming_distance, split_words
from corpus_builder import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    generate_prose,
    read_stored_texts,
    with_conflicting_columns,
)
from xxhash import xxh64_intdigest

from tillflow.llm import jobs
from tillflow.llm.fingerprints import (
    block_masks,
    fingerprint_texts,
    find_near_fingerprints,
)


def weighted_simhash(text: str | None) -> int:
    word_counts = Counter(split_words((text or "").lower()))
    weighted_hashes = [
        (xxh64_intdigest(word.encode(), 42), len(word) * count.bit_length())
        for word, count in word_counts.items()
    ]
    bit_scores = [
        sum(
            weight if word_hash >> bit & 1 else -weight
            for word_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return sum(1 << bit for bit, score in enumerate(bit_scores) if score > 0)


def test_fingerprints_match_reference_weighted_simhash(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 50_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    fingerprints_df = fingerprint_texts(
        with_conflicting_columns(
            documents(spark, rows), "hash", "weight", "keys", "fingerprint"
        )
    )
    assert {doc_id: fp % 2**64 for doc_id, fp in fingerprints_df.collect()} == {
        doc_id: weighted_simhash(text) for doc_id, text in rows
    }
    assert "Python" not in physical_plan(fingerprints_df)


def test_hamming_distance_is_small_for_minor_edit_and_large_for_unrelated_text(spark):
    texts = {
        0: generate_prose(1, 600),
        1: generate_prose(1, 600) + " The end.",
        2: generate_prose(2, 600),
    }
    fingerprints = dict(fingerprint_texts(documents(spark, texts)).collect())
    assert (
        hamming_distance(fingerprints[0], fingerprints[1])
        <= 3
        < 15
        < hamming_distance(fingerprints[0], fingerprints[2])
    )


@pytest.mark.parametrize(
    ("radius", "key_blocks", "tile_size"), [(3, 3, 8), (5, 1, 1000), (0, 1, 1000)]
)
def test_find_near_fingerprints_matches_brute_force(
    spark, as_on_a_cluster, radius, key_blocks, tile_size
):
    rng = random.Random(radius)
    centers = [0, -1, *(rng.getrandbits(63) for _ in range(4))]
    fingerprints = [
        rng.choice(centers) ^ sum(1 << bit for bit in rng.sample(range(63), n % 5))
        for n in range(300)
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(pa.table({"fingerprint": [*fingerprints, None]})),
        "mask",
        "key",
        "rows",
    )
    actual = find_near_fingerprints(
        df, radius, key_blocks=key_blocks, tile_size=tile_size
    ).collect()
    neighbors = {
        fp: [other for other in fingerprints if hamming_distance(fp, other) <= radius]
        for fp in fingerprints
    }
    expected = [
        (fp, sorted(set(neighbors[fp]) - {fp}), len(neighbors[fp]) - 1)
        for fp in sorted(neighbors)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_empty_input_returns_no_near_fingerprints(spark):
    assert find_near_fingerprints(fingerprint_texts(documents(spark, {}))).count() == 0


def test_exact_duplicates_in_sample_share_fingerprint_and_count_as_links(
    spark, sample_dir
):
    texts = read_stored_texts(sample_dir)
    text_counts = Counter(texts.values())
    rows = jobs.document_fingerprints(spark, sample_dir).collect()
    assert (
        len({(texts[row.doc_id], row.fingerprint) for row in rows})
        == len(text_counts)
        < len(rows)
    )
    assert all(row.n_links >= text_counts[texts[row.doc_id]] - 1 for row in rows)


def test_block_masks_rejects_more_blocks_than_bits():
    with pytest.raises(ValueError, match="blocks"):
        block_masks(62, 3)
