"""SimHash document fingerprinting (Charikar, 2002), implemented with built-in Spark SQL functions only.

Near-duplicate fingerprints are found with permuted block tables (Manku, Jain and Das Sarma, 2007): if the 64 bits are
split into ``radius + k`` blocks, two fingerprints within Hamming distance ``radius`` match on at least ``k`` blocks.
There is one table per combination of ``k`` key blocks. A bit mask selects those blocks, so no permutation is needed.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import array_sum, let, staged, text_or_empty, split_words
from tillflow.operators.joins import enable_skew_split

FINGERPRINT_BITS = 64


def fingerprint_texts(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each document's ``keys`` and the 64-bit SimHash ``fingerprint`` of its full ``text``.

    Each distinct lowercased word adds its weight where its hash has a 1 bit and subtracts it where it has a 0 bit.
    The weight is the word's length (a proxy for rarity) times ``1 + floor(log2(count))``. A fingerprint therefore
    depends only on the text, so it can be stored and compared across corpora.

    Ties resolve to 0, so null texts and texts with no words get fingerprint 0. Rows with the same keys, including
    nulls, are aggregated into one row, so duplicate rows have no effect. Empty input returns an empty result.
    """
    terms = let(F.sort_array(split_words(F.lower(text_or_empty()))), _weighted_terms)
    doc_terms = docs.select(F.struct(*keys).alias("keys"), F.inline_outer(terms))
    bit_sums = [
        F.sum(F.col("weight") * (2 * F.getbit("hash", F.lit(bit)) - 1))
        for bit in range(FINGERPRINT_BITS)
    ]
    bits = [
        F.shiftleft(F.coalesce(bit_sum > 0, F.lit(False)).cast("long"), bit)
        for bit, bit_sum in enumerate(bit_sums)
    ]
    key_cols = [F.col("keys")[key].alias(key) for key in keys]
    return doc_terms.groupBy(*key_cols).agg(
        array_sum(F.array(*bits)).alias("fingerprint")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def find_near_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    *,
    key_blocks: int = 3,
    tile_size: int = 2048,
) -> DataFrame:
    """Find the neighbours within Hamming distance ``radius`` of each distinct ``fingerprint``.

    ``neighbours`` is the sorted list of those fingerprints; its size is bounded by the volume of the Hamming ball.
    ``n_links`` counts the other rows with the same or a neighbouring fingerprint. Fingerprints are deduplicated first.
    Skewed buckets are split into tiles of about ``tile_size`` entries that are probed in separate tasks, so no
    matches are lost. Null fingerprints are ignored. Empty input returns an empty result.
    """
    masks = F.lit(block_masks(radius, key_blocks)).cast("array<long>")
    distinct = (
        fingerprints.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(F.count("*").alias("rows"))
    )
    distinct = staged(distinct, "distinct-fingerprints")
    fingerprint = F.col("fingerprint")
    bucket_keys = ["mask", "key"]
    entries = distinct.withColumn("mask", F.explode(masks)).withColumn(
        "key", fingerprint.bitwiseAND(F.col("mask"))
    )
    bucket_sizes = entries.groupBy(*bucket_keys).count().filter("count > 1")
    bucket_sizes = bucket_sizes.select(
        *bucket_keys, F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    entries = staged(
        entries.join(enable_skew_split(bucket_sizes), bucket_keys), "block-tables"
    )

    tiles = entries.groupBy(
        *bucket_keys, F.pmod(F.xxhash64(fingerprint), "tiles").alias("tile")
    )
    tiles = tiles.agg(F.collect_list(F.struct("fingerprint", "rows")).alias("members"))
    probes = entries.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )

    def is_first_match(candidate: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        first_matching_mask = F.get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return (
            (F.bit_count(diff_bits) <= radius)
            & (diff_bits != 0)
            & (first_matching_mask == F.col("mask"))
        )

    matches = probes.join(tiles, [*bucket_keys, "tile"]).select(
        fingerprint, F.filter("members", is_first_match).alias("near")
    )
    matches = matches.groupBy(fingerprint).agg(
        F.flatten(F.collect_list("near")).alias("near")
    )
    neighbours = F.coalesce("near", F.array())
    link_count = F.col("rows") - 1 + array_sum(neighbours["rows"])
    joined = distinct.join(matches, "fingerprint", "left")
    return joined.select(
        fingerprint,
        F.sort_array(neighbours["fingerprint"]).alias("neighbours"),
        link_count.alias("n_links"),
    )


def block_masks(radius: int, key_blocks: int) -> list[int]:
    """Return one signed 64-bit mask per table, selecting that table's key blocks."""
    if radius < 0 or key_blocks < 1 or radius + key_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"Cannot cut {FINGERPRINT_BITS} bits into {radius} + {key_blocks} blocks"
        )
    num_blocks = radius + key_blocks
    blocks = [
        2**end - 2**start
        for start, end in pairwise(
            FINGERPRINT_BITS * index // num_blocks for index in range(num_blocks + 1)
        )
    ]
    return [
        (sum(selected) + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
        - 2 ** (FINGERPRINT_BITS - 1)
        for selected in combinations(blocks, key_blocks)
    ]


def _weighted_terms(ordered: Column) -> Column:
    """Return the ``hash`` and integer ``weight`` of each distinct word in a sorted array."""

    def build_terms(run_ends: Column) -> Column:
        def build_term(run_end: Column, index: Column) -> Column:
            term_count = run_end - F.coalesce(F.get(run_ends, index - 1), F.lit(-1))
            weight = F.length(ordered[run_end]) * (
                1 + F.floor(F.log2(term_count + 0.5))
            )
            return F.struct(
                F.xxhash64(ordered[run_end]).alias("hash"), weight.alias("weight")
            )

        return F.transform(run_ends, build_term)

    run_ends = F.transform(
        ordered,
        lambda word, index: F.when(~word.eqNullSafe(F.get(ordered, index + 1)), index),
    )
    return let(F.array_compact(run_ends), build_terms)
