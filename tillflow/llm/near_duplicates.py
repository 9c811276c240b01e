"""Near-duplicate clustering of SimHash fingerprints using covering locality-sensitive hashing (Pagh, 2016).

For radius ``r``, each bit position is assigned a non-zero vector of ``r + 1`` bits. Table ``v`` is keyed on the
positions whose vector has an odd dot product with ``v``. Any ``r`` vectors are all orthogonal to some non-zero ``v``,
so two fingerprints that differ in at most ``r`` bits are guaranteed to share a bucket in that table.
"""

from collections.abc import Iterator
from functools import cache, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillflow.llm.corpus import staged, text_bytes
from tillflow.llm.tasks import configure_workers
from tillflow.operators.graphs import connected_components
from tillflow.operators.joins import enable_skew_split

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum ID in its cluster).

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``. Fingerprints are
    deduplicated before the search, and buckets larger than ``bucket_size`` are split recursively on their unused
    bits. This keeps task size independent of cluster size without losing any matches.

    Null texts and texts with no words get fingerprint 0 and are clustered normally. Duplicate rows are preserved.
    Null IDs are ignored when taking the minimum, so ``component_id`` is null only if every ID in the cluster is
    null. Other columns are ignored. Empty input returns an empty result.
    """
    if shingle_words < 1 or max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "shingle_words must be positive, and bucket_size at least 2 to the power of max_distance"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    configure_workers(docs.sparkSession)
    fingerprint = F.arrow_udf(compute_fingerprints, "long")(text_bytes())
    fingerprints = staged(
        docs.select("doc_id", fingerprint.alias("fingerprint")), "fingerprints"
    )
    distinct = staged(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_spanning_edges(distinct, max_distance, bucket_size)
    )

    with_components = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_components = with_components.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    min_ids = with_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = with_components.join(enable_skew_split(min_ids), "component")
    return fingerprints.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum ID in each near-duplicate cluster, preserving all columns.

    Exact duplicate rows are kept once. Rows with a null ID cannot be joined to their cluster, so they are
    deduplicated by exact text only.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    duplicates = (
        clusters.groupBy("doc_id")
        .agg(F.max("component_id").alias("leader"))
        .filter("leader < doc_id")
    )
    retained_docs = docs.join(
        staged(duplicates.select("doc_id"), "duplicates"), "doc_id", "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def shingle_simhash(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed integer, setting each bit that is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words produces a single shorter shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_sums = np.zeros(_FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        set_bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        bit_sums += 2 * set_bit_counts - len(batch)
    return int(np.packbits(bit_sums > 0).view(np.int64)[0])


@cache
def covering_masks(fixed: int, radius: int) -> list[int]:
    """Return signed masks extending ``fixed`` such that any ``radius`` bits outside it are all unset in some mask."""
    # Put unit vectors first so that every mask gains a bit even when few free bits remain.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (
            *(1 << position for position in range(_FINGERPRINT_BITS - 1)),
            -(1 << _FINGERPRINT_BITS - 1),
        )
        if not fixed & bit
    ]
    return [
        fixed
        | sum(
            bit
            for bit, vector in zip(free_bits, cycle(vectors))
            if (vector & table_vector).bit_count() % 2
        )
        for table_vector in vectors
    ]


def find_spanning_edges(
    distinct_fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within ``radius``."""

    def refine_masks(masks: pa.Array) -> pa.Array:
        return pa.array(
            [covering_masks(mask, radius) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    def build_star_edges(buckets: pa.Array) -> pa.Array:
        edges = [
            list(_iter_star_edges(bucket.values.to_numpy(), radius))
            for bucket in buckets
        ]
        return pa.array(
            edges, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        )

    configure_workers(distinct_fingerprints.sparkSession)
    pending = distinct_fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    )
    buckets = []
    while not buckets or not pending.isEmpty():
        entries = pending.withColumn(
            "mask", F.explode(F.arrow_udf(refine_masks, "array<long>")("mask"))
        )
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = (
            entries.groupBy("mask", "key")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        entries = staged(
            entries.join(enable_skew_split(bucket_sizes), ["mask", "key"]), "buckets"
        )
        within_limit = entries.filter(F.col("size") <= bucket_size)
        buckets.append(
            within_limit.groupBy("mask", "key").agg(
                F.sort_array(F.collect_set("fingerprint")).alias("members")
            )
        )
        pending = entries.filter(F.col("size") > bucket_size).select(
            "fingerprint", "mask"
        )
    edges = F.arrow_udf(build_star_edges, "array<struct<a: long, b: long>>")("members")
    return reduce(DataFrame.union, buckets).select(F.inline(edges))


def _iter_star_edges(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """For each connected component in a bucket, yield edges from one root fingerprint to all the others."""
    while len(members) > 1:
        root, members = int(members[0]), members[1:]
        frontier = [root]
        while frontier and len(members):
            is_neighbour = (
                np.bitwise_count((members ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbours = members[is_neighbour].tolist()
            members = members[~is_neighbour]
            frontier += neighbours
            yield from zip(repeat(root), neighbours)
