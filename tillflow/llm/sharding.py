"""Sharding with a two-pass external shuffle, implemented with built-in Spark SQL functions only.

The first pass hash-partitions the records uniformly into buckets that fit in memory. The second shuffles each bucket
with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation, which is split into equal shards.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.folders import Folder
from tillflow.llm.corpus import let, staged
from tillflow.operators.sequences import Sequences


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    *,
    bucket_rows: int = 512,
    bucket_bytes: int = 2**22,
) -> DataFrame:
    """Shuffle ``docs`` and assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Shard row counts differ by at most one. The order is determined by the rows and arguments, regardless of input
    partitioning. On average, a bucket holds at most ``bucket_rows`` rows and ``bucket_bytes`` bytes of ``text``.

    Nulls are preserved in all columns. Duplicate rows and rows sharing a ``doc_id`` (including null) are shuffled
    independently. Existing ``shard`` and ``slot`` columns are overwritten. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_count, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_buckets = max(
        ceil(row_count / bucket_rows), ceil((total_bytes or 0) / bucket_bytes), 1
    )
    bucketed = _with_shuffle_hash(docs, seed).withColumn(
        "bucket", F.pmod("draw", F.lit(num_buckets))
    )
    bucket_sizes = staged(bucketed.groupBy("bucket").count(), "bucket-sizes")
    offsets = (
        Sequences.of(bucket_sizes, [], ["bucket"])
        .with_earlier_sum(bucket_sizes, offset=F.col("count"))
        .drop("count")
    )

    # Union the offsets with the records so that a single range shuffle both groups and orders the buckets.
    entries = bucketed.select("bucket", F.struct("draw", "record").alias("entry"))
    buckets = (
        entries.unionByName(offsets, allowMissingColumns=True)
        .repartitionByRange("bucket")
        .groupBy("bucket")
    )
    sorted_entries = F.array_sort(
        F.collect_list("entry"), lambda a, b: _compare(a["draw"], b["draw"])
    )
    buckets = buckets.agg(
        F.max("offset").alias("offset"), sorted_entries["record"].alias("records")
    )
    permutation = fisher_yates(F.size("records"), F.xxhash64(F.lit(seed), "bucket"))
    shuffled = F.transform(permutation, lambda index: F.col("records")[index])
    exploded = buckets.select("offset", F.posexplode(shuffled).alias("place", "record"))

    shard_expr = f"(`offset` + place) * {num_shards}L DIV {max(row_count, 1)}L"
    slot_expr = f"`offset` + place - (({shard_expr}) * {row_count}L + {num_shards - 1}) DIV {num_shards}"
    record = (
        F.col("record")
        .withField("shard", F.expr(shard_expr).cast("int"))
        .withField("slot", F.expr(slot_expr))
    )
    return exploded.select(record.alias("record")).select("record.*")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Shuffle ``docs``, write them to the new directory ``path``, and return a DataFrame that reads them back.

    Each shard is a ``shard=<n>`` partition whose Parquet files, read in filename order, contain its rows in slot order.
    """
    shuffled = shuffle_into_shards(docs, num_shards, seed)
    writer = (
        shuffled.sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("compression", "zstd")
    )
    Folder(docs.sparkSession, path).publish(writer.parquet)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a uniformly random permutation of ``range(size)`` using inside-out Fisher-Yates. Requires ``size > 0``."""

    def shuffle_step(acc: Column, index: Column) -> Column:
        def append_and_swap(swap_index: Column) -> Column:
            swapped = F.concat(
                F.slice(acc, 1, swap_index),
                F.array(index),
                F.slice(acc, swap_index + 2, index),
                F.array(acc[swap_index]),
            )
            return F.when(swap_index == index, F.array_append(acc, index)).otherwise(
                swapped
            )

        return let(
            F.pmod(F.xxhash64(seed, index), index + 1).cast("int"), append_and_swap
        )

    return F.aggregate(
        F.sequence(F.lit(0), size - 1), F.array().cast("array<int>"), shuffle_step
    )


def _with_shuffle_hash(docs: DataFrame, seed: int) -> DataFrame:
    """Wrap each row in a ``record`` struct and add a seeded per-row hash, ``draw``.

    Rows with a unique ID are hashed on the ID alone. The rest are hashed on the full record plus a copy number,
    so that identical rows get different hashes.
    """
    records = docs.select(
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"), F.struct("*").alias("record")
    )
    collisions = staged(
        records.groupBy("draw").count().filter("count > 1").select("draw"),
        "repeated-ids",
    )
    if collisions.isEmpty():
        return records
    duplicates = records.join(collisions, "draw", "left_semi").groupBy("record").count()
    duplicates = duplicates.select(
        "record", F.explode(F.sequence(F.lit(1), "count")).alias("copy")
    )
    rehashed = duplicates.select(
        F.xxhash64(F.lit(seed), F.to_json("record"), "copy").alias("draw"), "record"
    )
    return records.join(collisions, "draw", "left_anti").unionByName(rehashed)


def _compare(left: Column, right: Column) -> Column:
    return F.when(left < right, -1).when(left > right, 1).otherwise(0)
