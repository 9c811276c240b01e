"""Skew-tolerant joins for batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import to_millis
from tillflow.operators.windows import get_clock_column_name

# Time bucket width as a multiple of the join range, so one in eight right rows is replicated to a second bucket.
_RANGES_PER_BUCKET = 8
# Full join helper columns: the replica ID of a right row and its total number of replicas.
_COPY, _COPIES = "_copy", "_copies"


def enable_skew_split(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a DataFrame that may be skewed on that key.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle.
    An aggregate is already partitioned by its key, so it would not otherwise be shuffled again.
    """
    return aggregated.hint("rebalance")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_columns: tuple[str, str],
    bounds: tuple[timedelta, timedelta],
    how: str = "inner",
    num_salts: int = 1,
) -> DataFrame:
    """Join rows with equal ``keys`` whose right time minus left time is within ``bounds``, inclusive.

    ``time_columns`` names the left and right event-time columns. The two sides must share no columns other
    than ``keys``. ``how`` is inner, left, right or full. In watermarked streams, rows that can no longer
    match are evicted from state, at which point outer joins emit the unmatched ones once.

    A time bucket is added to the join key. This distributes a hot key across tasks and compares each row
    only with rows close in time instead of the key's full history. For skew within a single bucket, AQE
    splits the partition in batch queries. Streams lack this and use ``num_salts`` instead, which
    distributes left rows across that many salt values and replicates right rows to each.
    """
    (left_time, right_time), (lower, upper) = time_columns, bounds
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"Unknown join kind {how!r}; use inner, left, right or full")
    if lower > upper or num_salts < 1:
        raise ValueError(
            "The lower bound must not exceed the upper one, and salts must be positive"
        )
    if how == "right":
        return interval_join(
            right,
            left,
            keys,
            (right_time, left_time),
            (-upper, -lower),
            "left",
            num_salts,
        )

    bucket_width_ms = _RANGES_PER_BUCKET * max(to_millis(upper - lower), 1)

    def to_bucket(event_time: Column) -> Column:
        return F.floor(F.unix_millis(event_time) / bucket_width_ms)

    candidate_buckets = F.sequence(
        to_bucket(F.col(right_time) - upper), to_bucket(F.col(right_time) - lower)
    )
    if how == "full":
        right = right.withColumn(_COPIES, F.size(candidate_buckets) * num_salts)
    base_keys, keys = keys, [*keys, "_bucket"]
    left = left.withColumn("_bucket", to_bucket(F.col(left_time)))
    right = right.withColumn("_bucket", F.explode(candidate_buckets))
    left_clock = get_clock_column_name(left_time)
    right_clock = get_clock_column_name(right_time)
    if num_salts > 1:
        keys.append("_salt")
        left = left.withColumn(
            "_salt", F.pmod(F.hash(*left.drop(left_clock).columns), num_salts)
        )
        right = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )

    right_keys = {key: f"_right_{key}" for key in keys}
    # Stream-stream joins treat any inequality between the sides as a state eviction hint, so write the range
    # check as an equality and use inequalities only on the watermarked clock columns.
    time_diff = F.col(right_time) - F.col(left_time)
    condition = time_diff == F.greatest(F.lit(lower), F.least(time_diff, F.lit(upper)))
    for key, right_key in right_keys.items():
        condition &= F.col(key) == F.col(right_key)
    if left_clock in left.columns and right_clock in right.columns:
        earliest = F.col(left_clock) + min(lower, timedelta(0))
        latest = F.col(left_clock) + max(upper, timedelta(0))
        condition &= F.col(right_clock).between(earliest, latest)
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        replica_id = F.struct(
            *(right_keys[key] for key in keys if key not in base_keys)
        )
        joined = joined.withColumns(
            {key: F.coalesce(key, right_keys[key]) for key in base_keys}
            | {_COPY: replica_id}
        )
    joined = joined.drop(
        *right_keys.values(), "_bucket", "_salt", left_clock, right_clock
    )
    return joined if joined.isStreaming else settled(joined, left_time)


def settled(joined: DataFrame, left_time: str) -> DataFrame:
    """Collapse the replicated right rows of a full ``interval_join``. Other join types are returned unchanged.

    Streaming callers must apply this to each micro-batch. A right row is unmatched only if all of its replicas
    are. Replicas share an event time, so they are evicted in the same micro-batch.
    """
    if _COPY not in joined.columns:
        return joined
    columns = [name for name in joined.columns if name not in (_COPY, _COPIES)]
    per_replica = (
        joined.filter(F.isnull(left_time) & F.isnotnull(_COPIES))
        .groupBy(*columns, _COPIES, _COPY)
        .count()
    )
    per_row = per_replica.groupBy(*columns, _COPIES).agg(
        F.count("*").alias("_alone"), F.max("count").alias("_repeats")
    )
    unmatched = per_row.filter(F.col("_alone") == F.col(_COPIES))
    unmatched = unmatched.withColumn(
        "_repeat", F.explode(F.sequence(F.lit(1), "_repeats"))
    )
    return (
        joined.filter(F.isnotnull(left_time) | F.isnull(_COPIES))
        .select(*columns)
        .union(unmatched.select(*columns))
    )
