"""Skew-tolerant window functions over the preceding or following rows of each key.

``Window.partitionBy(key)`` sorts all rows of a key in one task. Here, a hot key (one with more than half
the average rows per task) is split into contiguous slices that are sorted independently:

1. Aggregate each slice to a single row, such as its last non-null value.
2. Run a window over those few rows to compute each slice's carry-in value from the preceding slices.
3. Prepend the carry-in row to its slice and run the regular window per slice.

The result is identical to that of a single window per key.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SLICE_ROWS_SETTING = "spark.tillflow.minSliceRows"

_SLICES_PER_TASK = 8
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Sequences:
    """Window specification partitioned by ``keys`` and sorted by ``order``. Order columns must be non-null integers.

    ``cuts`` holds the slice boundaries as ``(key hash, *order)`` positions. They only affect how work
    is distributed, never the result, so an instance can be reused for DataFrames derived from the one
    it was built from.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Sequence[int]] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Detect and slice the hot keys of ``df`` using a sample whose size is bounded by cluster parallelism."""
        spark = df.sparkSession
        num_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, "10000")) if keys else 1
        row_count = df.count()
        num_slices = min(
            _SLICES_PER_TASK * num_tasks, row_count // min_rows, _MAX_SLICES
        )
        if num_slices < 2:
            return cls(keys, order)
        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
        positions_df = df.select(cls(keys, order)._position).sample(fraction, seed=1)
        sample = sorted(row[0] for row in positions_df.collect())
        stride = max(1, len(sample) // num_slices)
        hot_key_threshold = max(2 * stride, len(sample) / num_tasks / 2)
        key_counts = Counter(position[0] for position in sample)
        return cls(
            keys,
            order,
            [
                cut
                for cut in sample[stride::stride]
                if key_counts[cut[0]] >= hot_key_threshold
            ],
        )

    def with_previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the previous non-null value of each of ``values`` within the key."""
        return self._scan(
            df, values, _last_non_null, self._outermost(F.max_by), F.asc_nulls_first
        )

    def with_next(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the next non-null value of each of ``values`` within the key."""
        return self._scan(
            df, values, _last_non_null, self._outermost(F.min_by), F.desc_nulls_first
        )

    def with_earlier_max(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running maximum of each of ``values`` over the key's preceding rows (null for the first row)."""
        return self._scan(df, values, F.max, F.max, F.asc_nulls_first)

    def with_earlier_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running sum of each of ``values`` over the key's preceding rows (0 for the first row)."""
        summed_df = self._scan(df, values, F.sum, F.sum, F.asc_nulls_first)
        return summed_df.withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in values}
        )

    def with_row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.with_earlier_sum(df, **{name: F.lit(1).cast("long")}).withColumn(
            name, F.col(name) + 1
        )

    def _scan(
        self,
        df: DataFrame,
        values: dict[str, Column],
        window_agg: Callable[[str], Column],
        slice_agg: Callable[[str], Column],
        sort_direction: Callable[[str], Column],
    ) -> DataFrame:
        def apply_window(
            input_df: DataFrame,
            partition_cols: Sequence[str],
            order_cols: Sequence[str],
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(sort_direction, order_cols)
            )
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return input_df.withColumns(
                {name: window_agg(name).over(preceding_window) for name in values}
            )

        df = df.withColumns(values)
        if not self.cuts:
            return apply_window(df, self.keys, self.order)

        is_hot_key = self._key_hash.isin(sorted({cut[0] for cut in self.cuts}))
        sliced_df = df.withColumn("_slice", F.when(is_hot_key, self._cuts_passed))
        slice_keys = [*self.keys, "_slice"]
        slice_agg_df = (
            sliced_df.filter(is_hot_key)
            .groupBy(*slice_keys)
            .agg(*(slice_agg(v).alias(v) for v in values))
        )
        # Carry-in rows have no order columns, so they sort first in their slice and are easy to filter out afterwards.
        carry_in_df = apply_window(slice_agg_df, self.keys, ["_slice"])
        combined_df = sliced_df.unionByName(carry_in_df, allowMissingColumns=True)
        return (
            apply_window(combined_df, slice_keys, self.order)
            .filter(F.col(self.order[0]).isNotNull())
            .drop("_slice")
        )

    def _outermost(
        self, agg_func: Callable[[str, Column], Column]
    ) -> Callable[[str], Column]:
        return lambda name: agg_func(
            name, F.when(F.col(name).isNotNull(), F.struct(*self.order))
        )

    @property
    def _key_hash(self) -> Column:
        return F.xxhash64(F.lit(0), *self.keys)

    @property
    def _position(self) -> Column:
        return F.array(self._key_hash, *self.order)

    @property
    def _cuts_passed(self) -> Column:
        """The row's slice index: the number of boundaries at or before it, found by binary search."""
        literals = (
            "array(" + ",".join(f"{part}L" for part in cut) + ")" for cut in self.cuts
        )
        boundaries = F.expr(f"array({','.join(literals)})")
        steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= self._position, index + step
            ).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)
