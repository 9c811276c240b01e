"""Select the latest row or the top N rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key. Map-side aggregation keeps hot keys cheap."""
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(value_struct, order_by).alias("_last"))
        .select(*keys, "_last.*")
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based rank column ``place`` after the key columns.

    Spark also applies the limit before the shuffle, so a large group is never sent in full to one task.
    """
    rank = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).alias("place")
    )
    value_columns = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank, *value_columns).filter(F.col("place") <= limit)
