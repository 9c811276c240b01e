"""Corpus table I/O and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.folders import Folder, materialize
from tillflow.session import overridden
from tillflow.sources.shop import PARSING_TASKS_SETTING

ASCII_WHITESPACE = r"\x20\x09-\x0D"

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from the Parquet file or directory ``<name>.parquet``.

    If the session sets a parsing task count, repartition by the first column. This helps tables with few files.
    """
    df = spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").path)
    num_partitions = spark.conf.get(PARSING_TASKS_SETTING, None)
    return df.repartition(int(num_partitions), df.columns[0]) if num_partitions else df


def staged(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and immediately clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df, label)


def sort_by_file_order(df: DataFrame) -> DataFrame:
    """Sort a Spark-written table by part file and row index. A plain scan reads the largest files first."""
    part_number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    return df.orderBy(part_number, "_metadata.file_name", "_metadata.row_index")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{ASCII_WHITESPACE}]"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
