"""Spark session configuration required by the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TIME_ZONE_SETTING = "spark.tillflow.timeZone"

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Compressed rows expand roughly 10x in an in-memory hash table.
_TARGET_TASK_BYTES = 16 * 2**20
# More tasks would overload the driver. Past this limit, tasks grow in size instead and spill to disk.
_MAX_TASKS = 20_000


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to ``spark-submit`` unless set in ``settings``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return configure_session(builder.config(map=dict(settings or {})).getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the two settings required for correct results.

    Timestamp parsing and day boundaries use the shop's time zone (``spark.tillflow.timeZone``, UTC by
    default), never the host's. Duplicate keys in a JSON object resolve to the last value instead of
    being rejected.
    """
    spark.conf.set(
        "spark.sql.session.timeZone", spark.conf.get(TIME_ZONE_SETTING, "UTC")
    )
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Limit task size within a ``with`` block by scaling the partition count with ``input_bytes``.

    Intended for high-cardinality aggregations with nearly one group per row. Shuffles start with enough
    partitions for the full input, and adaptive query execution coalesces the small ones. Session settings
    that already give smaller or more partitions are preserved.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    task_bytes = max(_TARGET_TASK_BYTES, input_bytes // _MAX_TASKS)
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), task_bytes)
        for key in (_MAX_PARTITION_BYTES_SETTING, _ADVISORY_PARTITION_BYTES_SETTING)
    }
    # Shuffle data is about twice the size of the stored input.
    required_partitions = min(
        2 * input_bytes // settings[_ADVISORY_PARTITION_BYTES_SETTING], _MAX_TASKS
    )
    configured_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    settings[_INITIAL_PARTITIONS_SETTING] = max(
        int(configured_partitions), required_partitions
    )
    with overridden(spark, {key: str(value) for key, value in settings.items()}):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
