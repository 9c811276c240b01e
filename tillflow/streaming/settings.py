"""Spark configuration for streaming jobs. Settings apply per query and leave the session config unchanged."""

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_CHANGELOG_CHECKPOINTING_KEY = (
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled"
)
# Keep state on disk so that its size is not limited by executor heap memory.
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates megabytes of local disk, regardless of its state size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# No other process accesses a trial run's checkpoints, so checksums and atomic renames are unnecessary.
_TRIAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# collect_list buffers cannot spill and lists of buffered rows may be long, so fall back to sort-based aggregation early.
_SORT_FALLBACK_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4"
}
# Stateful streams disable adaptive query execution, but foreachBatch writes are batch queries that need its skew
# handling. A cached batch is unpersisted within seconds, so compressing it is not worth the cost.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def build_query_settings(
    spark: SparkSession,
    holds_results: bool,
    fastest_input: bool,
    state_partitions: int | None,
    is_trial: bool,
    takes_backlog: bool = False,
) -> dict[str, str]:
    """Build the Spark settings for a query. A state store or partition count set on the session overrides the defaults.

    Small batches use changelog checkpointing. With ``takes_backlog`` (one large batch, then stop), the query snapshots
    its state instead: otherwise the next run would have to replay the whole changelog, including long-closed windows.
    """
    # Only a job that buffers results until the watermark passes has anything to emit in a no-data micro-batch.
    settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(holds_results).lower()
    } | _SORT_FALLBACK_SETTINGS
    if fastest_input:
        settings["spark.sql.streaming.multipleWatermarkPolicy"] = "max"
    if spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None) is None:
        settings |= _ROCKSDB_STATE_SETTINGS | {
            _CHANGELOG_CHECKPOINTING_KEY: str(not takes_backlog).lower()
        }
    if is_trial:
        trial_defaults = _TRIAL_CHECKPOINT_SETTINGS | {
            _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)
        }
        settings |= {
            key: value
            for key, value in trial_defaults.items()
            if spark.conf.get(key, None) is None
        }
    if state_partitions:
        settings[_SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
    return settings
