"""Topic names and transports for passing streams of JSON records between jobs."""

import re
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.folders import Folder
from tillflow.functions.documents import to_json_record
from tillflow.schemas import APP_LOG, LONG, STRING, TIMESTAMP, build_schema
from tillflow.sources.messages import (
    KAFKA_SERVERS_SETTING,
    get_kafka_connection_options,
    read_kafka_messages,
)

COMPRESSION_SETTING = "spark.tillflow.topicCompression"
TOPIC_BATCH_SETTING = "spark.tillflow.topicBytesPerBatch"

# Output topics. The prefix identifies the warehouse layer: raw (ods), cleaned (dwd) or joined (dwm).
RAW_LOGS = "ods_base_log"
CHANGES = "ods_base_db"
OTHER_DATABASE_CHANGES = "ods_other_database"
STARTS = "dwd_start_log"
PAGES = "dwd_page_log"
DISPLAYS = "dwd_display_log"
DISTINCT_PAGES = "dwd_distinct_page_log"
DIMENSION_CHANGES = "dwd_dimension_change"
UNIQUE_VISITS = "dwm_unique_visit"
BOUNCES = "dwm_user_jump_detail"
WIDE_ORDERS = "dwm_order_wide"
WIDE_PAYMENTS = "dwm_payment_wide"
VIEW_CART_PAIRS = "dwm_view_cart"
ORDER_PAYMENT_MATCHES = "dwm_order_match"
UNPAID_ORDERS = "dwm_unpaid_order"
PENDING_ORDER_LINES = "dwm_awaited_order_line"
RELEASED_ORDER_LINES = "dwm_released_order_line"
DIRTY_LOGS = "quarantine_log"
MALFORMED_CHANGES = "quarantine_change"
UNROUTED_CHANGES = "quarantine_unrouted_change"
REJECTED_READINGS = "quarantine_reading"
FUTURE_ROWS = "quarantine_future_row"
UNMATCHED_ORDER_LINES = "quarantine_order_line"
UNMATCHED_PRODUCT_WINDOWS = "quarantine_product_window"

LOG_TOPICS = {"dirty": DIRTY_LOGS, "start": STARTS, "page": PAGES, "display": DISPLAYS}

POSITION_SCHEMA = build_schema(seq=LONG, received_at=TIMESTAMP)

# Characters that Spark escapes in partition directory names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def to_topic_records(df: DataFrame, topic: Column | str) -> DataFrame:
    """Serialize ``df`` to ``(topic, value)`` JSON records. ``topic`` is a topic name or a column of names."""
    return df.select(F.lit(topic).alias("topic"), to_json_record("*").alias("value"))


def is_batch_size_limited(spark: SparkSession) -> bool:
    """Return whether the backlog of a topic or Kafka feed may be split across multiple micro-batches."""
    return any(
        spark.conf.get(setting, None)
        for setting in (TOPIC_BATCH_SETTING, KAFKA_SERVERS_SETTING)
    )


class TopicTransport(ABC):
    """Interface for publishing to and reading from topics."""

    @abstractmethod
    def publish(self, records_df: DataFrame, batch_id: str) -> None:
        """Publish each ``(topic, value)`` record to its topic. ``batch_id`` is stable across retries."""

    @abstractmethod
    def read(self, topic: str, schema: StructType) -> DataFrame:
        """Read all records currently in ``topic``."""

    @abstractmethod
    def read_all(self, schema: StructType) -> DataFrame:
        """Read all records currently in any topic. Missing fields are null."""

    @abstractmethod
    def stream(self, topic: str, schema: StructType) -> DataFrame:
        """Read ``topic`` as a stream."""

    @abstractmethod
    def publish_raw_logs(self, logs_df: DataFrame, batch_id: str) -> None:
        """Publish ``app_log`` rows to the raw log topic, with the line as the value and its position as metadata."""

    @abstractmethod
    def stream_raw_logs(self) -> DataFrame:
        """Read the raw log topic as a stream of ``app_log`` rows."""


class FileTopicTransport(TopicTransport):
    """Stores topics as JSON Lines under ``topic=<name>/batch=<batch_id>/``. Batches appear atomically, exactly once."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def publish(self, records_df: DataFrame, batch_id: str) -> None:
        staging_dir = self.folder / "_outbox" / batch_id
        codec = self.folder.spark.conf.get(COMPRESSION_SETTING, "snappy")
        staging_dir.publish(
            lambda path: records_df.write.partitionBy("topic").text(path, codec),
            exist_ok=True,
        )
        for partition in staging_dir.names():
            (staging_dir / partition).move_to(
                self.folder / partition / f"batch={batch_id}"
            )

    def read(self, topic: str, schema: StructType) -> DataFrame:
        return self.folder.spark.read.json(
            self._location(topic), schema, recursiveFileLookup=True
        )

    def read_all(self, schema: StructType) -> DataFrame:
        reader = self.folder.spark.read
        return reader.json(
            self.folder.create().path,
            schema,
            recursiveFileLookup=True,
            pathGlobFilter="*.txt*",
        )

    def stream(self, topic: str, schema: StructType) -> DataFrame:
        return self._stream(topic, "json", schema)

    def publish_raw_logs(self, logs_df: DataFrame, batch_id: str) -> None:
        """Write the raw log topic as Parquet, because raw log lines may contain line breaks."""
        records_df = logs_df.select(
            *POSITION_SCHEMA.names, F.col("log_line").alias("value")
        )
        Folder(
            self.folder.spark, f"{self._location(RAW_LOGS)}/batch={batch_id}"
        ).publish(records_df.write.parquet, True)

    def stream_raw_logs(self) -> DataFrame:
        return self._stream(
            RAW_LOGS, "parquet", build_schema(POSITION_SCHEMA, value=STRING)
        ).toDF(*APP_LOG.names)

    def _stream(self, topic: str, file_format: str, schema: StructType) -> DataFrame:
        reader = self.folder.spark.readStream
        if max_bytes := self.folder.spark.conf.get(TOPIC_BATCH_SETTING, None):
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.load(
            self._location(topic), file_format, schema, recursiveFileLookup=True
        )

    def _location(self, topic: str) -> str:
        escaped_topic = _PATH_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match.group()):02X}", topic
        )
        return (self.folder / f"topic={escaped_topic}").create().path


class KafkaTopicTransport(TopicTransport):
    """Reads and writes Kafka topics through Spark's ``spark-sql-kafka`` connector.

    Delivery is at-least-once: a batch that is retried after a crash is published again.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def publish(self, records_df: DataFrame, batch_id: str) -> None:
        records_df.write.save(
            format="kafka", mode="append", **get_kafka_connection_options(self.spark)
        )

    def read(self, topic: str, schema: StructType) -> DataFrame:
        return self._decoded(self._stored_messages(subscribe=topic), schema)

    def read_all(self, schema: StructType) -> DataFrame:
        return self._decoded(self._stored_messages(subscribePattern="[^_].*"), schema)

    def stream(self, topic: str, schema: StructType) -> DataFrame:
        return self._decoded(read_kafka_messages(self.spark, subscribe=topic), schema)

    def publish_raw_logs(self, logs_df: DataFrame, batch_id: str) -> None:
        key = to_json_record(*POSITION_SCHEMA.names).alias("key")
        value = F.col("log_line").alias("value")
        self.publish(
            logs_df.select(F.lit(RAW_LOGS).alias("topic"), key, value), batch_id
        )

    def stream_raw_logs(self) -> DataFrame:
        position = F.inline(
            F.array(F.from_json(F.col("key").cast("string"), POSITION_SCHEMA))
        )
        log_line = F.col("value").cast("string").alias("log_line")
        return read_kafka_messages(self.spark, subscribe=RAW_LOGS).select(
            position, log_line
        )

    def _stored_messages(self, **subscription: str) -> DataFrame:
        return self.spark.read.load(
            format="kafka", **get_kafka_connection_options(self.spark), **subscription
        )

    @staticmethod
    def _decoded(messages_df: DataFrame, schema: StructType) -> DataFrame:
        return messages_df.select(
            F.inline(F.array(F.from_json(F.col("value").cast("string"), schema)))
        )
