"""Read and parse the two raw Kafka feeds: collector log lines and Debezium change events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.documents import (
    evaluate_once,
    parse_json_object,
    normalize_json_numbers,
)

KAFKA_SERVERS_SETTING = "spark.tillflow.kafka.servers"
KAFKA_OFFSETS_SETTING = "spark.tillflow.kafka.startingOffsets"
KAFKA_LOGS_SETTING = "spark.tillflow.kafka.logTopic"
KAFKA_CHANGES_SETTING = "spark.tillflow.kafka.changeTopics"
KAFKA_BATCH_SETTING = "spark.tillflow.kafka.messagesPerBatch"

_DEFAULT_MESSAGES_PER_BATCH = "10000000"
_MAX_TOPICS = 1024
_MAX_PARTITIONS = 4096
_DEBEZIUM_EVENT_SCHEMA = "op:string, before:variant, after:variant"


def read_kafka_messages(spark: SparkSession, **subscription: str) -> DataFrame:
    """Stream Kafka messages from the session's configured brokers. A backlog is read in bounded micro-batches."""
    return spark.readStream.load(
        format="kafka",
        startingOffsets=spark.conf.get(KAFKA_OFFSETS_SETTING, "earliest"),
        maxOffsetsPerTrigger=spark.conf.get(
            KAFKA_BATCH_SETTING, _DEFAULT_MESSAGES_PER_BATCH
        ),
        **get_kafka_connection_options(spark),
        **subscription,
    )


def get_kafka_connection_options(spark: SparkSession) -> dict[str, str]:
    return {"kafka.bootstrap.servers": spark.conf.get(KAFKA_SERVERS_SETTING)}


def read_kafka_feed(spark: SparkSession, table: str) -> DataFrame | None:
    """Stream a raw feed from Kafka, or return ``None`` if no topic is configured for ``table``."""
    if table == "app_log" and (topic := spark.conf.get(KAFKA_LOGS_SETTING, None)):
        return parse_log_messages(read_kafka_messages(spark, subscribe=topic))
    if table == "db_changes" and (
        topics := spark.conf.get(KAFKA_CHANGES_SETTING, None)
    ):
        return parse_debezium_changes(
            read_kafka_messages(spark, subscribe=topics),
            topics.replace(" ", "").split(","),
        )
    return None


def parse_log_messages(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages from a single topic to ``app_log`` rows."""
    log_line = F.coalesce(F.col("value").cast("string"), F.lit(""))
    return messages_df.select(
        _position().alias("seq"),
        F.col("timestamp").alias("received_at"),
        log_line.alias("log_line"),
    )


def parse_debezium_changes(messages_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Parse Debezium JSON events, with or without the schema envelope, into ``db_changes`` rows.

    Tombstones are skipped. Malformed messages keep their raw text in ``after_json`` and get an empty
    ``op``, which routes them to quarantine. Each topic's index in ``topics`` is encoded in ``seq`` to make
    it unique across topics, so always add new topics at the end.
    """
    if len(topics) >= _MAX_TOPICS:
        raise ValueError(f"One feed takes fewer than {_MAX_TOPICS} topics")
    seq = _position() * _MAX_TOPICS + F.array_position(
        F.lit(list(topics)), F.col("topic")
    )
    raw_json = F.col("value").cast("string")
    document = parse_json_object(
        normalize_json_numbers(raw_json),
        f"struct<{_DEBEZIUM_EVENT_SCHEMA}, payload:struct<{_DEBEZIUM_EVENT_SCHEMA}>>",
    )
    parsed_df = messages_df.filter(F.isnotnull("value")).withColumn(
        "document", evaluate_once(document)
    )
    event = F.coalesce("document.payload", F.col("document").dropFields("payload"))
    before, after = (
        F.nullif(F.to_json(event[field_name]), F.lit("null"))
        for field_name in ("before", "after")
    )
    return parsed_df.select(
        seq.alias("seq"),
        F.col("timestamp").alias("received_at"),
        "topic",
        F.coalesce(event["op"], F.lit("")).alias("op"),
        before.alias("before_json"),
        F.when(event["op"].isNull(), raw_json).otherwise(after).alias("after_json"),
    )


def _position() -> Column:
    """Return a sequence number that is unique per topic and ordered per partition, Kafka's only ordering guarantee."""
    return F.col("offset").cast("long") * _MAX_PARTITIONS + F.col("partition")
