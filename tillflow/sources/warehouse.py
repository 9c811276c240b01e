"""Storage layout of everything the jobs write under one output directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.folders import Folder, new_scratch_folder
from tillflow.functions.times import TRIAL_DAY
from tillflow.operators.dimensions import Dimensions
from tillflow.session import configure_session
from tillflow.sources.dimension_store import DimensionStore
from tillflow.sources.tables import DayTable, KeyedTable
from tillflow.sources.topics import (
    FileTopicTransport,
    KafkaTopicTransport,
    TopicTransport,
)

TRANSPORT_SETTING = "spark.tillflow.topics"

SUMMARY_SCHEMAS = {
    "visitor": schemas.VISITOR_STATS,
    "product": schemas.PRODUCT_STATS,
    "province": schemas.PROVINCE_STATS,
    "keyword": schemas.KEYWORD_STATS,
}


class Warehouse:
    """Topics, tables and checkpoints under ``output_dir``, or in a new scratch directory (a trial run) if omitted.

    Checkpoints track what has been written to the topics and tables, so keep or delete the directory as a whole.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = configure_session(spark)
        self.folder = (
            Folder(spark, output_dir)
            if output_dir
            else new_scratch_folder(spark, "warehouse")
        )
        self.is_trial = not output_dir
        self.topics = self._open_topics()
        self.dimensions = DimensionStore(self.folder / "dimensions")

    @property
    def today(self) -> date | None:
        """A fixed current date that makes trial runs reproducible; otherwise None, meaning the actual date."""
        return TRIAL_DAY if self.is_trial else None

    def summary(self, name: str) -> DayTable:
        """Return one of the four windowed summary tables, partitioned by window start date."""
        return self.day_table(f"{name}_stats", SUMMARY_SCHEMAS[name], F.to_date("stt"))

    def log_archive(self) -> DayTable:
        """Return the plain-text archive of raw log lines, partitioned by arrival date."""
        schema = schemas.build_schema(log_line=schemas.STRING)
        return DayTable(
            self.folder / "archive", schema, F.to_date("received_at"), "text"
        )

    def day_table(
        self, name: str, schema: StructType, partition_date: Column
    ) -> DayTable:
        return DayTable(self.folder / "tables" / name, schema, partition_date)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        order: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.folder / "tables" / name, schema, keys, order)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the next version of a full-refresh table and read it back."""
        path = (self.folder / "tables" / name).publish_version(
            df.write.partitionBy(list(partition_by)).parquet
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def store_dimensions(self, dimensions: Dimensions) -> Dimensions:
        """Write each dimension as a typed table, and read them back."""
        return Dimensions(
            **{
                name: self.store(f"dim_{name}", df)
                for name, df in vars(dimensions).items()
            }
        )

    def store_checked(self, name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write ``df`` in one pass, quarantining rows with a ``reason``. Return the clean and quarantined rows."""
        status = F.when(F.isnull("reason"), "clean").otherwise("quarantined")
        stored_df = self.store(
            name, df.withColumn("status", status), partition_by=["status"]
        )
        is_clean = F.col("status") == "clean"
        return stored_df.filter(is_clean).drop("status"), stored_df.filter(
            ~is_clean
        ).drop("status")

    def _open_topics(self) -> TopicTransport:
        transport = self.spark.conf.get(TRANSPORT_SETTING, "files")
        if transport not in ("files", "kafka"):
            raise ValueError(
                f"{TRANSPORT_SETTING} must be 'files' or 'kafka', not {transport!r}"
            )
        # A trial run must not publish to topics that production jobs consume.
        return (
            FileTopicTransport(self.folder / "topics")
            if transport == "files" or self.is_trial
            else KafkaTopicTransport(self.spark)
        )
