"""Read the shop's input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.folders import Folder
from tillflow.operators.dimensions import Dimensions
from tillflow.schemas import INPUT_TABLES
from tillflow.session import configure_session

PARSING_TASKS_SETTING = "spark.tillflow.parsingTasks"

# Maps each dimension to its table in the source database.
DIMENSION_TABLES = {
    "users": "user_info",
    "provinces": "base_province",
    "skus": "sku_info",
    "spus": "spu_info",
    "trademarks": "base_trademark",
    "categories": "base_category3",
}

_JSON_FEEDS = ("app_log", "db_changes")


class ShopReader:
    """Reads the input tables under ``data_dir``, after configuring the session with the shop's time zone."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, data_dir)

    def location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def size(self) -> int:
        """Return the total stored size of all input tables, in bytes."""
        return sum(self.location(name).size() for name in INPUT_TABLES)

    def table(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame. Files are listed on every call, so new files are picked up."""
        reader = self.spark.read.schema(INPUT_TABLES[name])
        return self._spread(
            name, reader.parquet(self.location(name).path, recursiveFileLookup=True)
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        location = self.location(name)
        if location.is_file():
            # A streaming file source must be a directory or a glob pattern.
            location = self.folder / f"{{{name}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._spread(
            name, reader.parquet(location.path, recursiveFileLookup=True)
        )

    def dimensions(self) -> Dimensions:
        """Read the six dimension snapshots, using the source database's column names."""
        lookup_df = self.table("base_lookup")
        kind = F.col("kind")
        return Dimensions(
            users=self.table("user_info"),
            provinces=lookup_df.filter(kind == "province").selectExpr(
                "id", "title AS name", "area_code", "iso_code", "iso_3166_2"
            ),
            skus=self.table("sku_info"),
            spus=self.table("spu_info"),
            trademarks=lookup_df.filter(kind == "trademark").selectExpr(
                "id", "title AS tm_name"
            ),
            categories=lookup_df.filter(kind == "category3").selectExpr(
                "id", "title AS name"
            ),
        )

    def database_table(self, name: str) -> DataFrame:
        """Read a table by its name in the source database, where the ``base_lookup`` kinds are separate tables."""
        dimension_by_table = {
            table: dimension for dimension, table in DIMENSION_TABLES.items()
        }
        return (
            getattr(self.dimensions(), dimension_by_table[name])
            if name in dimension_by_table
            else self.table(name)
        )

    def dictionary(self) -> DataFrame:
        """Read the dictionary used to tokenize search phrases, as a single ``word`` column."""
        return (
            self.table("base_lookup")
            .filter(F.col("kind") == "word")
            .selectExpr("title AS word")
        )

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a raw JSON feed to the configured parallelism, if set. Helps when the feed has few files."""
        num_partitions = self.spark.conf.get(PARSING_TASKS_SETTING, None)
        return (
            df.repartition(int(num_partitions), "seq")
            if num_partitions and name in _JSON_FEEDS
            else df
        )
