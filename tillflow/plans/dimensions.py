"""Dimension table pipelines: upserts, SCD Type 2 history and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import dimensions
from tillflow.operators.changes import SHOP_DATABASE, get_table_changes
from tillflow.schemas import LONG, SKU_INFO, build_schema
from tillflow.sources.exports import read_jdbc, read_json_export, write_json_export
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.changes import (
    read_change_feed,
    read_mirror_table,
    start_dimension_upserts,
    start_mirroring,
)
from tillflow.streaming.runtime import REPLAY_OPTIONS, RunOptions, StreamRun, run_jobs


def upsert_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = SHOP_DATABASE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Create the dimension tables defined by the routing rules and upsert each CDC micro-batch into them.

    A change updates only the fields it contains. Deletes are ignored because historical facts still reference
    those rows. Returns every cell of every table, with ``row_seq`` identifying the last change applied to its row.
    """

    def start_queries(run: StreamRun) -> None:
        start_dimension_upserts(run, read_change_feed(run), database)

    return run_jobs(
        spark, data_dir, output_dir, options, start_queries, REPLAY_OPTIONS
    ).dimensions.all_cells()


def merge_sku_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = SHOP_DATABASE,
) -> DataFrame:
    """Merge SKU changes from the CDC feed into the SKU dimension, column by column, and return the table.

    The first run bootstraps the table from the SKU snapshot. A failed merge leaves the table unchanged.
    """
    shop = ShopReader(spark, data_dir)
    table = Warehouse(spark, output_dir).keyed_table(
        "sku_dimension", build_schema(SKU_INFO, last_seq=LONG), ["id"]
    )
    if table.version() == 0:
        table.upsert(shop.table("sku_info").to(table.schema))
    table.upsert(
        dimensions.merge_changes(table.read(), _read_sku_changes(shop, database))
    )
    return table.read()


def live_user_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = SHOP_DATABASE,
    options: RunOptions | None = None,
) -> DataFrame:
    """Replicate the user table from its CDC events, including deletes, and return the replica."""

    def start_queries(run: StreamRun) -> None:
        start_mirroring(run, run.feed("db_changes"), database, "user_info")

    return read_mirror_table(
        run_jobs(spark, data_dir, output_dir, options, start_queries), "user_info"
    )


def sku_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = SHOP_DATABASE,
) -> DataFrame:
    """Write the SCD Type 2 history of each SKU's name, price and brand, with a validity period per version."""
    shop = ShopReader(spark, data_dir)
    tracked_columns = ["sku_name", "price", "tm_id"]
    history_df = dimensions.build_scd2_history(
        shop.table("sku_info"), _read_sku_changes(shop, database), tracked_columns
    )
    return Warehouse(spark, output_dir).store(
        "sku_history", history_df.withColumnRenamed("id", "sku_id")
    )


def export_sku_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "sku_info",
    condition: str = "price > 0",
    naming: str = "camel",
    jdbc_url: str | None = None,
    key_range: Sequence[int] = (0, 10**7),
    connections: int = 8,
) -> DataFrame:
    """Export the rows matching the SQL ``condition`` as JSON Lines. Defaults to all SKUs except free gifts.

    If ``jdbc_url`` is set, the table is read over JDBC, with ``key_range`` partitioned across ``connections``
    parallel connections. Returns the export read back with the source table's column names.
    """
    shop = ShopReader(spark, data_dir)
    source_df = (
        read_jdbc(spark, jdbc_url, table, tuple(key_range), connections)
        if jdbc_url
        else shop.table(table)
    )
    filtered_df = source_df.filter(condition)
    export_dir = Warehouse(spark, output_dir).folder / "exports" / table
    path = export_dir.publish_version(
        lambda staging_path: write_json_export(filtered_df, staging_path, naming)
    )
    return read_json_export(spark, path, filtered_df.schema, naming)


def _read_sku_changes(shop: ShopReader, database: str) -> DataFrame:
    return get_table_changes(shop.table("db_changes"), database, "sku_info", SKU_INFO)
