"""Test physical plan properties that matter at scale but are not visible in small test results."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from shop_builder import click

from tillflow.operators import logs
from tillflow.operators.dimensions import lookup
from tillflow.operators.orders import (
    join_order_lines,
    details_with_event_time,
    orders_with_event_time,
)
from tillflow.plans import (
    backfills,
    changes,
    datasets,
    merchandising,
    orders,
    reports,
    traffic,
)
from tillflow.session import overridden
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df) -> str:
        with overridden(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
        ):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


@pytest.mark.parametrize(
    "job",
    [
        merchandising.keyword_heat_all_sources,
        orders.gmv_reconciliation,
        orders.fill_partial_orders,
        orders.payment_delays,
        changes.route_with_changing_rules,
        traffic.bounce_reasons,
    ],
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    spark, shop, plan_of, job
):
    with overridden(spark, NO_BROADCAST_CONF):
        assert not re.findall(
            "Python|Pandas|Cartesian|Broadcast|SinglePartition",
            plan_of(job(spark, shop.dir)),
        )


def test_summaries_prune_columns_and_push_down_date_filters(spark, shop, plan_of):
    plan = plan_of(
        datasets.keyword_summary(ShopReader(spark, shop.dir), [date(2024, 1, 1)])
    )
    assert "ReadSchema: struct<last_page_id:string,item:string,ts:bigint>" in plan
    assert "GreaterThanOrEqual(ts,1704067200000)" in plan
    plan = plan_of(
        datasets.province_summary(ShopReader(spark, shop.dir), [date(2024, 1, 1)])
    )
    assert "GreaterThanOrEqual(create_time,2023-12-31 23:45:00)" in plan
    assert "sku_name" not in plan


def test_cdc_row_images_are_parsed_once_after_table_filter(spark, shop, plan_of):
    plan = plan_of(changes.order_status_transitions(spark, shop.dir))
    assert plan.count("parseJson") == 2
    assert plan.index("order_info") < plan.index("parseJson")


def test_summaries_avoid_redundant_source_scans(spark, shop, plan_of):
    plan = plan_of(datasets.product_summary(ShopReader(spark, shop.dir)))
    assert [
        plan.count(f"{table}.parquet")
        for table in ("page_log", "order_info", "order_detail")
    ] == [1, 0, 0]
    assert (
        plan_of(datasets.visitor_summary(ShopReader(spark, shop.dir))).count(
            "page_log.parquet"
        )
        == 2
    )


def test_log_json_is_parsed_once_for_columns_and_full_record(spark, shop, plan_of):
    valid_df = logs.filter_clean_logs(
        logs.validate_logs(ShopReader(spark, shop.dir).table("app_log"))
    )
    assert (
        plan_of(
            logs.extract_page_logs(valid_df.withColumn("claimed_new", F.lit("1")))
        ).count("parseJson")
        == 1
    )


def test_stream_stream_full_outer_join_uses_single_join_operator(spark, shop):
    read_stream = ShopReader(spark, shop.dir).stream
    joined_df = join_order_lines(
        orders_with_event_time(read_stream("order_info")),
        details_with_event_time(read_stream("order_detail")),
        how="full",
    )
    assert re.findall(
        r"Join (\w+)", joined_df._jdf.queryExecution().analyzed().toString()
    ) == ["FullOuter"]


def test_lookup_in_updated_dimensions_splits_skewed_key_across_tasks(
    spark, shop, output
):
    dimension_store = Warehouse(spark, output).dimensions
    dimension_store.cells.upsert(
        spark.sql("VALUES ('dim_sku_info', '1', 'price', '12', 1L)").toDF(
            *dimension_store.cells.schema.names
        )
    )
    facts_df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, 1L) AS sku_id", "xxhash64(id) AS n"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    dimensions = dimension_store.over(
        ShopReader(spark, shop.dir).dimensions(), facts_df
    )
    with overridden(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = lookup(facts_df, dimensions.skus, "sku_id")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("n"))
            .collect()
        )
    assert sum(partition.rows for partition in partition_stats) == 200_000
    assert max(partition.rows for partition in partition_stats) <= 200_000 / 4


@pytest.fixture
def largest_task(spark, shop):
    """Return a helper that grows the input to N product windows, runs a job and returns the max rows written per task."""
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    input_sizes = [0]

    def measure_max_task_rows(job, num_windows: int) -> int:
        shop.add(
            "page_log",
            *(click("a", 10_000 * n, 1) for n in range(input_sizes[-1], num_windows)),
        )
        input_sizes.append(num_windows)
        with overridden(spark, small_partition_conf):
            written_df = spark.read.parquet(*job(spark, shop.dir).inputFiles())
        task_counts = (
            written_df.groupBy(
                F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
            )
            .count()
            .collect()
        )
        assert sum(task["count"] for task in task_counts) == num_windows
        return max(task["count"] for task in task_counts)

    return measure_max_task_rows


def test_backfill_task_size_stays_bounded_as_input_grows(largest_task):
    small_run_max, large_run_max = (
        largest_task(backfills.backfill_product_stats, num_windows)
        for num_windows in (5000, 30_000)
    )
    assert large_run_max < 2 * small_run_max


def test_report_task_size_stays_bounded_as_input_grows(largest_task):
    small_run_max, large_run_max = (
        largest_task(reports.top_brand_names, num_windows)
        for num_windows in (5000, 30_000)
    )
    assert large_run_max < 2 * small_run_max
