"""Build the typed tables from the two raw feeds in a single batch run."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.operators import changes, logs, routing
from tillflow.operators.dimensions import Dimensions
from tillflow.schemas import PAGE_LOG
from tillflow.session import cached
from tillflow.sources.shop import ShopReader
from tillflow.sources.warehouse import Warehouse


class RawFeedShopReader(ShopReader):
    """A reader that derives page views from ``app_log``, and facts and dimension changes from ``db_changes``.

    Each feed is processed once, on first access. As a side effect, its rejected rows and the merged dimensions
    are written to ``warehouse``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: Warehouse,
        database: str = changes.SHOP_DATABASE,
    ):
        super().__init__(spark, data_dir)
        self.warehouse = warehouse
        self.database = database

    def table(self, name: str) -> DataFrame:
        if name == "page_log":
            return self._pages
        if name in routing.FACT_TABLES:
            facts, _ = self._facts_and_dimensions
            return routing.build_fact_table(
                name, lambda topic: facts.filter(F.col("sink_table") == topic)
            )
        return super().table(name)

    def dimensions(self) -> Dimensions:
        return self._facts_and_dimensions[1]

    @cached_property
    def _pages(self) -> DataFrame:
        valid_logs, _ = self.warehouse.store_checked(
            "logs", logs.to_storage_format(logs.validate_logs(self.table("app_log")))
        )
        pages = logs.repair_new_flag(valid_logs).filter(F.col("log_kind") == "page")
        return materialize(pages.select(*PAGE_LOG.names), "pages")

    @cached_property
    def _facts_and_dimensions(self) -> tuple[DataFrame, Dimensions]:
        rules = self.table("route_rules")
        dimension_store = self.warehouse.dimensions
        with cached(
            changes.validate_for_routing(self.table("db_changes"))
        ) as validated_changes:
            self.warehouse.store(
                "malformed_changes", changes.malformed_changes(validated_changes)
            )
            matched_changes = routing.match_current_rules(
                changes.normalize_changes(validated_changes, self.database), rules
            )
            dimension_store.ensure(routing.get_dimension_definitions(rules))
            dimension_store.cells.upsert(
                routing.extract_dimension_cells(matched_changes)
            )
            facts = routing.get_routed_changes(matched_changes).filter(
                F.col("sink_type") == routing.FACT_SINK
            )
            facts = facts.select(
                "received_at", F.to_json("payload").alias("payload"), "sink_table"
            )
            facts = self.warehouse.store(
                "routed_facts", facts, partition_by=["sink_table"]
            )
        dimensions = self.warehouse.store_dimensions(
            dimension_store.over(super().dimensions())
        )
        dimension_store.release()
        return facts.withColumn("payload", F.parse_json("payload")), dimensions
