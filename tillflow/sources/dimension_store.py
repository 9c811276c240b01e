"""Storage for the dimension tables defined by routing rules."""

import threading

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.folders import Folder
from tillflow.operators.changes import SNAPSHOT_SEQ
from tillflow.operators.dimensions import Dimensions, overlaid, cells_to_typed_rows
from tillflow.operators.joins import enable_skew_split
from tillflow.operators.windows import union_all
from tillflow.schemas import LONG, STRING, TIMESTAMP, build_schema
from tillflow.sources.shop import DIMENSION_TABLES
from tillflow.sources.tables import KeyedTable

# Maps each dimension used to enrich facts to the sink table that its changes are routed to.
LOOKUP_TABLES = {
    dimension: f"dim_{table}" for dimension, table in DIMENSION_TABLES.items()
}

_DEFINITION_SCHEMA = build_schema(sink_table=STRING, column_name=STRING)
_CELL_SCHEMA = build_schema(
    sink_table=STRING, row_key=STRING, column_name=STRING, cell=STRING, seq=LONG
)


class DimensionStore:
    """Dimension tables stored as string cells in entity-attribute-value format, partitioned by table.

    Table and column names come from user-edited rules. Storing them as data lets a rule add a column
    without a schema migration, and no name or value is ever interpolated into SQL. Each cell records
    the ``seq`` of the change that wrote it, so applying changes is idempotent and order-independent.
    ``history`` also retains overwritten cells, for jobs that opt in.
    """

    def __init__(self, folder: Folder):
        self.definitions = KeyedTable(
            folder / "definitions", _DEFINITION_SCHEMA, _DEFINITION_SCHEMA.names
        )
        self.cells = KeyedTable(
            folder / "cells",
            _CELL_SCHEMA,
            keys=["sink_table", "row_key", "column_name"],
            order="seq",
            partition_by=["sink_table"],
        )
        self.history = KeyedTable(
            folder / "history",
            build_schema(_CELL_SCHEMA, received_at=TIMESTAMP),
            [*self.cells.keys, "seq"],
            None,
            ["sink_table"],
        )
        self._merging = threading.Lock()
        self._merged: dict[str, tuple[set[str], DataFrame]] = {}

    def ensure(self, definitions_df: DataFrame) -> None:
        """Register any ``(sink_table, column_name)`` definitions that do not exist yet."""
        missing_df = definitions_df.subtract(self.definitions.read())
        if self.definitions.version() == 0 or not missing_df.isEmpty():
            self.definitions.upsert(missing_df)

    def table(self, name: str) -> DataFrame:
        """Read one table, pivoted to one column per field, with its primary key in ``row_key``."""
        table_filter = F.col("sink_table") == name
        columns = sorted(
            row.column_name
            for row in self.definitions.read().filter(table_filter).collect()
        )
        if not columns:
            raise KeyError(f"No rule has defined the dimension table {name!r}")
        grouped_cells = self.cells.read().filter(table_filter).groupBy("row_key")
        return grouped_cells.pivot("column_name", columns).agg(F.first("cell"))

    def all_cells(self) -> DataFrame:
        """Return all cells with their row's latest ``seq`` as ``row_seq``, which is null for snapshot-only rows."""
        row_seq = F.max("seq").over(Window.partitionBy("sink_table", "row_key"))
        return (
            self.cells.read()
            .withColumn("row_seq", F.nullif(row_seq, F.lit(SNAPSHOT_SEQ)))
            .drop("seq")
        )

    def writes(self, snapshot: Dimensions) -> DataFrame:
        """Union ``snapshot`` with the ``history`` cells as typed rows, with ``dimension`` and ``at`` (microseconds)."""
        history_df = self.history.read_unmerged()
        dimension_dfs = []
        for dimension, table in LOOKUP_TABLES.items():
            snapshot_df = getattr(snapshot, dimension)
            cells_df = history_df.filter(F.col("sink_table") == table)
            updates_df = cells_to_typed_rows(
                cells_df.withColumn("at", F.unix_micros("received_at")),
                snapshot_df.schema,
                "seq",
                "at",
            )
            initial_df = snapshot_df.withColumns(
                dict.fromkeys(["seq", "at"], F.lit(SNAPSHOT_SEQ))
            )
            dimension_dfs.append(
                initial_df.unionByName(updates_df).withColumn(
                    "dimension", F.lit(dimension)
                )
            )
        return union_all(dimension_dfs)

    def over(
        self, snapshot: Dimensions, facts_df: DataFrame | None = None
    ) -> Dimensions:
        """Return the ``snapshot`` dimensions with subsequent inserts and updates applied.

        Only changed rows are merged, and they stay cached until that dimension changes again or ``release``
        is called. If ``facts_df`` is given, users, SKUs and SPUs are filtered to the rows those facts reference.
        """
        if self.cells.version() == 0:
            return snapshot
        cells_df = self.cells.read_unmerged()
        input_files, dimension_dfs = cells_df.inputFiles(), dict(vars(snapshot))
        for dimension, table in LOOKUP_TABLES.items():
            if partition_files := {
                path for path in input_files if f"/sink_table={table}/" in path
            }:
                changed_df = self._changed_rows(
                    table, partition_files, dimension_dfs[dimension], cells_df
                )
                dimension_dfs[dimension] = (
                    dimension_dfs[dimension]
                    .join(changed_df, "id", "anti")
                    .unionByName(changed_df)
                )
        for dimension, foreign_key in {
            "users": "user_id",
            "skus": "sku_id",
            "spus": "spu_id",
        }.items():
            referencing_df = dimension_dfs["skus"] if dimension == "spus" else facts_df
            if facts_df is not None and foreign_key in referencing_df.columns:
                keys_df = referencing_df.select(
                    F.col(foreign_key).alias("id")
                ).distinct()
                dimension_dfs[dimension] = enable_skew_split(
                    dimension_dfs[dimension].join(keys_df, "id", "semi")
                )
        return Dimensions(**dimension_dfs)

    def release(self) -> None:
        """Unpersist the DataFrames cached by ``over``. Dimensions that are still in use are recomputed."""
        with self._merging:
            while self._merged:
                _, (_, cached_df) = self._merged.popitem()
                cached_df.unpersist()

    def _changed_rows(
        self,
        table: str,
        partition_files: set[str],
        snapshot_df: DataFrame,
        cells_df: DataFrame,
    ) -> DataFrame:
        with self._merging:
            cached_files, merged_df = self._merged.get(table, (set(), None))
            if cached_files != partition_files:
                if merged_df is not None:
                    merged_df.unpersist()
                merged_df = overlaid(
                    snapshot_df, cells_df.filter(F.col("sink_table") == table)
                ).persist()
                self._merged[table] = partition_files, merged_df
            return merged_df
