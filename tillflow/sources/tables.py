"""Warehouse table types: date-partitioned tables, and keyed tables that hold the latest row per key.

Neither supports concurrent writers.
"""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime
from math import ceil, log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.folders import Folder
from tillflow.functions.times import is_in_days
from tillflow.operators.ranking import get_latest_per_key
from tillflow.operators.windows import union_all
from tillflow.schemas import DATE, STRING, build_schema
from tillflow.session import overridden

# A batch with this many rows produces well-sized files without being shuffled by date first.
LARGE_BATCH_ROWS = 500_000

# A task writes this many partitions concurrently before falling back to a sort. Each open file buffers one row group.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_ROW_GROUP_BYTES = 16 * 2**20


class DayTable:
    """A file-based table partitioned by ``dt=<day>``. Streams append to it and backfills overwrite partitions.

    ``day`` derives the partition date when the input has no ``dt``. Only ``schema`` columns are stored, in schema order.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        day: Column,
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.schema = schema
        self.day = day
        self.file_format = file_format

    def create(self) -> "DayTable":
        """Create the table directory so that the table can be read before the first write."""
        self.folder.create()
        return self

    def is_empty(self) -> bool:
        return not self.folder.names()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, including ``dt``. Partitions outside ``days`` are pruned without being listed.

        Partitions that a rebuild has committed but not yet swapped in are read from their staging directory.
        """
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no table at {self.folder.path}")
        base_dir_by_partition = {}
        for base_dir in [
            self.folder,
            *(swap_dir / "new" for swap_dir in self._swaps()),
        ]:
            partitions = (
                base_dir.names()
                if days is None
                else [
                    name
                    for name in _get_partition_names(days)
                    if (base_dir / name).exists()
                ]
            )
            base_dir_by_partition |= dict.fromkeys(partitions, base_dir)
        dfs = []
        schema = build_schema(self.schema, dt=DATE)
        for base_dir in set(base_dir_by_partition.values()):
            paths = [
                (base_dir / name).path
                for name in base_dir_by_partition
                if base_dir_by_partition[name] is base_dir
            ]
            dfs.append(
                self.folder.spark.read.load(
                    paths, self.file_format, schema, basePath=base_dir.path
                )
            )
        return union_all(dfs) if dfs else _create_empty_df(self.folder, schema)

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream. Rows in a rebuilt partition are emitted again."""
        rate_limit_options = (
            {"maxFilesPerTrigger": max_files_per_trigger}
            if max_files_per_trigger
            else {}
        )
        reader = self.folder.spark.readStream.options(
            recursiveFileLookup=True, **rate_limit_options
        )
        return reader.load(self.folder.path, self.file_format, self.schema)

    def append(self, df: DataFrame, batch_id: str, rebalance: bool = True) -> None:
        """Append ``df`` idempotently: a ``batch_id`` is written only once, and a retry completes an interrupted write.

        Rebalancing gives a small batch one file per partition instead of one per task, and still splits a large batch.
        """
        self._finish_swaps()
        staging_dir, df = self.folder / "_outbox" / batch_id, self._dated(df)
        df = df.hint("rebalance", "dt") if rebalance else df
        staging_dir.publish(lambda path: self._save(df, path), exist_ok=True)
        for partition in staging_dir.names():
            for file_name in (staging_dir / partition).names():
                (staging_dir / partition / file_name).move_to(
                    self.folder / partition / file_name
                )

    def replace(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Overwrite the partitions for ``days`` with the matching rows of ``df``; by default, all partitions in ``df``.

        A single rename commits all new partitions once they are fully written. If the swap is interrupted, the next
        writer completes it. Old partitions are kept under ``_rebuilds``, so a bad rebuild can be rolled back.
        """
        df = self._dated(df)
        if days is not None:
            df = df.filter(is_in_days(F.col("dt"), days))

        def stage_partitions(path: str) -> None:
            staging_dir = Folder(self.folder.spark, path) / "new"
            self._save(df, staging_dir.path)
            for partition in _get_partition_names(days or ()):
                (staging_dir / partition).create()

        (self.folder / "_swaps" / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}").publish(
            stage_partitions
        )
        self._finish_swaps()

    def compact(self, days: Collection[date]) -> None:
        """Compact the small per-batch files in ``days``. Streams must have finished writing to those partitions."""
        self.replace(self.read(days).hint("rebalance", "dt"), days)

    def _swaps(self) -> list[Folder]:
        swaps_dir = self.folder / "_swaps"
        return [swaps_dir / name for name in swaps_dir.names()]

    def _finish_swaps(self) -> None:
        for name in (self.folder / "_swaps").names():
            swap_dir = self.folder / "_swaps" / name
            for partition in (swap_dir / "new").names():
                if (self.folder / partition).exists():
                    (self.folder / partition).move_to(swap_dir / "old" / partition)
                (swap_dir / "new" / partition).move_to(self.folder / partition)
            swap_dir.move_to(self.folder / "_rebuilds" / name)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.schema.names, "dt" if "dt" in df.columns else self.day.alias("dt")
        )

    def _save(self, df: DataFrame, path: str) -> None:
        with overridden(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            df.write.option("parquet.block.size", _ROW_GROUP_BYTES).save(
                path, self.file_format, partitionBy="dt"
            )


class KeyedTable:
    """A merge-on-read table of the latest row per key, in immutable ``version=<first>-<last>`` Parquet directories.

    Each upsert atomically adds one directory containing only its own rows, so its cost is independent
    of the table size. Reads deduplicate by key, keeping the row with the highest ``order`` value if
    that column is set, or else the most recently written row. Every ``FOLD`` upserts, the newest
    directories are compacted into one, which keeps the number of directories to read logarithmic.
    """

    FOLD = 8
    _VERSION_DIGITS = 10

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        order: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.order = order
        self.partition_by = list(partition_by)

    def version(self) -> int:
        """Return the current version, which is the number of upserts so far."""
        return max(
            (last_version for _, last_version in self._current_spans()), default=0
        )

    def read(self) -> DataFrame:
        return self._winners(self._current_spans())

    def read_unmerged(self) -> DataFrame:
        """Read without deduplicating, for callers that aggregate by ``order`` anyway. May include superseded rows."""
        return self._rows(self._current_spans()).drop("version")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key. Without an ``order`` column, keys must be unique within ``df``."""
        df = df.select(*self.schema.names)
        version = self.version() + 1
        self._write(
            get_latest_per_key(df, self.keys, self.order) if self.order else df,
            (version, version),
        )
        range_size = 1
        while version % (range_size * self.FOLD) == 0:
            range_size *= self.FOLD
        if range_size > 1:
            first_version = version - range_size + 1
            ranges_to_compact = [
                version_range
                for version_range in self._current_spans()
                if version_range[0] >= first_version
            ]
            self._write(self._winners(ranges_to_compact), (first_version, version))

    def superseded(self) -> list[str]:
        """Return the paths superseded by compaction. New readers skip them, so a retention policy can expire them."""
        return [
            self._location(version_range).path
            for version_range in sorted(set(self._spans()) - set(self._current_spans()))
        ]

    def _spans(self) -> list[tuple[int, int]]:
        bounds = (
            name.removeprefix("version=").split("-") for name in self.folder.names()
        )
        return [
            (int(first_version), int(last_version))
            for first_version, last_version in bounds
        ]

    def _current_spans(self) -> list[tuple[int, int]]:
        """Return the widest stored ranges that cover all versions. Paths are deterministic, so no listing is needed."""
        range_sizes = [
            self.FOLD**power
            for power in reversed(range(ceil(self._VERSION_DIGITS / log10(self.FOLD))))
        ]
        active_ranges, last_version = [], 0
        while True:
            candidates = (
                (last_version + 1, last_version + size)
                for size in range_sizes
                if last_version % size == 0
            )
            version_range = next(
                (
                    version_range
                    for version_range in candidates
                    if self._location(version_range).exists()
                ),
                None,
            )
            if version_range is None:
                return active_ranges
            active_ranges.append(version_range)
            last_version = version_range[1]

    def _location(self, version_range: tuple[int, int]) -> Folder:
        return (
            self.folder
            / f"version={version_range[0]:0{self._VERSION_DIGITS}d}-{version_range[1]:0{self._VERSION_DIGITS}d}"
        )

    def _write(self, df: DataFrame, version_range: tuple[int, int]) -> None:
        self._location(version_range).publish(
            df.write.partitionBy(self.partition_by).parquet
        )

    def _rows(self, version_ranges: list[tuple[int, int]]) -> DataFrame:
        schema = build_schema(self.schema, version=STRING)
        if not version_ranges:
            return _create_empty_df(self.folder, schema)
        paths = [self._location(version_range).path for version_range in version_ranges]
        return self.folder.spark.read.load(
            paths, "parquet", schema, basePath=self.folder.path
        )

    def _winners(self, version_ranges: list[tuple[int, int]]) -> DataFrame:
        df = self._rows(version_ranges)
        if len(version_ranges) > 1:
            df = get_latest_per_key(df, self.keys, self.order or "version")
        return df.select(*self.schema.names)


def _get_partition_names(days: Collection[date]) -> list[str]:
    return [f"dt={day.isoformat()}" for day in sorted(set(days))]


def _create_empty_df(folder: Folder, schema: StructType) -> DataFrame:
    return folder.spark.range(0).drop("id").to(schema)
