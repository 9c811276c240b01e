"""Path utilities for Hadoop-compatible file systems, and shared scratch space for intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Name of the directory that holds all scratch data written by this process.
_PROCESS_SCRATCH_NAME = f"tillflow-{uuid.uuid4().hex}"


class Folder:
    """A path on the cluster's file system. Handles only metadata and small marker files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._file_system.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden (``_`` or ``.`` prefix)."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the file at this path as text. Intended for small files only."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically write a small text file at this path, unless one already exists."""

        def write_file(path: str) -> None:
            with closing(
                self._file_system.create(Folder(self.spark, path)._hadoop_path)
            ) as stream:
                stream.write(text.encode())

        self.publish(write_file, exist_ok=True)

    def move_to(self, target: "Folder") -> None:
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def publish(self, write_fn: Callable[[str], None], exist_ok: bool = False) -> None:
        """Atomically create this folder by calling ``write_fn`` on a staging path and renaming it into place.

        Raises ``OSError`` if the folder exists, unless ``exist_ok`` is set for idempotent retries, which keeps the
        existing output. ``write_fn`` always runs, because a stream commits its state only when its batch is computed.
        """
        staging_folder = Folder(
            self.spark,
            f"{self._hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        try:
            write_fn(staging_folder.path)
            if not (exist_ok and self.exists()):
                staging_folder.move_to(self)
        finally:
            staging_folder._discard()

    def publish_version(self, write_fn: Callable[[str], None]) -> str:
        """Publish the next ``version=<n>`` subfolder and return its path. Earlier versions are retained."""
        latest_version = max(
            (int(name.removeprefix("version=")) for name in self.names()), default=0
        )
        version_folder = self / f"version={latest_version + 1:06d}"
        version_folder.publish(write_fn)
        return version_folder.path

    def _discard(self) -> None:
        """Delete this path recursively. Use only on randomly named temporary folders created by this process."""
        self._file_system.delete(self._hadoop_path, True)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new, unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return _get_process_scratch_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data. DataFrames that still read from it become invalid."""
    _get_process_scratch_folder(spark)._discard()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate size
    statistics for deciding whether to broadcast the result.
    """
    path = new_scratch_folder(df.sparkSession, prefix).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_process_scratch_folder(spark: SparkSession) -> Folder:
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark_context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / _PROCESS_SCRATCH_NAME
