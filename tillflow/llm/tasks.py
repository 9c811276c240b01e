"""Helpers for the operators that run Python inside Spark tasks."""

import ctypes
import gc
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import tillflow

_SLICE_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_IDLE_SECONDS = 2

_idle_cache: dict[tuple, tuple[object, Timer]] = {}


def configure_workers(spark: SparkSession) -> None:
    """Set low-memory defaults for Python workers and make this package importable by local workers.

    Existing session settings take precedence. The Arrow batch size is capped because both the JVM and Python retain
    buffers as large as the largest batch. Arrow uses the system allocator so that one ``malloc_trim`` call releases
    all of a worker's free memory. On a cluster, ship the package with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * _SLICE_BYTES))
    sc = spark.sparkContext
    project_root = str(Path(tillflow.__file__).resolve().parents[1])
    sc.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])


@contextmanager
def kept_between_tasks[T](build: Callable[[str], T], argument: str) -> Iterator[T]:
    """Yield ``build(argument)`` and cache it for reuse by this worker's next task.

    The entry is evicted after a short idle timeout, because workers outlive a job and later jobs need the memory.
    """
    key = build, argument
    resource, timer = _idle_cache.pop(key, None) or (build(argument), None)
    if timer:
        timer.cancel()
    else:
        _trim_heap()
    yield resource
    timer = Timer(_IDLE_SECONDS, _release, [key])
    timer.daemon = True
    _idle_cache[key] = resource, timer
    timer.start()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices with about 1 MB of ``column`` each, to bound worker memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _release(key: tuple) -> None:
    _idle_cache.pop(key, None)
    _trim_heap()


def _trim_heap() -> None:
    """Return freed pages to the OS. Otherwise glibc retains them and they count against the executor's memory limit."""
    gc.collect()
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
