"""Spark session setup, shared scratch storage and helpers to materialize intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings only tune performance; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAVED_CLEANUP_SETTINGS: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_LOCK = threading.Lock()

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("tiffin")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local-mode session may fall back to a new temporary folder, which is removed at exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tiffin-")
        atexit.register(partial(shutil.rmtree, folder, ignore_errors=True))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is removed when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/tiffin-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet; use instead of ``materialize`` in iterative algorithms.

    A checkpoint retains its plan's size estimate, which every join multiplies. After a dozen
    iterations the estimate has millions of digits and planning stalls. A Parquet table reports its
    actual size.
    """
    return write_and_read(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table, clean up its shuffle files and read it back."""
    spark = rows.sparkSession
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager for a shared scratch folder of intermediate tables, removed on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the workspace so the result survives executor loss."""
        return write_and_read(rows, self.new_path())


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for actions in this block; safe to use from multiple threads."""
    with _LOCK:
        _SAVED_CLEANUP_SETTINGS.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _LOCK:
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, _SAVED_CLEANUP_SETTINGS[spark].pop()
            )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for ``rows``; for a scan, it is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_known_empty(rows: DataFrame) -> bool:
    """Return whether Catalyst can prove that ``rows`` is empty without running a job."""
    max_rows = rows._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def get_partition_count(rows: DataFrame) -> int:
    """Return the number of partitions in a materialized DataFrame."""
    return rows._jdf.queryExecution().toRdd().getNumPartitions()


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Spark splits files by compressed size, so several megabytes of JSON would be parsed by a single
    task. An input that is large enough to use all cores is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(rows)
    num_tasks = min(parallelism, size // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if num_tasks > max(1, 2 * size // _MIN_SPLIT_BYTES)
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
