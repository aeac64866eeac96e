"""Helpers for running Python functions over partitions via Arrow, with bounded memory."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from functools import cache
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tiffin
from tiffin.session import create_scratch_folder
from tiffin.storage.files import Folder

_ROWS_PER_CONVERSION = 256
_VALUES_PER_BATCH = 1 << 20


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of tuples.

    ``func`` must yield tuples matching ``schema_ddl``. NumPy arrays are accepted for array columns.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema)
        # The Python worker outlives this task, and later stages need the memory in the JVM.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
    order: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Call ``func(key, rows)`` for each group, streaming its non-key columns sorted by ``order``.

    Set ``partitions`` for small but compute-heavy inputs, which Spark would otherwise coalesce
    into too few tasks.
    """
    n_keys = len(keys)

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            yield from func(key, (row[n_keys:] for row in group))

    keyed = df.select(*keys, *[name for name in df.columns if name not in keys])
    partitioned = (
        keyed.repartition(partitions, *keys) if partitions else keyed.repartition(*keys)
    )
    return map_partitions(
        partitioned.sortWithinPartitions(*keys, *order), process_groups, schema_ddl
    )


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the session's executors, wherever it is installed."""
    package_dir = Path(tiffin.__file__).parent
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark))
    name = f"tiffin-{uuid.uuid4().hex}.zip"
    folder.create(name, archive.getvalue())
    spark.sparkContext.addPyFile(folder.path(name))


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CONVERSION):
            chunk = batch.slice(start, _ROWS_PER_CONVERSION)
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def estimate_row_size(row: tuple) -> int:
        return sum(
            16 + (len(value) if isinstance(value, Sized) else 0) for value in row
        )

    for chunk in chunk_by_weight(rows, estimate_row_size, _VALUES_PER_BATCH):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def chunk_by_weight(
    items: Iterable, weight_func: Callable[..., int], threshold: int
) -> Iterator[list]:
    """Split ``items`` into chunks, flushing each once its total weight is at least ``threshold``."""
    chunk, total_weight = [], 0
    for item in items:
        chunk.append(item)
        total_weight += weight_func(item)
        if total_weight >= threshold:
            yield chunk
            chunk, total_weight = [], 0
    if chunk:
        yield chunk
