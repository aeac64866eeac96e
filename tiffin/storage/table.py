"""Table definitions and the immutable folders of Parquet files (*parts*) that store their rows.

Appends write *base parts*. Upserts and deletes write *change parts*, which contain only the rows of
their batch. Parts are merged on read: each key comes from the latest change part that contains it,
falling back to the base parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, rank
from pyspark.sql.types import StructType

from tiffin.operators.joins import join_null_safe
from tiffin.operators.narrowing import make_key_filter

ROW_GROUP_OPTION = "parquet.block.size"

# Raw JSON is slow to parse for its compressed size; small row groups split a file across tasks.
JSON_ROW_GROUP_BYTES = 4 * 1024**2

# Metadata columns in change parts: the upsert sequence number and the tombstone flag.
SEQUENCE, DELETED = "_sequence", "_deleted"

_CHANGE_PART_PREFIX = "changes"


@dataclass(frozen=True)
class Table:
    """A table definition, named ``layer.table``.

    A table with an ``owner``, such as a rejects table, is published in the owner's manifest.
    ``partition`` holds the partition column's name and the SQL expression that computes it.
    ``row_group_bytes`` is the Parquet row group size, the smallest unit of work for a read task.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    owner: Table | None = None
    partition: tuple[str, str] | None = None
    row_group_bytes: int = 32 * 1024**2

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def folder(self) -> str:
        return self.name.replace(".", "/")

    def conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast columns by name to match the table schema, then append ``extra_cols``."""
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        casts = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in types.items()
        ]
        return rows.selectExpr(*casts, *extra_cols)


def generate_part_name(sequence: int | None = None) -> str:
    """Generate a unique name for a base part, or a change part ending at upsert ``sequence``."""
    return (
        uuid.uuid4().hex
        if sequence is None
        else f"{_CHANGE_PART_PREFIX}-{sequence}-{uuid.uuid4().hex}"
    )


def split_parts(parts: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split ``parts`` into base parts and change parts."""
    change_parts = [part for part in parts if part.startswith(_CHANGE_PART_PREFIX)]
    return [
        part for part in parts if not part.startswith(_CHANGE_PART_PREFIX)
    ], change_parts


def get_last_sequence(parts: Sequence[str]) -> int:
    """Return the highest upsert sequence number in ``parts``, or 0 if there are no change parts."""
    return max((int(part.split("-")[1]) for part in split_parts(parts)[1]), default=0)


def write_part(table: Table, rows: DataFrame, path: str) -> None:
    """Write ``rows``, already conformed to the table schema. Only base parts are partitioned."""
    writer = rows.write
    if table.partition is not None and SEQUENCE not in rows.columns:
        col_name, expression = table.partition
        rebalanced_df = rows.withColumn(col_name, expr(expression)).hint(
            "rebalance", col_name
        )
        writer = rebalanced_df.write.partitionBy(col_name)
    writer.option(ROW_GROUP_OPTION, table.row_group_bytes).parquet(
        path, compression="zstd"
    )


def read_parts(
    spark: SparkSession,
    table: Table,
    folder: str,
    parts: Sequence[str],
    among: DataFrame | None = None,
    exact: bool = True,
) -> DataFrame:
    """Read and merge ``parts``, optionally keeping only rows that match a row in ``among``.

    ``among`` has a subset of the table's columns, and matching is null-safe. It is applied at the
    scans because Catalyst would not push a later join below the join that merges in the changes,
    which shuffles every row once the changes are too large to broadcast. If ``exact`` is false,
    non-matching rows may also be returned when that avoids a shuffle.

    Predicates are pushed down to the base parts automatically. With no parts, Catalyst knows the
    result is empty and eliminates joins with it.
    """
    base_parts, change_parts = split_parts(parts)
    exact = exact or bool(change_parts)
    row_filter = (
        make_key_filter(among, exact) if parts and among is not None else _identity
    )
    base_df = row_filter(scan_parts(spark, table.columns, folder, base_parts))
    if not change_parts:
        return base_df
    # An update to a non-key column can stop a row from matching ``among``, so changes can only be
    # filtered before the merge if the filter uses key columns alone.
    is_key_only = among is None or set(among.columns) <= set(table.key)
    pre_filter, post_filter = (
        (row_filter, _identity) if is_key_only else (_identity, row_filter)
    )
    changes_df = pre_filter(_scan_changes(spark, table, folder, change_parts))
    unchanged_df = join_null_safe(
        base_df, changes_df.select(*table.key), table.key, "left_anti"
    )
    latest_df = (
        _get_latest_changes(table, changes_df) if len(change_parts) > 1 else changes_df
    )
    return unchanged_df.unionByName(
        post_filter(latest_df.where(~col(DELETED)).drop(SEQUENCE, DELETED))
    )


def read_changes(
    spark: SparkSession, table: Table, folder: str, parts: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key in the given change parts."""
    return _get_latest_changes(table, _scan_changes(spark, table, folder, parts))


def scan_parts(
    spark: SparkSession, schema: str, folder: str, parts: Sequence[str]
) -> DataFrame:
    """Read all rows in ``parts`` using the DDL ``schema``, including superseded rows."""
    if not parts:
        fields = StructType.fromDDL(schema)
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields
        ]
        return spark.range(0).limit(0).selectExpr(*null_exprs)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*[f"{folder}/{part}" for part in parts])


def _scan_changes(
    spark: SparkSession, table: Table, folder: str, parts: Sequence[str]
) -> DataFrame:
    schema = f"{table.columns}, {SEQUENCE} bigint, {DELETED} boolean"
    return scan_parts(spark, schema, folder, parts)


def _get_latest_changes(table: Table, changes_df: DataFrame) -> DataFrame:
    """Return the latest change per key, preferring a row over a tombstone from the same upsert."""
    window = Window.partitionBy(*table.key).orderBy(desc(SEQUENCE), DELETED)
    return (
        changes_df.withColumn("_rank", rank().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows
