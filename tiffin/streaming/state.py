"""Table-backed streaming state for deduplication and tracking the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.operators.joins import union_all
from tiffin.operators.merge import is_source_newer
from tiffin.operators.narrowing import find_new_rows
from tiffin.session import materialize
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Load


def insert_if_absent(load: Load, table: Table, df: DataFrame) -> DataFrame:
    """Append and return rows whose key is not in the table. ``df`` must already be deduplicated."""
    return load.append(find_new_rows(df, load.read(table), table.key), table)


def upsert_if_newer(
    load: Load, table: Table, df: DataFrame, recency_columns: Sequence[str]
) -> DataFrame:
    """Upsert and return rows that are new or newer than stored. ``df`` must have unique keys."""
    return load.upsert(
        load.changed_by(df, table, when=is_source_newer(*recency_columns)), table
    )


def get_published_rows(load: Load, table: Table, df: DataFrame) -> DataFrame:
    """Return the table's rows for the keys in ``df``, as they were before this load."""
    return load.warehouse.read(table, load.version, among=df.select(*table.key))


def get_affected_groups(group_columns: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Return the distinct grouping keys across all ``dfs``."""
    return materialize(union_all(df.select(*group_columns) for df in dfs).distinct())
