"""Reconcile every source row against the published warehouse to detect data loss.

Each row gets the first outcome that applies: ``repeat`` (a duplicate of a bonus row),
``excluded`` (at or below the initial cursor), ``rejected`` (invalid and quarantined),
``superseded`` (a later row has the same key), ``stored`` (matches a published row), ``lost``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tiffin.functions.times import truncate_to_day, time_literal
from tiffin.layers import tables
from tiffin.operators.constraints import all_not_null
from tiffin.operators.cursors import INITIAL_ID_CURSOR
from tiffin.operators.joins import join_dimension, union_all
from tiffin.session import materialize
from tiffin.sources.catalog import COLLECTIONS, Sources
from tiffin.sources.delivery_system import ENTITIES, Entity
from tiffin.sources.order_system import INITIAL_WATERMARK
from tiffin.storage.warehouse import Warehouse


def reconcile_rows(warehouse: Warehouse, sources: Sources) -> bool:
    """Publish row counts per outcome and the ids of lost rows. Return True if no rows are lost.

    This does not load source data, so rows pending the next run are counted as lost.
    """
    outcome_dfs = [
        _classify_feed_rows(warehouse, name, sources) for name in COLLECTIONS
    ]
    outcome_dfs += [
        _classify_bonus_rows(warehouse, name, sources) for name in tables.STG_BONUS
    ]
    outcome_dfs += [
        _classify_pull_rows(warehouse, entity, sources) for entity in ENTITIES
    ]
    lost_row_id = when(col("outcome") == "lost", col("row_id")).alias("row_id")
    group_columns = ["table_name", "load_date", "outcome"]
    total_rows = F.sum("row_count").alias("row_count")
    counts_df = materialize(
        union_all(outcome_dfs).groupBy(*group_columns, lost_row_id).agg(total_rows)
    )

    load = warehouse.begin(tables.ROW_RECONCILIATION)
    load.replace(counts_df.groupBy(*group_columns).agg(total_rows))
    lost_df = load.replace(counts_df.where("outcome = 'lost'"), tables.LOST_ROWS)
    load.publish()
    return lost_df.isEmpty()


def _classify_feed_rows(
    warehouse: Warehouse, collection: str, sources: Sources
) -> DataFrame:
    source_name = f"ordersystem_{collection}"
    row_hash = _content_hash(["object_id", "update_ts", "object_value"])
    source_df = sources[source_name].select(
        col("id").alias("row_id"), "object_id", "update_ts", "load_ts", row_hash
    )
    source_df = _flag_superseded_rows(
        source_df, "object_id", struct("update_ts", "row_id")
    )
    stored_df = warehouse.read(tables.STG_DOCUMENTS[collection]).select(row_hash)
    is_excluded = col("update_ts") <= time_literal(INITIAL_WATERMARK)
    outcome = when(is_excluded, "excluded").when(col("is_superseded"), "superseded")
    return _assign_outcomes(source_name, source_df, stored_df, outcome)


def _classify_bonus_rows(
    warehouse: Warehouse, name: str, sources: Sources
) -> DataFrame:
    source_name = f"bonussystem_{name}"
    table = tables.STG_BONUS[name]
    row_hash = _content_hash(table.schema.names)
    is_valid = all_not_null(table.schema.names)
    source_df = (
        table.conform(sources[source_name])
        .groupBy(col("id").alias("row_id"), row_hash, is_valid.alias("is_valid"))
        .agg(
            count("*").alias("copies"), lit(None).cast("timestamp_ntz").alias("load_ts")
        )
    )
    quarantined_df = warehouse.read(tables.STG_BONUS_REJECTS[name]).selectExpr(
        "id AS row_id"
    )
    outcome = when(col("row_id") <= INITIAL_ID_CURSOR, "excluded").when(
        *_invalid_row_case()
    )
    stored_df = warehouse.read(table).select(row_hash)
    deduplicated_df = _assign_outcomes(
        source_name,
        _flag_matching_rows(source_df, quarantined_df, "is_quarantined"),
        stored_df,
        outcome,
    )
    duplicates_df = source_df.where("copies > 1").selectExpr(
        f"'{source_name}' AS table_name",
        "row_id",
        "'repeat' AS outcome",
        "copies - 1 AS row_count",
    )
    return deduplicated_df.unionByName(duplicates_df, allowMissingColumns=True)


def _classify_pull_rows(
    warehouse: Warehouse, entity: Entity, sources: Sources
) -> DataFrame:
    row_hash = _content_hash(list(entity.fields))
    typed_df = entity.typed(sources[entity.source])
    source_df = materialize(
        typed_df.select("row_id", "load_ts", entity.key, "is_valid", row_hash)
    )
    sort_key = when(col("is_valid"), struct("load_ts", "row_id"))
    quarantined_df = warehouse.read(tables.ODS_REJECTS[entity.endpoint]).select(
        "row_id"
    )
    source_df = _flag_matching_rows(
        _flag_superseded_rows(source_df, entity.key, sort_key),
        quarantined_df,
        "is_quarantined",
    )
    stored_df = warehouse.read(tables.ODS[entity.endpoint]).select(row_hash)
    outcome = when(*_invalid_row_case()).when(col("is_superseded"), "superseded")
    return _assign_outcomes(entity.source, source_df, stored_df, outcome)


def _content_hash(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash of the columns, used to avoid shuffling the full values."""
    values = array(*[col(name).cast("string") for name in columns])
    return unhex(sha2(to_json(values), 256)).alias("content")


def _invalid_row_case() -> tuple[Column, Column]:
    return ~col("is_valid"), when(col("is_quarantined"), "rejected").otherwise("lost")


def _flag_matching_rows(
    df: DataFrame, lookup_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: true for rows with a match in ``lookup_df``, null otherwise."""
    return join_dimension(
        df, lookup_df.distinct().withColumn(flag_column, lit(True)), lookup_df.columns
    )


def _flag_superseded_rows(
    df: DataFrame, key_column: str, sort_key: Column
) -> DataFrame:
    latest_df = df.groupBy(key_column).agg(F.max(sort_key).alias("newest"))
    return join_dimension(df, latest_df, [key_column]).withColumn(
        "is_superseded", sort_key < col("newest")
    )


def _assign_outcomes(
    source_name: str, source_df: DataFrame, stored_df: DataFrame, outcome: Column
) -> DataFrame:
    """Apply ``outcome``; remaining rows are stored if their hash is in ``stored_df``, else lost."""
    return _flag_matching_rows(source_df, stored_df, "is_stored").select(
        lit(source_name).alias("table_name"),
        "row_id",
        truncate_to_day("load_ts").alias("load_date"),
        outcome.when(col("is_stored"), "stored").otherwise("lost").alias("outcome"),
        lit(1).cast("bigint").alias("row_count"),
    )
