"""Audits of delivery API pulls: validation, duplicate keys and change detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tiffin.layers.operational import detect_pull_changes
from tiffin.layers.tables import (
    DELIVERY_COLUMNS,
    REJECTED_DOCUMENT_COLUMNS,
    define_rejects_table,
)
from tiffin.operators.joins import join_dimension, union_all
from tiffin.operators.ordered import OrderedGroups
from tiffin.session import cached, run_concurrently
from tiffin.sources.catalog import Sources
from tiffin.sources.delivery_system import (
    COURIERS,
    DELIVERIES,
    ENTITIES,
    RESTAURANTS,
    Entity,
    filter_valid,
)
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

VALIDATED_DELIVERIES = Table(
    "ods.screened_deliveries",
    f"row_id bigint, load_ts timestamp_ntz, {DELIVERY_COLUMNS}",
)
REJECTED_DELIVERIES = define_rejects_table(
    VALIDATED_DELIVERIES, REJECTED_DOCUMENT_COLUMNS
)


def validate_and_store_deliveries(warehouse: Warehouse, pulls: DataFrame) -> None:
    """Store each row exactly once: typed if valid, otherwise as raw text with validation errors."""
    load = warehouse.begin(VALIDATED_DELIVERIES)
    with cached(DELIVERIES.typed(pulls)) as typed_df:
        run_concurrently(
            warehouse.spark,
            lambda: load.replace(filter_valid(typed_df)),
            lambda: load.replace(DELIVERIES.rejects(typed_df), REJECTED_DELIVERIES),
        )
    load.publish()


def find_duplicate_keys_per_pull(entity: Entity, pulls: DataFrame) -> DataFrame:
    """Find keys with multiple valid rows in one pull; ``variants > 1`` indicates a conflict."""
    return (
        entity.valid(pulls)
        .groupBy("load_ts", col(entity.key).alias("object_key"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(*entity.values).alias("variants"),
            F.max("row_id").alias("winner_id"),
        )
        .where(col("row_count") > 1)
    )


def detect_field_changes(pulls: DataFrame) -> DataFrame:
    """Return each delivery's insert and update events, with the JSON names of changed fields."""
    previous = col("previous")
    changed_fields = [
        when(col(name) != previous[name], DELIVERIES.fields[name].path)
        for name in sorted(
            DELIVERIES.values, key=lambda name: DELIVERIES.fields[name].path
        )
    ]
    return detect_pull_changes(DELIVERIES, DELIVERIES.valid(pulls)).select(
        "delivery_id",
        "load_ts",
        when(previous.isNull(), "insert").otherwise("update").alias("change_type"),
        when(previous.isNotNull(), concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        "rate",
        "tip_sum",
        previous["rate"].alias("old_rate"),
        previous["tip_sum"].alias("old_tip_sum"),
    )


def diff_full_pulls(entity: Entity, pulls: DataFrame) -> DataFrame:
    """Detect records added, renamed, removed or re-added between consecutive full snapshots.

    A key occurs at most once per pull. Its previous and next occurrences are compared with the
    adjacent pulls, which avoids a cross join of keys and pulls.
    """
    load_ts = col("load_ts")
    name = col("name")
    null_name = lit(None).cast("string")
    pull_times = OrderedGroups.of(pulls.select("load_ts").distinct(), [], ["load_ts"])
    pull_times = pull_times.with_previous("previous_pull", load_ts).with_next(
        "next_pull", load_ts
    )

    key_window = Window.partitionBy("object_id").orderBy("load_ts")
    snapshots = entity.pull_winners(entity.valid(pulls)).withColumns(
        {
            "last_seen": lag(load_ts).over(key_window),
            "last_name": lag(name).over(key_window),
            "next_seen": lead(load_ts).over(key_window),
        }
    )

    def build_change(
        change_type: str, pull_ts: Column, old_name: Column, new_name: Column
    ) -> Column:
        return struct(
            pull_ts.alias("load_ts"),
            lit(change_type).alias("change_type"),
            old_name.alias("old_name"),
            new_name.alias("new_name"),
        )

    last_seen = col("last_seen")
    next_pull = col("next_pull")
    upsert_event = (
        when(last_seen.isNull(), build_change("added", load_ts, null_name, name))
        .when(
            last_seen != col("previous_pull"),
            build_change("returned", load_ts, null_name, name),
        )
        .when(
            col("last_name") != name,
            build_change("renamed", load_ts, col("last_name"), name),
        )
    )
    is_deleted = next_pull.isNotNull() & ~next_pull.eqNullSafe(col("next_seen"))
    delete_event = when(is_deleted, build_change("removed", next_pull, name, null_name))
    return join_dimension(snapshots, pull_times.rows, ["load_ts"]).select(
        "object_id", inline(array_compact(array(upsert_event, delete_event)))
    )


def delivery_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine invalid delivery documents and return one row per document and reason."""
    warehouse = Warehouse.scratch(spark)
    validate_and_store_deliveries(
        warehouse, Sources.from_folder(spark, source_dir)[DELIVERIES.source]
    )
    return warehouse.read(REJECTED_DELIVERIES).selectExpr(
        "row_id AS id", "load_ts", "inline(problems)"
    )


def duplicate_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate keys within each pull of every endpoint, whether or not values conflict."""
    sources = Sources.from_folder(spark, source_dir)
    return union_all(
        _add_entity_column(e, find_duplicate_keys_per_pull(e, sources[e.source]))
        for e in ENTITIES
    )


def delivery_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the deliveries inserted or updated by each pull, excluding unchanged rows."""
    return detect_field_changes(
        Sources.from_folder(spark, source_dir)[DELIVERIES.source]
    )


def full_pull_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report changes between consecutive courier and restaurant snapshots, including deletes."""
    sources = Sources.from_folder(spark, source_dir)
    return union_all(
        _add_entity_column(entity, diff_full_pulls(entity, sources[entity.source]))
        for entity in (COURIERS, RESTAURANTS)
    )


def _add_entity_column(entity: Entity, df: DataFrame) -> DataFrame:
    return df.select(lit(entity.endpoint).alias("entity"), "*")
