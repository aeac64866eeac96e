"""Sandbox runs of the jobs that maintain the ODS delivery tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tiffin.functions.times import time_literal
from tiffin.layers import tables
from tiffin.layers.operational import load_typed, merge_columns
from tiffin.layers.strict_pulls import load_valid_pulls
from tiffin.operators.cursors import LAST_TIME
from tiffin.operators.joins import union_all
from tiffin.plans.trial import create_sandbox
from tiffin.session import materialize, run_concurrently
from tiffin.sources.catalog import DEFAULT_CUTOFF, loaded_before
from tiffin.sources.delivery_system import COURIERS, DELIVERIES, RESTAURANTS, Entity
from tiffin.sources.order_system import TOTAL_TYPE
from tiffin.storage.table import Table

SETTLED_DELIVERIES = Table(
    "ods.settled_deliveries", tables.DELIVERY_COLUMNS, key=("delivery_id",)
)

# Columns a customer can still update after a delivery is settled.
CORRECTABLE_COLUMNS = ("rate", "tip_sum")


def ods_couriers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pulls and return the ODS couriers, each tagged with the pull that last changed it."""
    return _load_ods_table(spark, folder, COURIERS)


def ods_restaurants_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pulls and return the ODS restaurants, each tagged with the pull that last changed it."""
    return _load_ods_table(spark, folder, RESTAURANTS)


def ods_deliveries_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pulls and return the ODS deliveries, each tagged with the pull that last changed it."""
    return _load_ods_table(spark, folder, DELIVERIES)


def strict_pull_load(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each delivery pull as a whole and return its validation and load results."""
    warehouse, sources = create_sandbox(spark, folder)
    return load_valid_pulls(warehouse, sources[DELIVERIES.source])


def snapshot_rollback_and_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return ODS delivery control totals after each of two loads, a rollback and a replay."""
    warehouse, sources = create_sandbox(spark, folder)
    table = tables.ODS["deliveries"]
    pulls = sources[DELIVERIES.source]

    def compute_totals(stage: int) -> DataFrame:
        return warehouse.read(table).agg(
            lit(stage).alias("stage"),
            *_control_total_aggregates(),
            F.max("updated_ts").alias("watermark_ts"),
        )

    load_typed(warehouse, DELIVERIES, pulls.where(loaded_before(DEFAULT_CUTOFF)))
    initial_totals = compute_totals(1)
    initial_version = warehouse.snapshot(table).version
    load_typed(warehouse, DELIVERIES, pulls)
    incremental_totals = compute_totals(2)
    warehouse.roll_back(table, initial_version)
    rollback_totals = compute_totals(3)
    load_typed(warehouse, DELIVERIES, pulls)
    return union_all(
        [initial_totals, incremental_totals, rollback_totals, compute_totals(4)]
    )


def warehouse_version_retention(
    spark: SparkSession, folder: str, retain_last: int = 3
) -> DataFrame:
    """Load ODS deliveries one pull at a time, compact, and keep only ``retain_last`` versions.

    Returns one row per pull with its changed row count and, if its version is retained, that
    version's control totals.
    """
    warehouse, sources = create_sandbox(spark, folder)
    table = tables.ODS["deliveries"]
    pulls = sources[DELIVERIES.source]
    load_log = []
    for (pull_ts,) in (
        pulls.select("load_ts").distinct().orderBy("load_ts").toLocalIterator()
    ):
        pull = pulls.where(col("load_ts") == time_literal(pull_ts))
        changed_rows = load_typed(warehouse, DELIVERIES, pull)
        version = warehouse.snapshot(table).version if changed_rows else None
        load_log.append((pull_ts, changed_rows, version))
    warehouse.compact(table)
    warehouse.expire(table, retain_last)

    def compute_totals(version: int) -> DataFrame:
        watermark = lit(warehouse.snapshot(table, version).state.get(LAST_TIME)).cast(
            "timestamp_ntz"
        )
        return warehouse.read(table, version).agg(
            lit(version).alias("version"),
            *_control_total_aggregates(),
            watermark.alias("watermark_ts"),
        )

    versions = range(warehouse.snapshot(table).version + 1)
    retained_totals = union_all(
        compute_totals(v) for v in versions if not warehouse.is_expired(table, v)
    )
    state_expr = """CASE WHEN changed_rows = 0 THEN 'no_version'
                    WHEN row_count IS NULL THEN 'expired' ELSE 'retained' END AS state"""
    return (
        spark.createDataFrame(
            load_log, "load_ts timestamp_ntz, changed_rows bigint, version int"
        )
        .join(retained_totals, "version", "left")
        .selectExpr(
            "load_ts",
            "changed_rows",
            state_expr,
            *retained_totals.drop("version").columns,
        )
    )


def delivery_partial_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load pre-cutoff pulls as settled, then upsert the rest, updating only rating and tip."""
    warehouse, sources = create_sandbox(spark, folder)
    pulls = sources[DELIVERIES.source]
    is_before_cutoff = loaded_before(DEFAULT_CUTOFF)
    _, updates = run_concurrently(
        spark,
        lambda: warehouse.overwrite(
            SETTLED_DELIVERIES, DELIVERIES.current(pulls.where(is_before_cutoff))
        ),
        lambda: materialize(DELIVERIES.current(pulls.where(~is_before_cutoff))),
    )
    target = warehouse.read(SETTLED_DELIVERIES)
    merge_columns(warehouse, SETTLED_DELIVERIES, updates, CORRECTABLE_COLUMNS)

    merged = warehouse.read(SETTLED_DELIVERIES)
    action = (
        when(col("in_target").isNull(), "inserted")
        .when(col("in_source").isNull(), "untouched")
        .otherwise("matched")
    )
    return (
        merged.join(
            target.selectExpr("delivery_id", "true AS in_target"), "delivery_id", "left"
        )
        .join(
            updates.selectExpr("delivery_id", "true AS in_source"),
            "delivery_id",
            "left",
        )
        .select(*merged.columns, action.alias("action"))
    )


def _control_total_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        zeroifnull(F.sum("order_sum")).cast(TOTAL_TYPE).alias("order_total_sum"),
        zeroifnull(F.sum("tip_sum")).cast(TOTAL_TYPE).alias("tips_sum"),
    ]


def _load_ods_table(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    warehouse, sources = create_sandbox(spark, folder)
    load_typed(warehouse, entity, sources[entity.source])
    return warehouse.read(tables.ODS[entity.endpoint])
