"""End-to-end sandbox runs of the warehouse: full loads, incremental loads and crash recovery."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, map_from_arrays, max_by, min_by

from tiffin.audits.accounting import reconcile_rows
from tiffin.audits.integrity import check_integrity
from tiffin.layers import tables
from tiffin.layers.load_settings import progress, set_settings
from tiffin.operators.cursors import INITIAL_ID_CURSOR, LAST_ID, LAST_TIME
from tiffin.operators.joins import union_all
from tiffin.plans.control_totals import compute_control_totals, get_published_versions
from tiffin.plans.schedule import run_operational, run_staging, run_warehouse
from tiffin.plans.trial import create_sandbox
from tiffin.sources.catalog import DEFAULT_CUTOFF
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Snapshot, Warehouse

# Workflow key of each job that resumes from a single id or timestamp cursor.
_CURSOR_OF_JOB = {
    "stg_bonus_events_load": "event_bonus_system_stg",
    "stg_bonus_users_load": "user_bonus_system_stg",
    "stg_bonus_ranks_load": "rank_bonus_system_stg",
    "ods_couriers_load": "ods_couriers",
    "ods_restaurants_load": "ods_restaurants",
    "ods_deliveries_load": "ods_deliveries",
    "dds_couriers_load": "dds_dm_couriers",
    "dds_deliveries_load": "dds_fct_delivery",
}


class InjectedFailure(Exception):
    """Raised to abort a run deliberately when testing crash recovery."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse view that fails after writing the ``stop_at`` table but before committing it."""

    def __init__(self, warehouse: Warehouse, stop_at: Table) -> None:
        super().__init__(warehouse.spark, warehouse.folder.root)
        self.stop_at = stop_at

    def commit(self, table: Table, snapshot: Snapshot) -> None:
        if table == self.stop_at:
            raise InjectedFailure(table.name)
        super().commit(table, snapshot)


def warehouse_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four layers once and return each job's row count and control total."""
    warehouse, sources = create_sandbox(spark, folder)
    run_warehouse(warehouse, sources)
    return compute_control_totals(warehouse)


def warehouse_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals after an initial load, an incremental load and a rerun with no new data."""
    warehouse, sources = create_sandbox(spark, folder)
    run_versions = []
    for run_sources in [sources.before(DEFAULT_CUTOFF), sources, sources]:
        run_warehouse(warehouse, run_sources)
        run_versions.append(get_published_versions(warehouse))
    return compute_control_totals(warehouse, run_versions)


def warehouse_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Fail just before the sales fact commits, restart, and return the row counts at both points."""
    warehouse, sources = create_sandbox(spark, folder)
    with suppress(InjectedFailure):
        run_warehouse(
            FaultInjectingWarehouse(warehouse, stop_at=tables.PRODUCT_SALES), sources
        )
    versions_at_failure = get_published_versions(warehouse)
    run_warehouse(warehouse, sources)
    totals = compute_control_totals(
        warehouse, [versions_at_failure, get_published_versions(warehouse)]
    )
    return totals.groupBy("job").agg(
        min_by("row_count", "run_no").alias("rows_at_stop"),
        *[max_by(name, "run_no").alias(name) for name in ("row_count", "amount")],
    )


def warehouse_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four layers once and count the rows that violate each table's constraints."""
    warehouse, sources = create_sandbox(spark, folder)
    run_warehouse(warehouse, sources)
    return check_integrity(warehouse)


def warehouse_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staging and ODS layers, then reconcile source row counts by outcome."""
    warehouse, sources = create_sandbox(spark, folder)
    run_staging(warehouse, sources)
    run_operational(warehouse)
    reconcile_rows(warehouse, sources)
    return warehouse.read(tables.ROW_RECONCILIATION)


def warehouse_state_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load bonus events and deliveries from the cutoff, then reset both cursors and backfill.

    Returns the control totals and the stored cursors after each of the two runs.
    """
    warehouse, sources = create_sandbox(spark, folder)
    pre_cutoff_events = sources.before(DEFAULT_CUTOFF)["bonussystem_events"]
    last_event_id = pre_cutoff_events.agg(
        greatest(F.max("id"), lit(INITIAL_ID_CURSOR))
    ).first()[0]
    initial_cursors = {
        "event_bonus_system_stg": {LAST_ID: last_event_id},
        "dds_fct_delivery": {LAST_TIME: str(DEFAULT_CUTOFF)},
    }
    workflow_keys = map_from_arrays(
        lit(list(_CURSOR_OF_JOB)), lit(list(_CURSOR_OF_JOB.values()))
    )
    run_versions, run_cursors = [], []
    for run_no, settings in enumerate(
        [initial_cursors, dict.fromkeys(initial_cursors)], start=1
    ):
        for workflow_key, state in settings.items():
            set_settings(warehouse, workflow_key, state)
        run_warehouse(warehouse, sources)
        run_versions.append(get_published_versions(warehouse))
        stored_cursors = progress(
            union_all(map(warehouse.read, tables.LOAD_SETTINGS.values()))
        )
        run_cursors.append(stored_cursors.withColumn("run_no", lit(run_no)))
    totals = compute_control_totals(warehouse, run_versions).withColumn(
        "workflow_key", workflow_keys[col("job")]
    )
    return totals.join(
        union_all(run_cursors), ["run_no", "workflow_key"], "left"
    ).selectExpr("run_no", "job", "row_count", "amount", "value AS cursor_value")
