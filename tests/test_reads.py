"""Tests that loads limit how much data they scan without losing rows.

All documents, including malformed ones, are synthetic.
"""

import json
import uuid
from contextlib import contextmanager

import pytest

from tests.rows import (
    day,
    delivery,
    feed,
    create_df,
    order,
    pulls,
    sources,
    collect_tuples,
)
from tiffin.layers import tables
from tiffin.operators.cursors import LAST_TIME, read_after_arrival
from tiffin.plans.control_totals import (
    JOB_OUTPUTS,
    compute_control_totals,
    get_published_versions,
)
from tiffin.sources.catalog import ACCOUNT_COLUMNS
from tiffin.sources.delivery_system import DELIVERIES

ORDER_FEED = tables.STG_FEEDS["orders"]
ORDERS = [(f"o{n}", order(), day(n), day(n)) for n in (1, 2, 3)]


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def count_scanned_rows(df) -> int:
    """Execute ``df`` and count the rows from all file scans. Adaptive execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = [leaves.apply(index).metrics() for index in range(leaves.size())]
    return sum(
        metrics.apply("numOutputRows").value()
        for metrics in leaf_metrics
        if metrics.contains("numFiles")
    )


def test_control_totals_scan_data_shared_across_runs_once(spark, warehouse, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    accounts_df = create_df(spark, ACCOUNT_COLUMNS, [(1, "a"), (1, "a"), (None, None)])
    warehouse.overwrite(tables.STG_BONUS["users"], accounts_df)
    run_versions = [get_published_versions(warehouse)]
    for amounts in ([], [5, None]):
        sales = [(None, None, None, 1, amount, amount, 0, 0) for amount in amounts]
        warehouse.overwrite(
            tables.PRODUCT_SALES, create_df(spark, tables.PRODUCT_SALES.columns, sales)
        )
        run_versions.append(get_published_versions(warehouse))

    totals_df = compute_control_totals(warehouse, run_versions)
    assert count_scanned_rows(totals_df) == 3 + 2
    rows = collect_tuples(totals_df)
    assert len(rows) == 3 * len(JOB_OUTPUTS)
    assert [row for row in rows if row[2:] != (None, None)] == [
        (1, "stg_bonus_users_load", 3, None),
        (2, "dds_product_sales_load", 0, None),
        (2, "stg_bonus_users_load", 3, None),
        (3, "dds_product_sales_load", 2, 5),
        (3, "stg_bonus_users_load", 3, None),
    ]
    assert collect_tuples(compute_control_totals(warehouse)) == [
        row[1:] for row in rows if row[0] == 3
    ]
