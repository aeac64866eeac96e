"""Row counts and control totals for the tables published by each job in a run."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, split

from tiffin.layers import tables
from tiffin.operators.joins import union_all
from tiffin.storage.warehouse import Warehouse

# Maps each job to its output tables and the column summed as their control total.
JOB_OUTPUTS = {
    "stg_order_system_load": (tuple(tables.STG_DOCUMENTS.values()), None),
    "stg_bonus_events_load": ((tables.STG_BONUS["events"],), None),
    "stg_bonus_users_load": ((tables.STG_BONUS["users"],), None),
    "stg_bonus_ranks_load": ((tables.STG_BONUS["ranks"],), None),
    "ods_couriers_load": ((tables.ODS["couriers"],), None),
    "ods_restaurants_load": ((tables.ODS["restaurants"],), None),
    "ods_deliveries_load": ((tables.ODS["deliveries"],), "order_sum"),
    "dds_users_load": ((tables.USERS,), None),
    "dds_restaurants_load": ((tables.RESTAURANTS,), None),
    "dds_timestamps_load": ((tables.CALENDAR,), None),
    "dds_couriers_load": ((tables.COURIERS,), None),
    "dds_products_load": ((tables.PRODUCTS,), None),
    "dds_orders_load": ((tables.ORDERS,), None),
    "dds_product_sales_load": ((tables.PRODUCT_SALES,), "total_sum"),
    "dds_deliveries_load": ((tables.DELIVERIES,), "order_sum"),
    "cdm_settlement_report": ((tables.SETTLEMENT_REPORT,), "restaurant_reward_sum"),
    "cdm_courier_ledger": ((tables.COURIER_LEDGER,), "courier_reward_sum"),
}

# Maps each job to the versions of its output tables.
Versions = Mapping[str, tuple[int, ...]]


def get_published_versions(warehouse: Warehouse) -> Versions:
    """Return the current table versions, which stay readable after later loads until they expire."""
    return {
        job: tuple(warehouse.snapshot(table).version for table in outputs)
        for job, (outputs, _) in JOB_OUTPUTS.items()
    }


def compute_control_totals(
    warehouse: Warehouse, runs: Sequence[Versions] = ()
) -> DataFrame:
    """Return the current ``row_count`` and ``amount`` per ``job``; null before its first load.

    If ``runs`` holds the result of ``get_published_versions`` after each run, return totals per run,
    with ``run_no`` starting at 1. Job outputs shared by several runs are read only once.
    """
    run_numbers = defaultdict(list)
    for run_no, published in enumerate(
        runs or [get_published_versions(warehouse)], start=1
    ):
        for job, versions in published.items():
            run_numbers[job, versions].append(str(run_no))

    dfs, placeholder_rows = [], []
    for (job, versions), numbers in run_numbers.items():
        outputs, amount_col = JOB_OUTPUTS[job]
        runs_csv = ",".join(numbers)
        placeholder_rows.append(
            f"('{job}', '{runs_csv}', {0 if any(versions) else 'NULL'}, NULL)"
        )
        dfs += [
            warehouse.read(table, version).selectExpr(
                f"'{job}' AS job",
                f"'{runs_csv}' AS runs",
                "1 AS weight",
                f"CAST({amount_col or 'NULL'} AS decimal(38,4)) AS amount",
            )
            for table, version in zip(outputs, versions)
        ]
    # Placeholder rows keep a job in the result when its table is empty.
    placeholder_sql = (
        f"VALUES {', '.join(placeholder_rows)} AS jobs(job, runs, weight, amount)"
    )
    totals = (
        union_all([*dfs, warehouse.spark.sql(placeholder_sql)])
        .groupBy("job", "runs")
        .agg(F.sum("weight").alias("row_count"), F.sum("amount").alias("amount"))
    )
    exploded_run_no = explode(split("runs", ",").cast("array<int>")).alias("run_no")
    return (totals.select(exploded_run_no, "*") if runs else totals).drop("runs")
