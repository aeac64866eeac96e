"""Courier ledger: pay aggregated by courier and order month."""

from __future__ import annotations

import logging
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, month, when, year

from tiffin.functions.pay import by_tier, mean_rating
from tiffin.layers import tables
from tiffin.layers.dimensions import to_courier_dimension
from tiffin.layers.links import follow_link
from tiffin.layers.settlement import PROCESSING_FEE_SHARE
from tiffin.layers.tables import COURIER_LEDGER, LEDGER_VIOLATIONS
from tiffin.operators.constraints import (
    ConstraintError,
    Range,
    all_not_null,
    find_range_violations,
    find_overflows,
    find_duplicate_keys,
)
from tiffin.operators.joins import join_dimension, union_all
from tiffin.session import materialize, materialize_all
from tiffin.sources.catalog import Sources, loaded_before
from tiffin.sources.delivery_system import COURIERS, DELIVERIES
from tiffin.sources.order_system import (
    get_latest_states,
    latest_orders,
    parse_order_states,
)
from tiffin.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LEDGER_KEY = COURIER_LEDGER.key

# The share of tips paid out to the courier.
TIP_SHARE = Decimal("0.95")

# Valid value ranges for ledger columns.
LEDGER_RANGES = (
    Range("settlement_year", 2022, 2500),
    Range("settlement_month", 1, 12),
    Range("orders_count", 0),
    Range("order_total_sum", 0),
    Range("rate_avg", 0, 5),
    Range("order_processing_fee", 0),
    Range("courier_order_sum", 0),
    Range("courier_tips_sum", 0),
    Range("courier_reward_sum", 0),
)


def assign_ledger_groups(
    deliveries: DataFrame, couriers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Enrich parsed deliveries with the ledger's grouping columns: courier and order month.

    ``courier_key`` and ``order_key`` are null if the courier or order has no match. ``orders``
    must contain ``order_key`` and ``order_ts``; its other attributes are passed through.
    """
    enriched = deliveries.selectExpr(
        "delivery_id",
        "order_id",
        "courier_id",
        "rate",
        "order_sum",
        "tip_sum",
        "load_ts",
        "row_id",
    )
    couriers = couriers.selectExpr(
        "courier_key AS courier_id", "courier_key", "courier_name"
    )
    orders = orders.withColumns(
        {
            "order_id": col("order_key"),
            "settlement_year": year("order_ts"),
            "settlement_month": month("order_ts"),
        }
    ).drop("order_ts", "load_ts", "row_id")
    enriched = join_dimension(
        join_dimension(enriched, orders, ["order_id"]), couriers, ["courier_id"]
    )
    return enriched.drop("order_id", "courier_id")


def get_current_couriers(sources: Sources) -> DataFrame:
    """Return each courier's ``courier_key`` and current ``courier_name`` from the raw pulls."""
    couriers = to_courier_dimension(COURIERS.current(sources[COURIERS.source]))
    return couriers.select("courier_key", "courier_name")


def read_ledger_deliveries_from_sources(sources: Sources) -> DataFrame:
    """Read enriched deliveries from raw documents, bypassing the intermediate layers."""
    return assign_ledger_groups(
        DELIVERIES.current(sources[DELIVERIES.source]),
        get_current_couriers(sources),
        latest_orders(sources["ordersystem_orders"], "order_ts"),
    )


def build_cutoff_and_current_ledgers(
    sources: Sources, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build ledgers for documents loaded before ``cutoff`` and for all documents, parsing once."""
    deliveries, couriers, orders = materialize_all(
        DELIVERIES.valid(sources[DELIVERIES.source]).drop(
            "address", "order_ts", "delivery_ts"
        ),
        COURIERS.valid(sources[COURIERS.source]),
        parse_order_states(sources["ordersystem_orders"], "order_ts"),
    )

    def build_filtered_ledger(condition: Column) -> DataFrame:
        enriched = assign_ledger_groups(
            DELIVERIES.last_winners(deliveries.where(condition)),
            to_courier_dimension(COURIERS.last_winners(couriers.where(condition))),
            get_latest_states(orders.where(condition)),
        )
        return build_ledger(enriched)

    return build_filtered_ledger(loaded_before(cutoff)), build_filtered_ledger(
        lit(True)
    )


def read_order_months(warehouse: Warehouse) -> DataFrame:
    """Return ``order_id``, ``order_key`` and the settlement year and month of each published order."""
    orders = warehouse.read(tables.ORDERS).selectExpr(
        "id AS order_id", "order_key", "timestamp_id"
    )
    month_columns = "ts_year AS settlement_year", "ts_month AS settlement_month"
    return follow_link(
        warehouse, orders, "timestamp_id", tables.CALENDAR, *month_columns
    )


def read_ledger_deliveries_from_warehouse(warehouse: Warehouse) -> DataFrame:
    """Read enriched deliveries from the published fact table and its dimensions."""
    facts = warehouse.read(tables.DELIVERIES).drop("courier_key", "order_key")
    enriched = join_dimension(facts, read_order_months(warehouse), ["order_id"])
    courier_columns = "courier_key", "courier_name"
    return follow_link(
        warehouse, enriched, "courier_id", tables.COURIERS, *courier_columns
    )


def group_rating() -> Column:
    """Return a ledger group's mean rating, or null if its courier or month is missing."""
    return when(all_not_null(LEDGER_KEY), mean_rating("rate"))


def build_ledger(deliveries: DataFrame) -> DataFrame:
    """Return the result of ``compute_ledger_totals`` cast to the ledger schema."""
    return COURIER_LEDGER.conform(compute_ledger_totals(deliveries))


def compute_ledger_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate enriched deliveries by courier and month, in types wide enough to avoid overflow.

    The pay tier depends on the monthly mean rating, but the minimum pay applies per delivery. Pay
    is therefore summed for every tier and the matching sum is selected afterwards. This needs only
    one aggregation, which combines map-side however many deliveries a courier has.
    """
    rating = group_rating()
    pay = by_tier(rating, lambda tier: F.sum(tier.pay(col("order_sum"))))
    totals = deliveries.groupBy(*LEDGER_KEY, "courier_name").agg(
        count_distinct("order_key").alias("orders_count"),
        F.sum("order_sum").alias("order_total_sum"),
        rating.alias("rate_avg"),
        F.round(pay, 2).alias("courier_order_sum"),
        F.sum("tip_sum").alias("courier_tips_sum"),
    )
    fee = col("order_total_sum") * lit(PROCESSING_FEE_SHARE)
    reward = col("courier_order_sum") + col("courier_tips_sum") * lit(TIP_SHARE)
    return totals.withColumns(
        {
            "order_processing_fee": F.round(fee, 2),
            "courier_reward_sum": F.round(reward, 2),
        }
    )


def find_ledger_violations(ledger: DataFrame, couriers: DataFrame) -> DataFrame:
    """Find out-of-range values, duplicate keys, and couriers missing from the dimension."""
    duplicate_keys = find_duplicate_keys(ledger, LEDGER_KEY).selectExpr(
        *LEDGER_KEY, "'unique_key' AS column_name", "double(row_count) AS bad_value"
    )
    unmatched_couriers = (
        ledger.where(col("courier_key").isNotNull())
        .join(couriers, "courier_key", "left_anti")
        .selectExpr(
            *LEDGER_KEY, "'courier_key' AS column_name", "double(NULL) AS bad_value"
        )
    )
    return union_all(
        [
            find_range_violations(ledger, LEDGER_KEY, LEDGER_RANGES),
            duplicate_keys,
            unmatched_couriers,
        ]
    )


def publish_ledger(
    warehouse: Warehouse,
    ledger: DataFrame,
    couriers: DataFrame,
    strict: bool = False,
    upsert: bool = False,
) -> bool:
    """Record constraint violations and publish the ledger. Return whether it was published.

    Overwrites the stored ledger by default. With ``upsert``, merges by key and retains groups
    missing from ``ledger``. With ``strict``, any violation leaves the previously published ledger
    in place. A total that overflows its column type is recorded as a violation and raises
    ``ConstraintError``.
    """
    ledger = materialize(ledger)
    overflows = find_overflows(ledger, LEDGER_KEY, COURIER_LEDGER.schema)
    if not overflows.isEmpty():
        warehouse.overwrite(LEDGER_VIOLATIONS, overflows)
        raise ConstraintError(
            f"totals overflow the ledger: see {LEDGER_VIOLATIONS.name}"
        )

    load = warehouse.begin(COURIER_LEDGER)
    if upsert:
        load.upsert(ledger)
    else:
        load.replace(ledger)
    warehouse.overwrite(
        LEDGER_VIOLATIONS, find_ledger_violations(load.read(), couriers)
    )
    if strict and not warehouse.read(LEDGER_VIOLATIONS).isEmpty():
        logger.warning(
            "%s not published: see %s", COURIER_LEDGER.name, LEDGER_VIOLATIONS.name
        )
        return False
    load.publish()
    return True


def rebuild_ledger(
    warehouse: Warehouse, strict: bool = False, upsert: bool = False
) -> bool:
    """Recompute the ledger from the published delivery fact table and call ``publish_ledger``."""
    ledger = compute_ledger_totals(read_ledger_deliveries_from_warehouse(warehouse))
    return publish_ledger(
        warehouse, ledger, warehouse.read(tables.COURIERS), strict, upsert
    )
