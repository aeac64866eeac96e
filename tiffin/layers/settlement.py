"""Settlement report: the daily amount owed to each restaurant for its closed orders."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tiffin.functions.times import truncate_to_day
from tiffin.layers import tables
from tiffin.layers.facts import ITEM_KEY, order_items
from tiffin.layers.histories import name_states, with_restaurant_version
from tiffin.layers.tables import SETTLEMENT_REPORT
from tiffin.operators.constraints import require_unique
from tiffin.operators.history import current_states, states_before
from tiffin.operators.joins import join_dimension
from tiffin.session import materialize, run_concurrently
from tiffin.sources.bonus_system import explode_bonus_lines, extract_transactions
from tiffin.sources.catalog import Sources, loaded_before
from tiffin.sources.order_system import (
    CLOSED,
    get_latest_states,
    latest_orders,
    parse_order_states,
)
from tiffin.storage.warehouse import Warehouse

# The share of an order's value that the platform keeps.
PROCESSING_FEE_SHARE = Decimal("0.25")

# Order fields required by the report.
SETTLEMENT_FIELDS = ("order_status", "order_ts", "restaurant_key", "items")

_GROUP_COLUMNS = (
    "restaurant_key",
    "restaurant_from",
    "restaurant_name",
    "settlement_date",
)


def is_settled() -> Column:
    """Return a predicate matching closed orders with a non-null ``order_ts``."""
    return (col("order_status") == CLOSED) & col("order_ts").isNotNull()


def aggregate_settlements(sales: DataFrame) -> DataFrame:
    """Aggregate sales by restaurant version and day. ``orders_count`` counts items, not orders."""
    totals = sales.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("item_count").alias("orders_count"),
        F.sum("total_sum").cast("decimal(28,2)").alias("orders_total_sum"),
        F.sum("bonus_payment").cast("decimal(28,2)").alias("orders_bonus_payment_sum"),
        F.sum("bonus_grant").alias("orders_bonus_granted_sum"),
    )
    fee = col("orders_total_sum") * lit(PROCESSING_FEE_SHARE)
    reward = col("orders_total_sum") - fee - col("orders_bonus_payment_sum")
    return SETTLEMENT_REPORT.conform(
        totals.withColumns(
            {"order_processing_fee": fee, "restaurant_reward_sum": reward}
        )
    )


def aggregate_bonus_lines(bonus_lines: DataFrame) -> DataFrame:
    """Return the bonus line count and summed bonus amounts per order and product."""
    return bonus_lines.groupBy(*ITEM_KEY).agg(
        count("*").alias("line_count"),
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
    )


def assign_settlement_groups(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Enrich orders with the report's grouping columns; ``settlement_date`` is null if unsettled."""
    enriched_orders = with_restaurant_version(orders, versions, at="update_ts")
    return enriched_orders.withColumn(
        "settlement_date", when(is_settled(), truncate_to_day("order_ts"))
    )


def build_report_from_orders(
    enriched_orders: DataFrame, bonuses: DataFrame
) -> DataFrame:
    """Build the report from enriched orders and the output of ``aggregate_bonus_lines``.

    The sales fact table repeats an item once per bonus line. Weighting each item by its line count
    gives the same totals without the join fan-out.
    """
    settled_orders = enriched_orders.where(col("settlement_date").isNotNull())
    items = order_items(settled_orders.select("order_key", "items", *_GROUP_COLUMNS))
    weight = coalesce("line_count", lit(1))
    sales = items.join(bonuses, [*ITEM_KEY], "left").withColumn(
        "item_count", col("quantity") * weight
    )
    return aggregate_settlements(
        sales.withColumns(
            {
                "total_sum": col("price") * col("item_count"),
                "bonus_payment": zeroifnull("bonus_payment"),
                "bonus_grant": zeroifnull("bonus_grant"),
            }
        )
    )


def build_report_from_sources(
    sources: Sources, versions: DataFrame | None = None
) -> DataFrame:
    """Build the report from raw documents and events, bypassing the intermediate layers."""
    if versions is None:
        versions = current_states(name_states(sources["ordersystem_restaurants"]))
    orders = latest_orders(sources["ordersystem_orders"], *SETTLEMENT_FIELDS)
    bonuses = aggregate_bonus_lines(
        explode_bonus_lines(extract_transactions(sources["bonussystem_events"]))
    )
    return build_report_from_orders(assign_settlement_groups(orders, versions), bonuses)


def build_cutoff_and_current_reports(
    sources: Sources, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build reports for documents loaded before ``cutoff`` and for all documents, parsing once.

    Both reports use all bonus events, since those have no load timestamp.
    """
    bonus_lines = explode_bonus_lines(
        extract_transactions(sources["bonussystem_events"])
    )
    order_states, bonuses, restaurant_states = run_concurrently(
        bonus_lines.sparkSession,
        partial(
            materialize,
            parse_order_states(sources["ordersystem_orders"], *SETTLEMENT_FIELDS),
        ),
        partial(materialize, aggregate_bonus_lines(bonus_lines)),
        partial(name_states, sources["ordersystem_restaurants"]),
    )

    def build_report(orders: DataFrame, versions: DataFrame) -> DataFrame:
        return build_report_from_orders(
            assign_settlement_groups(get_latest_states(orders), versions), bonuses
        )

    cutoff_report = build_report(
        order_states.where(loaded_before(cutoff)),
        states_before(restaurant_states, cutoff),
    )
    return cutoff_report, build_report(order_states, current_states(restaurant_states))


def build_report_from_warehouse(warehouse: Warehouse) -> DataFrame:
    """Build the report from the published sales fact table and its dimensions."""
    dates = warehouse.read(tables.CALENDAR).selectExpr(
        "id AS timestamp_id", "ts_date AS settlement_date"
    )
    versions = warehouse.read(tables.RESTAURANTS).selectExpr(
        "id AS restaurant_id",
        "restaurant_key",
        "active_from AS restaurant_from",
        "restaurant_name",
    )
    closed_orders = warehouse.read(tables.ORDERS).where(col("order_status") == CLOSED)
    orders = closed_orders.selectExpr("id AS order_id", "restaurant_id", "timestamp_id")
    orders = join_dimension(
        join_dimension(orders, dates, ["timestamp_id"], "inner"),
        versions,
        ["restaurant_id"],
    )
    measures = ("item_count", "total_sum", "bonus_payment", "bonus_grant")
    sales = warehouse.read(tables.PRODUCT_SALES).groupBy("order_id")
    return aggregate_settlements(
        sales.agg(*[F.sum(name).alias(name) for name in measures]).join(
            orders, "order_id"
        )
    )


def replace_report(warehouse: Warehouse, report: DataFrame) -> None:
    """Overwrite the stored report, removing groups missing from ``report``."""
    load = warehouse.begin(SETTLEMENT_REPORT)
    require_unique(load.replace(report), SETTLEMENT_REPORT.key)
    load.publish()


def upsert_report(warehouse: Warehouse, report: DataFrame) -> None:
    """Upsert into the stored report by key, retaining groups missing from ``report``."""
    load = warehouse.begin(SETTLEMENT_REPORT)
    require_unique(load.upsert(report), SETTLEMENT_REPORT.key)
    load.publish()


def backfill_month(warehouse: Warehouse, report: DataFrame, month: date) -> None:
    """Overwrite one month's partition from ``report`` without rewriting other partitions."""
    load = warehouse.begin(SETTLEMENT_REPORT)
    load.replace_partition(f"{month.year:04d}-{month.month:02d}", report)
    load.publish()
