"""Audits that reconcile amounts across orders, deliveries, bonuses and menus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_distinct,
    inline,
    posexplode,
    when,
    zeroifnull,
)

from tiffin.functions.times import truncate_to_day
from tiffin.layers.facts import ITEM_KEY, order_items
from tiffin.layers.histories import (
    PRODUCT_HISTORY,
    name_states,
    build_product_states,
    with_restaurant_version,
)
from tiffin.operators.history import current_states
from tiffin.operators.joins import join_dimension
from tiffin.operators.point_in_time import join_point_in_time
from tiffin.session import materialize
from tiffin.sources.bonus_system import explode_bonus_lines, extract_transactions
from tiffin.sources.catalog import Sources
from tiffin.sources.delivery_system import DELIVERIES
from tiffin.sources.order_system import CLOSED, TOTAL_TYPE, latest_orders


def find_sales_fanout(order_feed: DataFrame, bonus_lines: DataFrame) -> DataFrame:
    """Find order items with multiple bonus lines and the revenue overstated by the join fan-out.

    Both sides are aggregated by order and product before the join, so the audit does not fan out.
    """
    duplicate_keys = (
        bonus_lines.groupBy(*ITEM_KEY)
        .agg(
            F.count("*").alias("bonus_lines"),
            count_distinct("event_id").alias("bonus_events"),
        )
        .where(col("bonus_lines") > 1)
    )
    items = (
        order_items(latest_orders(order_feed, "items"))
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("*").alias("item_lines"),
            zeroifnull(F.sum(col("price") * col("quantity"))).alias("value"),
        )
    )
    overstated = (col("value") * (col("bonus_lines") - 1)).cast(TOTAL_TYPE)
    return items.join(duplicate_keys, [*ITEM_KEY]).select(
        *ITEM_KEY,
        "item_lines",
        "bonus_lines",
        "bonus_events",
        overstated.alias("overstated_sum"),
    )


def find_delivery_mismatches(order_feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find mismatches between orders and deliveries, with the most severe ``issue`` per order."""
    orders = latest_orders(order_feed, "order_status", "items_sum")
    delivery_totals = deliveries.groupBy(col("order_id").alias("order_key")).agg(
        F.count("*").alias("deliveries"),
        F.sum("order_sum").cast(TOTAL_TYPE).alias("delivered_sum"),
    )
    count = col("deliveries")
    is_closed = col("order_status").eqNullSafe(CLOSED)
    issue = (
        when(col("row_id").isNull(), "unknown_order")
        .when(count == 0, when(is_closed, "not_delivered"))
        .when(~is_closed, "not_closed")
        .when(count > 1, "several_deliveries")
        .when(~col("items_sum").eqNullSafe(col("delivered_sum")), "amount_differs")
    )
    return (
        orders.join(delivery_totals, "order_key", "full")
        .fillna({"deliveries": 0})
        .select(
            "order_key",
            issue.alias("issue"),
            "order_status",
            "items_sum",
            count,
            "delivered_sum",
        )
        .where(col("issue").isNotNull())
    )


def reconcile_bonus_lines(
    order_feed: DataFrame, bonus_transactions: DataFrame
) -> DataFrame:
    """Aggregate bonus lines by day and outcome: settled, or the reason they were excluded."""
    orders = latest_orders(
        order_feed, "order_status", "order_ts", "products"
    ).selectExpr(
        "order_key",
        "row_id",
        "order_status",
        "order_ts",
        "products.product_key AS ordered",
    )
    lines = join_dimension(bonus_transactions, orders, ["order_key"]).select(
        "*", inline("payments")
    )
    outcome = (
        when(col("row_id").isNull(), "no_order")
        .when(
            ~array_contains("ordered", col("product_key")).eqNullSafe(True), "no_item"
        )
        .when(~col("order_status").eqNullSafe(CLOSED), "not_closed")
        .when(col("order_ts").isNull(), "no_date")
        .otherwise("settled")
    )
    return lines.groupBy(
        truncate_to_day("event_ts").alias("event_date"), outcome.alias("outcome")
    ).agg(
        F.count("*").alias("line_count"),
        zeroifnull(F.sum("bonus_payment")).cast(TOTAL_TYPE).alias("bonus_payment_sum"),
        zeroifnull(F.sum("bonus_grant")).cast(TOTAL_TYPE).alias("bonus_grant_sum"),
    )


def find_mispriced_items(
    order_feed: DataFrame, restaurants: DataFrame, products: DataFrame
) -> DataFrame:
    """Find items whose charged price does not match the product version valid at order time."""
    orders = latest_orders(order_feed, "order_ts", "restaurant_key", "items")
    orders = with_restaurant_version(
        orders.where("order_ts IS NOT NULL"), restaurants, "order_ts"
    )
    items = orders.select("*", posexplode("items").alias("position", "item")).select(
        "order_key",
        "order_ts",
        "restaurant_key",
        "restaurant_from",
        "position",
        "item.*",
    )
    prices = products.select(
        *PRODUCT_HISTORY.keys, "active_from", "active_to", "product_price"
    )
    price_diff = col("price") - col("product_price")
    issue = (
        when(col("restaurant_from").isNull(), "no_restaurant_version")
        .when(col("active_from").isNull(), "no_product_version")
        .when(price_diff.isNull(), "no_price")
        .when(price_diff != 0, "price_differs")
    )
    return (
        join_point_in_time(items, prices, PRODUCT_HISTORY.keys, at="order_ts")
        .select(
            "order_key",
            (col("position") + 1).alias("item_no"),
            "product_key",
            issue.alias("issue"),
            col("price").alias("charged_price"),
            col("product_price").alias("menu_price"),
            (price_diff * col("quantity")).cast(TOTAL_TYPE).alias("overcharge"),
        )
        .where(col("issue").isNotNull())
    )


def sales_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales rows duplicated by repeated bonus lines and the overstated revenue."""
    sources = Sources.from_folder(spark, source_dir)
    bonus_lines = explode_bonus_lines(
        extract_transactions(sources["bonussystem_events"])
    )
    return find_sales_fanout(sources["ordersystem_orders"], bonus_lines)


def order_delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing, unexpected, duplicate and mispriced deliveries per order."""
    sources = Sources.from_folder(spark, source_dir)
    deliveries = DELIVERIES.current(sources[DELIVERIES.source])
    return find_delivery_mismatches(sources["ordersystem_orders"], deliveries)


def bonus_order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile all bonus lines against orders, reporting settled and excluded totals by reason."""
    sources = Sources.from_folder(spark, source_dir)
    return reconcile_bonus_lines(
        sources["ordersystem_orders"],
        extract_transactions(sources["bonussystem_events"]),
    )


def order_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order items that were not charged the menu price in effect at order time."""
    sources = Sources.from_folder(spark, source_dir)
    name_history = name_states(sources["ordersystem_restaurants"])
    products = materialize(
        current_states(
            build_product_states(sources["ordersystem_restaurants"], name_history)
        )
    )
    return find_mispriced_items(
        sources["ordersystem_orders"], current_states(name_history), products
    )
