"""Sandbox runs of the dimension and fact jobs.

Stored tables reference each other by surrogate key; these results resolve the keys to attributes.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.functions.times import time_literal
from tiffin.layers import dimensions, facts, histories, late_orders, tables
from tiffin.layers.links import follow_link
from tiffin.layers.operational import load_order_feed, load_typed
from tiffin.layers.user_history import USER_HISTORY, rebuild_user_history
from tiffin.plans.trial import Job, create_sandbox, run_twice
from tiffin.session import materialize_as_table, run_concurrently
from tiffin.sources.bonus_system import explode_bonus_lines, extract_transactions
from tiffin.sources.catalog import Sources
from tiffin.sources.delivery_system import COURIERS, DELIVERIES
from tiffin.sources.order_system import USER_FIELDS, latest_orders
from tiffin.storage.warehouse import Warehouse


def dds_users_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user dimension after two runs, with the second run's action for each user."""
    runs = run_twice(
        spark, folder, tables.USERS, _make_feed_job("users", dimensions.load_users)
    )
    return runs.with_action(list(USER_FIELDS)).select(
        "id", "user_key", *USER_FIELDS, "action"
    )


def dds_couriers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the courier dimension after two runs, with the second run's action for each courier."""
    runs = run_twice(spark, folder, tables.COURIERS, load_courier_side)
    return runs.with_action(["updated_ts"]).drop("updated_ts")


def dds_timestamps_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar after two runs, with the run that inserted each order timestamp."""
    runs = run_twice(
        spark,
        folder,
        tables.CALENDAR,
        _make_feed_job("orders", dimensions.load_calendar),
    )
    return runs.with_run_number("run_no")


def dds_restaurants_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurant name history after two runs."""
    job = _make_feed_job("restaurants", histories.load_restaurants)
    runs = run_twice(spark, folder, tables.RESTAURANTS, job)
    return runs.second.drop("known_from", "known_from_id")


def dds_products_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product history after two runs, versioned within each restaurant version."""
    runs = run_twice(
        spark, folder, tables.PRODUCTS, _make_feed_job("restaurants", _load_histories)
    )
    return runs.second.drop("restaurant_id", "known_from", "known_from_id")


def dds_orders_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order dimension after two runs, with user, restaurant version and order time."""

    def run_job(warehouse: Warehouse, sources: Sources) -> None:
        run_concurrently(
            spark,
            partial(dimensions.load_users, warehouse, sources["ordersystem_users"]),
            partial(
                histories.load_restaurants,
                warehouse,
                sources["ordersystem_restaurants"],
            ),
            partial(dimensions.load_calendar, warehouse, sources["ordersystem_orders"]),
        )
        dimensions.load_orders(warehouse, sources["ordersystem_orders"])

    runs = run_twice(spark, folder, tables.ORDERS, run_job)
    resolve_key = partial(follow_link, runs.warehouse)
    orders = runs.with_run_number("first_run").drop(
        "user_key", "restaurant_key", "order_ts"
    )
    orders = resolve_key(orders, "user_id", tables.USERS, "user_key")
    orders = resolve_key(orders, "timestamp_id", tables.CALENDAR, "ts AS order_ts")
    orders = resolve_key(
        orders,
        "restaurant_id",
        tables.RESTAURANTS,
        "restaurant_key",
        "active_from AS restaurant_from",
    )
    return orders.select(
        "id",
        "order_key",
        "order_status",
        "user_key",
        "restaurant_key",
        "restaurant_from",
        "order_ts",
        "first_run",
    )


def dds_product_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact: one row per order item and bonus line, with its product version."""
    warehouse, sources = create_sandbox(spark, folder)
    restaurants = sources["ordersystem_restaurants"]
    run_concurrently(
        spark,
        partial(histories.load_restaurants, warehouse, restaurants),
        partial(load_order_feed, warehouse, sources["ordersystem_orders"]),
    )
    orders = warehouse.read(tables.TYPED_ORDER_FEED)
    run_concurrently(
        spark,
        partial(histories.load_products, warehouse, restaurants),
        partial(dimensions.load_orders, warehouse, orders),
    )
    bonus_lines = explode_bonus_lines(
        extract_transactions(sources["bonussystem_events"])
    )
    facts.rebuild_product_sales(warehouse, latest_orders(orders, "items"), bonus_lines)

    resolve_key = partial(follow_link, warehouse)
    sales = resolve_key(
        warehouse.read(tables.PRODUCT_SALES), "order_id", tables.ORDERS, "order_key"
    )
    sales = resolve_key(
        sales,
        "product_id",
        tables.PRODUCTS,
        "active_from AS product_from",
        "product_name",
    )
    return sales.select(
        "order_key",
        "product_key",
        "product_from",
        "product_name",
        "item_count",
        "price",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )


def dds_deliveries_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery fact after two runs, with resolved keys and the second run's actions."""

    def run_job(warehouse: Warehouse, sources: Sources) -> None:
        run_concurrently(
            spark,
            partial(load_courier_side, warehouse, sources),
            partial(load_typed, warehouse, DELIVERIES, sources[DELIVERIES.source]),
            partial(dimensions.load_orders, warehouse, sources["ordersystem_orders"]),
        )
        facts.load_deliveries(warehouse)

    runs = run_twice(spark, folder, tables.DELIVERIES, run_job)
    deliveries = runs.with_action(["updated_ts"]).drop("courier_key", "order_key")
    resolve_key = partial(follow_link, runs.warehouse)
    deliveries = resolve_key(deliveries, "courier_id", tables.COURIERS, "courier_key")
    deliveries = resolve_key(deliveries, "order_id", tables.ORDERS, "order_key")
    return deliveries.select(
        "id",
        "delivery_key",
        "courier_key",
        "order_key",
        "rate",
        "order_sum",
        "tip_sum",
        "action",
    )


def surrogate_key_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dense order surrogate keys after two runs, with the run that assigned each."""
    job = _make_feed_job("orders", dimensions.extend_order_keys)
    return run_twice(spark, folder, tables.ORDER_KEYS, job).with_run_number("run_no")


def user_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the gap-free version history of each user's name and login."""
    warehouse, sources = create_sandbox(spark, folder)
    rebuild_user_history(warehouse, sources["ordersystem_users"])
    return warehouse.read(USER_HISTORY)


def late_order_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries that were loaded before their order, after repairing them where possible.

    The delivery fact is loaded against the orders known at the first extract, then against all.
    """
    warehouse, sources = create_sandbox(spark, folder)
    raw_deliveries = sources[DELIVERIES.source]
    orders = sources["ordersystem_orders"]
    first_load_ts = raw_deliveries.agg(F.min("load_ts")).first()[0] or datetime.min

    def load_typed_deliveries() -> DataFrame:
        typed = materialize_as_table(DELIVERIES.typed(raw_deliveries))
        load_typed(warehouse, DELIVERIES, typed)
        return typed

    def load_orders(feed: DataFrame) -> None:
        load_order_feed(warehouse, feed)
        for load in (dimensions.load_calendar, dimensions.load_orders):
            load(warehouse, warehouse.read(tables.TYPED_ORDER_FEED))

    early_orders = orders.where(col("load_ts") <= time_literal(first_load_ts))
    typed_deliveries, _ = run_concurrently(
        spark, load_typed_deliveries, partial(load_orders, early_orders)
    )
    run_concurrently(
        spark,
        partial(facts.load_deliveries, warehouse),
        partial(load_order_feed, warehouse, orders),
    )
    load_orders(orders)
    facts.load_deliveries(warehouse)
    return late_orders.find_early_arriving_deliveries(
        warehouse, typed_deliveries, orders
    )


def load_courier_side(warehouse: Warehouse, sources: Sources) -> None:
    """Load the courier extracts into the typed table, then into the courier dimension."""
    load_typed(warehouse, COURIERS, sources[COURIERS.source])
    dimensions.load_couriers(warehouse)


def _load_histories(warehouse: Warehouse, feed: DataFrame) -> None:
    histories.load_restaurants(warehouse, feed)
    histories.load_products(warehouse, feed)


def _make_feed_job(
    collection: str, load: Callable[[Warehouse, DataFrame], None]
) -> Job:
    """Create a job that runs ``load`` on one order-system feed."""
    return lambda warehouse, sources: load(
        warehouse, sources[f"ordersystem_{collection}"]
    )
