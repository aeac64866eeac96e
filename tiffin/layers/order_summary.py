"""Order summary: a denormalized table with one row per order, for analysts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from tiffin.layers import tables
from tiffin.layers.links import follow_link
from tiffin.storage.warehouse import Warehouse


def rebuild_order_summary(warehouse: Warehouse) -> None:
    """Rebuild the order summary from the published dimension and fact tables.

    Both fact tables are aggregated by order before joining to avoid fan-out.
    """
    sales = (
        warehouse.read(tables.PRODUCT_SALES)
        .groupBy("order_id")
        .agg(
            count("*").alias("sales_rows"),
            F.sum("total_sum").alias("sales_sum"),
            F.sum("bonus_payment").alias("bonus_payment_sum"),
            F.sum("bonus_grant").alias("bonus_grant_sum"),
        )
    )
    deliveries = (
        warehouse.read(tables.DELIVERIES)
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("courier_id").alias("couriers"),
            F.sum("order_sum").alias("delivered_sum"),
            F.sum("tip_sum").alias("tips_sum"),
            avg("rate").alias("rate_avg"),
        )
    )
    lookup_dimension = partial(follow_link, warehouse)
    orders = warehouse.read(tables.ORDERS).selectExpr(
        "id AS order_id",
        "order_key",
        "order_status",
        "user_id",
        "restaurant_id",
        "timestamp_id",
    )
    orders = lookup_dimension(orders, "timestamp_id", tables.CALENDAR, "ts AS order_ts")
    orders = lookup_dimension(orders, "user_id", tables.USERS, "user_key", "user_name")
    restaurant_columns = "restaurant_key", "restaurant_name"
    orders = lookup_dimension(
        orders, "restaurant_id", tables.RESTAURANTS, *restaurant_columns
    )
    summary = orders.join(sales, "order_id", "left").join(
        deliveries, "order_id", "left"
    )
    count_columns = ["sales_rows", "deliveries", "couriers"]
    warehouse.overwrite(tables.ORDER_SUMMARY, summary.fillna(0, count_columns))
