"""Product sales reports: top sellers, frequent pairs and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from tiffin.functions.times import truncate_to_month
from tiffin.layers.facts import order_items
from tiffin.operators.constraints import all_not_null
from tiffin.operators.joins import join_dimension
from tiffin.operators.latest import get_top_n_per_key
from tiffin.session import materialize
from tiffin.sources.catalog import Sources
from tiffin.sources.order_system import TOTAL_TYPE, get_closed_orders

TOP_N_PRODUCTS = 3
MIN_PAIR_ORDERS = 3
MIN_FREQUENT_SHARE = 0.001

_SKETCHES_PER_MERGE = 256


def rank_top_products(order_feed: DataFrame, top_n: int = TOP_N_PRODUCTS) -> DataFrame:
    """Return the top products by revenue per restaurant and month, breaking ties by product key."""
    orders = get_closed_orders(
        order_feed, "items", required=("order_ts", "restaurant_key")
    )
    sales = (
        order_items(orders)
        .where(all_not_null(["product_key", "price", "quantity"]))
        .groupBy(
            "restaurant_key",
            truncate_to_month("order_ts").alias("month_start"),
            "product_key",
        )
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(col("price") * col("quantity")).cast(TOTAL_TYPE).alias("revenue"),
        )
    )
    group_cols = ["restaurant_key", "month_start"]
    top_df = get_top_n_per_key(
        sales, group_cols, [desc("revenue"), asc("product_key")], top_n
    )
    return top_df.select(*group_cols, "place", "product_key", "quantity", "revenue")


def find_frequent_pairs(
    order_feed: DataFrame, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` of a restaurant's orders.

    The result includes each pair's lift. Products in fewer than ``min_orders`` orders cannot form a
    frequent pair, so they are pruned first. Pairs are then generated within each basket (a single
    document), which avoids a self-join on the restaurant key. Identical baskets are deduplicated
    and weighted by their count, and pair counts are partially aggregated before the shuffle.
    """
    orders = get_closed_orders(order_feed, "products", required=("restaurant_key",))
    basket = sort_array(array_distinct(array_compact("products.product_key")))
    baskets = materialize(
        orders.groupBy("restaurant_key", basket.alias("basket"))
        .agg(count("*").alias("weight"), F.min("row_id").alias("basket_id"))
        .where(size("basket") > 0)
    )
    subsequent_products = F.slice("members", col("position") + 2, size("members"))
    pairs = (
        _get_frequent_basket_products(baskets, min_orders)
        .select("*", posexplode("members").alias("position", "a"))
        .withColumn("b", explode(subsequent_products))
        .groupBy(
            "restaurant_key",
            col("a.product_key").alias("product_a"),
            col("b.product_key").alias("product_b"),
        )
        .agg(
            F.sum("weight").alias("pair_orders"),
            F.max("a.orders").alias("a_orders"),
            F.max("b.orders").alias("b_orders"),
        )
        .where(col("pair_orders") >= min_orders)
    )
    totals = baskets.groupBy("restaurant_key").agg(F.sum("weight").alias("baskets"))
    lift = (col("pair_orders").cast("double") * col("baskets")) / (
        col("a_orders").cast("double") * col("b_orders")
    )
    return (
        join_dimension(pairs, totals, ["restaurant_key"])
        .withColumn("lift", lift)
        .drop("baskets")
    )


def find_heavy_hitters(
    order_feed: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find the most frequently ordered products using approximate counts.

    Returns every product with at least ``min_share`` of the order lines, and none with less than
    half that share. Each task builds one fixed-size frequent-items sketch, and the sketches are
    merged in two levels. With ``10 / min_share`` counters, counts are never underestimated and are
    overestimated by less than ``0.35 * min_share`` of all lines, so one threshold meets both bounds.
    """
    lines = get_closed_orders(order_feed, "products").select(inline("products"))
    num_counters = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch_df = (
        lines.where(col("product_key").isNotNull())
        .withColumn("branch", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("branch")
        .agg(
            expr(f"approx_top_k_accumulate(product_key, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
        # Without a grouping key, Spark would try to combine the sketches of empty partitions.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .withColumn("top", expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    estimates = sketch_df.select(
        inline("top").alias("product_key", "lines_estimate"), "total_lines"
    )
    return estimates.where(
        col("lines_estimate") >= col("total_lines") * (0.9 * min_share)
    )


def top_products_per_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's top three products by revenue per month."""
    return rank_top_products(Sources.from_folder(spark, folder)["ordersystem_orders"])


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product pairs frequently ordered together at each restaurant."""
    return find_frequent_pairs(Sources.from_folder(spark, folder)["ordersystem_orders"])


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequently ordered products across the platform, with estimated counts."""
    return find_heavy_hitters(Sources.from_folder(spark, folder)["ordersystem_orders"])


def _get_frequent_basket_products(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Collect each basket's frequent products and their order counts, sorted by product key."""
    key_cols = ["restaurant_key", "product_key"]
    basket_items = baskets.withColumn("product_key", explode("basket"))
    product_counts = basket_items.groupBy(*key_cols).agg(
        F.sum("weight").alias("orders")
    )
    frequent_items = product_counts.where(col("orders") >= min_orders)
    return (
        join_dimension(
            basket_items.where(size("basket") > 1), frequent_items, key_cols, "inner"
        )
        .groupBy("basket_id", "restaurant_key", "weight")
        .agg(sort_array(collect_list(struct("product_key", "orders"))).alias("members"))
    )
