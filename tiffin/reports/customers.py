"""Reports on customers: retention, active users and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    months_between,
    trim,
    xxhash64,
)

from tiffin.functions.times import truncate_to_day, truncate_to_month
from tiffin.operators.components import find_component_roots
from tiffin.operators.joins import join_dimension
from tiffin.session import materialize
from tiffin.sources.catalog import Sources
from tiffin.sources.order_system import get_closed_orders, parse_user_states
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

# A sketch has up to 2 ** 13 buckets: about 4 kB, and a standard error of 1.2%.
SKETCH_PRECISION = 13

DAILY_USER_SKETCHES = Table(
    "cdm.daily_user_sketches",
    "restaurant_key string, order_date date, orders_count bigint, users binary",
    key=("restaurant_key", "order_date"),
)


def compute_cohort_retention(order_feed: DataFrame) -> DataFrame:
    """Compute active users and retention rate by first-order month and months elapsed.

    Orders are pre-aggregated by user and month, so both windows only process monthly rows.
    """
    orders = get_closed_orders(order_feed, required=("order_ts", "user_key"))
    user_months = orders.groupBy(
        "user_key", truncate_to_month("order_ts").alias("month")
    ).count()
    user_months = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_key"))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = user_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_users"), F.sum("count").alias("orders_count")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_users").over(cohort_window)
    return cohorts.withColumn("retention", col("active_users") / cohort_size)


def build_daily_user_sketches(order_feed: DataFrame) -> DataFrame:
    """Count closed orders and build a HyperLogLog sketch of their users per restaurant and day."""
    orders = get_closed_orders(
        order_feed, required=("order_ts", "restaurant_key", "user_key")
    )
    # Sketches ignore the empty string, which is a valid key, so hash the keys first.
    user_sketch = hll_sketch_agg(xxhash64("user_key"), SKETCH_PRECISION)
    return orders.groupBy(
        "restaurant_key", truncate_to_day("order_ts").alias("order_date")
    ).agg(count("*").alias("orders_count"), user_sketch.alias("users"))


def estimate_monthly_active_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly estimates, per restaurant and overall (null key)."""
    sketches_with_month = sketches.withColumn(
        "month_start", truncate_to_month("order_date")
    )
    grouping_sets = [["month_start", "restaurant_key"], ["month_start"]]
    return sketches_with_month.groupingSets(
        grouping_sets, "month_start", "restaurant_key"
    ).agg(
        F.sum("orders_count").alias("orders_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
    )


def find_identity_clusters(user_feed: DataFrame) -> DataFrame:
    """Cluster accounts by shared login and label each with its cluster's minimum key and size.

    Each account is linked only to the minimum account key for each of its logins. This yields
    the same connected components as linking all pairs, but needs just one edge per account and
    login, even for a common login such as "guest".
    """
    normalized_login = lower(trim("user_login")).alias("login")
    logins = materialize(
        parse_user_states(user_feed).select("user_key", normalized_login).distinct()
    )
    non_empty_logins = logins.where(col("login") != "")
    anchors = non_empty_logins.groupBy("login").agg(F.min("user_key").alias("anchor"))
    roots = find_component_roots(
        join_dimension(non_empty_logins, anchors, ["login"]).select(
            "user_key", "anchor"
        )
    )

    cluster_sizes = roots.groupBy("root").agg((count("*") + 1).alias("cluster_size"))
    members = (
        logins.select("user_key")
        .distinct()
        .join(roots.withColumnRenamed("node", "user_key"), "user_key", "left")
        .withColumn("root", coalesce("root", "user_key"))
    )
    return join_dimension(members, cluster_sizes, ["root"]).selectExpr(
        "user_key", "root AS cluster_key", "coalesce(cluster_size, 1) AS cluster_size"
    )


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer retention by monthly cohort."""
    return compute_cohort_retention(
        Sources.from_folder(spark, folder)["ordersystem_orders"]
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily sketches, and estimate each month's distinct customers from them."""
    warehouse = Warehouse.scratch(spark)
    order_feed = Sources.from_folder(spark, folder)["ordersystem_orders"]
    warehouse.overwrite(DAILY_USER_SKETCHES, build_daily_user_sketches(order_feed))
    return estimate_monthly_active_users(warehouse.read(DAILY_USER_SKETCHES))


def user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of accounts linked transitively by shared logins."""
    return find_identity_clusters(
        Sources.from_folder(spark, folder)["ordersystem_users"]
    )
