"""Reports on revenue, restaurant payouts and platform margin."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    month,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tiffin.functions.times import truncate_to_month
from tiffin.layers import settlement
from tiffin.layers.histories import name_states
from tiffin.layers.ledger import LEDGER_KEY, get_current_couriers, assign_ledger_groups
from tiffin.operators.history import current_states
from tiffin.operators.latest import get_latest_records
from tiffin.reports.couriers import compute_pay_lines
from tiffin.session import materialize, run_concurrently
from tiffin.sources.bonus_system import explode_bonus_lines, extract_transactions
from tiffin.sources.catalog import Sources
from tiffin.sources.delivery_system import DELIVERIES
from tiffin.sources.order_system import TOTAL_TYPE, get_closed_orders, latest_orders

_UNROUNDED_TYPE = "decimal(32,4)"

_MONTH_COLUMNS = ("settlement_year", "settlement_month")


def roll_up_revenue(order_feed: DataFrame) -> DataFrame:
    """Roll up closed orders, customers and revenue by restaurant-month, month, year and overall."""
    rollup_cols = ["order_year", "order_month", "restaurant_key"]
    orders = get_closed_orders(
        order_feed, "restaurant_key", "user_key", "items_sum", required=("order_ts",)
    ).withColumns({"order_year": year("order_ts"), "order_month": month("order_ts")})
    grain = (
        when(grouping("order_year") == 1, "total")
        .when(grouping("order_month") == 1, "year")
        .when(grouping("restaurant_key") == 1, "month")
        .otherwise("restaurant")
    )
    totals = orders.rollup(*rollup_cols).agg(
        grain.alias("grain"),
        count("*").alias("orders_count"),
        count_distinct("user_key").alias("users_count"),
        F.sum("items_sum").alias("revenue"),
    )
    # A rollup over empty input returns no rows, but the report must always include a grand total.
    empty_total = order_feed.sparkSession.sql("SELECT 'total' AS grain")
    return (
        totals.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", *rollup_cols)
        .agg(
            zeroifnull(F.max("orders_count")).alias("orders_count"),
            zeroifnull(F.max("users_count")).alias("users_count"),
            zeroifnull(F.max("revenue")).cast(TOTAL_TYPE).alias("revenue"),
        )
    )


def build_payout_statement(
    settlement_report: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Sum each restaurant's daily reward across its dimension versions and add trailing totals.

    The windows run over daily aggregates, so partitions stay small regardless of sales volume.
    """
    daily_df = (
        settlement_report.where(col("restaurant_key").isNotNull())
        .groupBy("restaurant_key", "settlement_date")
        .agg(zeroifnull(F.sum("restaurant_reward_sum")).alias("reward_sum"))
    )
    names = get_latest_records(restaurants, ["restaurant_key"], ["active_from"])
    day = unix_date("settlement_date")
    week_window = Window.partitionBy("restaurant_key").orderBy(day).rangeBetween(-6, 0)
    month_window = Window.partitionBy(
        "restaurant_key", truncate_to_month("settlement_date")
    ).orderBy(day)
    return daily_df.join(
        names.select("restaurant_key", "restaurant_name"), "restaurant_key"
    ).select(
        "restaurant_key",
        "settlement_date",
        "restaurant_name",
        col("reward_sum").cast(_UNROUNDED_TYPE),
        F.sum("reward_sum").over(week_window).cast(_UNROUNDED_TYPE).alias("week_sum"),
        F.sum("reward_sum")
        .over(month_window)
        .cast(_UNROUNDED_TYPE)
        .alias("month_to_date_sum"),
    )


def compute_margins(settlement_report: DataFrame, pay_lines: DataFrame) -> DataFrame:
    """Compute processing fees minus courier pay per restaurant and month from the two marts."""
    fees = settlement_report.selectExpr(
        "restaurant_key",
        "year(settlement_date) AS settlement_year",
        "month(settlement_date) AS settlement_month",
        "order_processing_fee",
    )
    courier_pay = pay_lines.where(col("settlement_month").isNotNull()).select(
        "restaurant_key", *_MONTH_COLUMNS, "pay"
    )
    totals = (
        fees.unionByName(courier_pay, allowMissingColumns=True)
        .groupBy("restaurant_key", *_MONTH_COLUMNS)
        .agg(
            zeroifnull(F.sum("order_processing_fee"))
            .cast(_UNROUNDED_TYPE)
            .alias("fee_sum"),
            count("pay").alias("deliveries"),
            zeroifnull(F.sum("pay")).cast(_UNROUNDED_TYPE).alias("courier_pay_sum"),
        )
    )
    margin = col("fee_sum") - col("courier_pay_sum")
    return totals.withColumn("margin", margin.cast(_UNROUNDED_TYPE))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, customers and revenue by restaurant, with month, year and grand totals."""
    return roll_up_revenue(Sources.from_folder(spark, folder)["ordersystem_orders"])


def restaurant_payout_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's daily reward, with trailing-week and month-to-date totals."""
    sources = Sources.from_folder(spark, folder)
    versions = current_states(name_states(sources["ordersystem_restaurants"]))
    return build_payout_statement(
        settlement.build_report_from_sources(sources, versions), versions
    )


def platform_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the platform's margin per restaurant and month, parsing the orders only once."""
    sources = Sources.from_folder(spark, folder)
    orders = latest_orders(sources["ordersystem_orders"], *settlement.SETTLEMENT_FIELDS)
    orders, restaurant_names = run_concurrently(
        spark,
        partial(materialize, orders),
        partial(name_states, sources["ordersystem_restaurants"]),
    )
    orders = settlement.assign_settlement_groups(
        orders, current_states(restaurant_names)
    )
    bonuses = settlement.aggregate_bonus_lines(
        explode_bonus_lines(extract_transactions(sources["bonussystem_events"]))
    )
    deliveries = assign_ledger_groups(
        DELIVERIES.current(sources[DELIVERIES.source]),
        get_current_couriers(sources),
        orders.select("order_key", "order_ts", "restaurant_key"),
    )
    pay_lines = compute_pay_lines(
        deliveries.select("restaurant_key", *LEDGER_KEY, "order_sum", "rate")
    )
    return compute_margins(
        settlement.build_report_from_orders(orders, bonuses), pay_lines
    )
