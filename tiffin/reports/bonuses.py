"""Reports for the bonus programme: ranks earned and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tiffin.operators.joins import join_dimension
from tiffin.operators.ordered import OrderedGroups
from tiffin.sources.bonus_system import (
    sum_payments,
    extract_transactions,
    deduplicate_valid_rows,
)
from tiffin.sources.catalog import Sources
from tiffin.sources.order_system import TOTAL_TYPE, get_closed_orders, latest_orders


def assign_ranks(
    accounts: DataFrame, ranks: DataFrame, order_feed: DataFrame
) -> DataFrame:
    """Return each account's total spend on closed orders and the highest rank it qualifies for.

    Rank thresholds and accounts are unioned and sorted by amount, and each account takes the
    nearest preceding rank. This as-of lookup avoids a cross join of accounts and ranks.
    """
    orders = get_closed_orders(order_feed, "items_sum", required=("user_key",))
    user_spend = orders.groupBy("user_key").agg(F.sum("items_sum").alias("spent_sum"))
    total_spent = zeroifnull("spent_sum").cast(TOTAL_TYPE)
    accounts = accounts.selectExpr(
        "id", "order_user_id AS user_key", "true AS is_account"
    )
    accounts = join_dimension(accounts, user_spend, ["user_key"]).withColumns(
        {"spent_sum": total_spent, "amount": total_spent.cast("double")}
    )
    thresholds = ranks.selectExpr(
        "id",
        "false AS is_account",
        "min_payment_threshold AS amount",
        "struct(min_payment_threshold, id, name, bonus_percent) AS rank",
    )
    combined = accounts.unionByName(thresholds, allowMissingColumns=True)
    combined = OrderedGroups.of(combined, [], ["amount", "is_account", "id"])
    return (
        combined.with_earlier(maxima={"earned": col("rank")})
        .rows.where("is_account")
        .selectExpr(
            "id AS account_id",
            "user_key",
            "spent_sum",
            "earned.id AS rank_id",
            "earned.name AS rank_name",
            "earned.bonus_percent",
        )
    )


def build_bonus_statements(
    bonus_transactions: DataFrame, order_feed: DataFrame
) -> DataFrame:
    """Return known users' transactions with a running balance; scales to any number per user."""
    order_users = latest_orders(order_feed, "user_key").where(
        col("user_key").isNotNull()
    )
    amounts = bonus_transactions.select(
        "event_id",
        "event_ts",
        "order_key",
        sum_payments("bonus_grant").alias("granted"),
        sum_payments("bonus_payment").alias("spent"),
    )
    entries = join_dimension(
        amounts, order_users.select("order_key", "user_key"), ["order_key"], "inner"
    ).select("event_id", "user_key", "event_ts", "granted", "spent")
    net_change = col("granted") - col("spent")
    statements = OrderedGroups.of(entries, ["user_key"], ["event_ts", "event_id"])
    balance = (zeroifnull("opening") + net_change).cast(TOTAL_TYPE)
    return statements.with_earlier(sums={"opening": net_change}).rows.select(
        *entries.columns, balance.alias("balance")
    )


def user_rank_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rank that each bonus account has earned."""
    sources = Sources.from_folder(spark, folder)
    return assign_ranks(
        deduplicate_valid_rows(sources["bonussystem_users"]),
        deduplicate_valid_rows(sources["bonussystem_ranks"]),
        sources["ordersystem_orders"],
    )


def bonus_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return every user's bonus statement."""
    sources = Sources.from_folder(spark, folder)
    return build_bonus_statements(
        extract_transactions(sources["bonussystem_events"]),
        sources["ordersystem_orders"],
    )
