"""Reports on how menus change over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_zip_with,
    struct,
    when,
)

from tiffin.functions.times import truncate_to_month
from tiffin.layers.histories import name_states, build_product_states
from tiffin.operators.history import HISTORY_END, HISTORY_START, current_states
from tiffin.operators.joins import join_dimension
from tiffin.operators.latest import get_latest_records
from tiffin.operators.ordered import OrderedGroups
from tiffin.sources.catalog import Sources
from tiffin.sources.order_system import parse_restaurant_states


def build_menu_snapshots(
    restaurants: DataFrame, products: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return products whose own and restaurant versions are both valid at the start of each date."""
    restaurant_versions = restaurants.selectExpr(
        "restaurant_key",
        "active_from AS restaurant_from",
        "active_to AS restaurant_to",
        "restaurant_name",
    )
    valid_from = greatest("active_from", "restaurant_from")
    valid_to = least("active_to", "restaurant_to")

    def is_valid_on(day: Column) -> Column:
        return (valid_from <= day.cast("timestamp_ntz")) & (
            day.cast("timestamp_ntz") < valid_to
        )

    valid_dates = F.filter(
        lit([str(day) for day in snapshot_dates]).cast("array<date>"), is_valid_on
    )
    return join_dimension(
        products, restaurant_versions, ["restaurant_key", "restaurant_from"], "inner"
    ).select(
        explode(valid_dates).alias("snapshot_date"),
        "restaurant_key",
        "product_key",
        "restaurant_name",
        "product_name",
        "product_price",
    )


def get_months_with_changes(feed: DataFrame) -> list[date]:
    """Return the first day of each month in the feed that falls within the history range.

    The range spans fewer than a thousand months, so the result is safe to collect.
    """
    months = feed.select(truncate_to_month("update_ts").alias("month")).distinct()
    in_history_range = col("month").between(HISTORY_START.date(), HISTORY_END.date())
    return sorted(row.month for row in months.where(in_history_range).collect())


def detect_menu_changes(feed: DataFrame) -> DataFrame:
    """Return products added, removed, repriced or renamed between consecutive menu versions."""
    menus = parse_restaurant_states(feed, "menu").where(col("menu").isNotNull())
    menus = get_latest_records(menus, ["restaurant_key", "update_ts"], ["row_id"])
    menus = OrderedGroups.of(
        menus.select("restaurant_key", "update_ts", "menu"),
        ["restaurant_key"],
        ["update_ts"],
    ).with_previous("old_menu", col("menu"))

    def index_by_product_key(menu_column: str) -> Column:
        entries = coalesce(menu_column, array())
        return map_from_arrays(entries["product_key"], entries)

    product_pairs = map_zip_with(
        index_by_product_key("old_menu"),
        index_by_product_key("menu"),
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    old, new = col("entry.old"), col("entry.new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["product_price"].eqNullSafe(new["product_price"]), "repriced")
        .when(~old["product_name"].eqNullSafe(new["product_name"]), "renamed")
    )
    return (
        menus.rows.where(~col("menu").eqNullSafe(col("old_menu")))
        .select(
            "restaurant_key",
            "update_ts",
            explode(product_pairs).alias("product_key", "entry"),
        )
        .select(
            "restaurant_key",
            "update_ts",
            "product_key",
            change_type.alias("change_type"),
            old["product_name"].alias("old_name"),
            new["product_name"].alias("new_name"),
            old["product_price"].alias("old_price"),
            new["product_price"].alias("new_price"),
        )
        .where(col("change_type").isNotNull())
    )


def menu_at_month_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Return menu snapshots as of the first day of every month in which a restaurant changed."""
    feed = Sources.from_folder(spark, folder)["ordersystem_restaurants"]
    restaurant_states = name_states(feed)
    products = current_states(build_product_states(feed, restaurant_states))
    return build_menu_snapshots(
        current_states(restaurant_states), products, get_months_with_changes(feed)
    )


def menu_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return all menu changes, comparing each restaurant's menus in event-time order."""
    return detect_menu_changes(
        Sources.from_folder(spark, folder)["ordersystem_restaurants"]
    )
