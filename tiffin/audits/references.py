"""Referential integrity audits across the order, delivery and bonus systems."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    lower,
    max_by,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
    when,
)

from tiffin.layers.histories import name_states
from tiffin.operators.constraints import find_orphan_keys
from tiffin.operators.history import current_states, lookup_as_known
from tiffin.operators.joins import join_dimension, union_all
from tiffin.operators.point_in_time import join_point_in_time
from tiffin.session import materialize, materialize_all
from tiffin.sources.bonus_system import extract_transactions
from tiffin.sources.catalog import Sources
from tiffin.sources.delivery_system import COURIERS, DELIVERIES, RESTAURANTS
from tiffin.sources.order_system import (
    RECENCY_COLUMNS,
    latest_orders,
    parse_restaurant_states,
)

_MAX_ID = 2**63 - 1


def find_missing_references(sources: Sources) -> DataFrame:
    """Find orphaned foreign keys in each relationship, with the row count per key."""
    order_feed = sources["ordersystem_orders"]
    orders = latest_orders(order_feed, "user_key", "restaurant_key").select(
        "user_key", "restaurant_key"
    )
    deliveries = DELIVERIES.current(sources[DELIVERIES.source]).select(
        "order_id", "courier_id"
    )
    orders, deliveries = materialize_all(orders, deliveries)
    users = sources["ordersystem_users"]
    relations = {
        "order_user": (orders, "user_key", users),
        "order_restaurant": (
            orders,
            "restaurant_key",
            sources["ordersystem_restaurants"],
        ),
        "delivery_order": (deliveries, "order_id", order_feed),
        "delivery_courier": (
            deliveries,
            "courier_id",
            COURIERS.valid(sources[COURIERS.source]),
        ),
        "bonus_order": (
            extract_transactions(sources["bonussystem_events"]),
            "order_key",
            order_feed,
        ),
        "account_user": (
            sources["bonussystem_users"].distinct(),
            "order_user_id",
            users,
        ),
    }
    return union_all(
        find_orphan_keys(child_df, foreign_key, parent_df, "object_id").select(
            lit(name).alias("relation"), "*"
        )
        for name, (child_df, foreign_key, parent_df) in relations.items()
    )


def find_relinked_orders(order_feed: DataFrame, name_history: DataFrame) -> DataFrame:
    """Find orders whose restaurant version at load time differs from their final version.

    ``name_history`` holds all states of the history, so earlier snapshots need not be rebuilt.
    """
    orders = latest_orders(order_feed, "restaurant_key").where(
        col("restaurant_key").isNotNull()
    )
    # Sort each order last within its run, so the lookup includes all restaurant rows from that run.
    orders = orders.withColumn("row_id", lit(_MAX_ID))
    version_columns = ["active_from", "restaurant_name"]
    orders = lookup_as_known(
        orders, name_history, ["restaurant_key"], version_columns, "loaded"
    )
    final_versions = current_states(name_history).select(
        "restaurant_key", "active_to", *version_columns
    )
    joined_df = join_point_in_time(
        orders, final_versions, ["restaurant_key"], at="update_ts"
    ).selectExpr(
        "order_key",
        "restaurant_key",
        "loaded.active_from AS loaded_from",
        "loaded.restaurant_name AS loaded_name",
        "active_from AS final_from",
        "restaurant_name AS final_name",
    )
    return joined_df.where(
        "NOT (loaded_from <=> final_from AND loaded_name <=> final_name)"
    )


def match_catalogs(
    restaurant_feed: DataFrame, restaurant_pulls: DataFrame
) -> DataFrame:
    """Compare each restaurant's name in the order and delivery systems and classify the match."""
    delivery_catalog = RESTAURANTS.current(restaurant_pulls).selectExpr(
        "object_id AS restaurant_key", "name AS delivery_name"
    )
    name, order_name, delivery_name = map(
        col, ("restaurant_name", "order_name", "delivery_name")
    )
    historical_names = (
        parse_restaurant_states(restaurant_feed, "restaurant_name")
        .groupBy("restaurant_key", "restaurant_name")
        .agg(F.max(struct(*RECENCY_COLUMNS)).alias("last_used"))
    )
    delivery_catalog = materialize(delivery_catalog)
    order_catalog = (
        join_dimension(historical_names, delivery_catalog, ["restaurant_key"])
        .groupBy("restaurant_key")
        .agg(
            max_by(name, when(name.isNotNull(), col("last_used"))).alias("order_name"),
            count_if(name == delivery_name).alias("former_matches"),
        )
    )
    match_type = (
        when(col("former_matches").isNull(), "only_delivery")
        .when(delivery_name.isNull(), "only_orders")
        .when(order_name == delivery_name, "same")
        .when(normalize_name(order_name) == normalize_name(delivery_name), "spelling")
        .when(col("former_matches") > 0, "former_name")
        .otherwise("different")
    )
    return order_catalog.join(delivery_catalog, "restaurant_key", "full").select(
        "restaurant_key", order_name, delivery_name, match_type.alias("match_type")
    )


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC, trimming and collapsing spaces."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return regexp_replace(trim(lower(normalize_nfc(name))), " +", " ")


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report foreign keys that have no matching record in the referenced system."""
    return find_missing_references(Sources.from_folder(spark, source_dir))


def late_rename_relink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders reassigned to another restaurant version by a late-arriving rename."""
    sources = Sources.from_folder(spark, source_dir)
    name_history = name_states(sources["ordersystem_restaurants"])
    return find_relinked_orders(sources["ordersystem_orders"], name_history)


def restaurant_catalog_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the restaurant catalogs of the order and delivery systems."""
    sources = Sources.from_folder(spark, source_dir)
    return match_catalogs(
        sources["ordersystem_restaurants"], sources[RESTAURANTS.source]
    )
