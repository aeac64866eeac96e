"""SCD Type 2 dimensions: restaurant names, and products per restaurant version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tiffin.functions.times import time_literal
from tiffin.layers import tables
from tiffin.operators.cursors import Tail, read_after_arrival, arrived_by, get_cursors
from tiffin.operators.history import (
    HISTORY_END,
    HISTORY_START,
    Scd2Dimension,
    current_states,
    lookup_as_known,
    superseded_states,
)
from tiffin.operators.joins import join_dimension
from tiffin.operators.point_in_time import join_point_in_time
from tiffin.session import materialize, run_concurrently
from tiffin.sources.order_system import parse_restaurant_states
from tiffin.storage.warehouse import Load, Warehouse

NAME_HISTORY = Scd2Dimension(keys=("restaurant_key",), attributes=("restaurant_name",))

PRODUCT_HISTORY = Scd2Dimension(
    keys=("restaurant_key", "restaurant_from", "product_key"),
    attributes=("product_name", "product_price"),
)


def name_states(feed: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Apply feed rows with a non-null name to any stored ``versions`` and materialize the result."""
    name_updates = parse_restaurant_states(feed, "restaurant_name").where(
        col("restaurant_name").isNotNull()
    )
    initial_interval = {
        "open_from": time_literal(HISTORY_START),
        "open_to": time_literal(HISTORY_END),
    }
    return materialize(
        NAME_HISTORY.apply(
            name_updates.withColumns(initial_interval),
            versions,
            _estimate_change_counts(feed),
        )
    )


def build_product_states(
    feed: DataFrame, restaurant_states: DataFrame, versions: DataFrame | None = None
) -> DataFrame:
    """Build the product history by applying the feed's menus to any stored ``versions``.

    ``restaurant_states`` contains all states of the name history. Each menu is assigned to the
    restaurant version valid at its update time, as known when the menu arrived. A new product
    inherits that version's validity interval as known then. Products are never expired, even when
    they are removed from the menu.
    """
    menus = lookup_as_known(
        parse_restaurant_states(feed, "menu"),
        restaurant_states,
        ["restaurant_key"],
        ["active_from", "active_to"],
        "parent",
    )
    menu_items = menus.where(col("parent").isNotNull()).selectExpr(
        "restaurant_key",
        "parent.active_from AS restaurant_from",
        "parent.active_from AS open_from",
        "parent.active_to AS open_to",
        "update_ts",
        "load_ts",
        "row_id",
        "inline(menu)",
    )
    return PRODUCT_HISTORY.apply(menu_items, versions, _estimate_change_counts(feed))


def with_restaurant_version(df: DataFrame, versions: DataFrame, at: str) -> DataFrame:
    """Add ``restaurant_from`` and ``restaurant_name`` from the version valid as of ``at``.

    If no version matches, both columns and ``restaurant_key`` are null.
    """
    versions = versions.select(
        "restaurant_key", "restaurant_name", "active_from", "active_to"
    )
    resolved_key = when(col("active_from").isNotNull(), col("restaurant_key"))
    return (
        join_point_in_time(df, versions, ["restaurant_key"], at)
        .withColumn("restaurant_key", resolved_key)
        .withColumnRenamed("active_from", "restaurant_from")
        .drop("active_to")
    )


def load_restaurants(
    warehouse: Warehouse, feed: DataFrame, tail: Tail | None = None
) -> None:
    """Apply newly arrived rows to the stored name history."""
    load = warehouse.begin(tables.RESTAURANTS)
    increment = read_after_arrival(feed, load.state, tail=tail)
    if increment.is_empty:
        load.skip()
        return
    merge_names(load, increment.rows)
    load.publish(increment.cursor)


def merge_names(load: Load, feed: DataFrame) -> None:
    """Merge feed rows into the name history within ``load`` and archive superseded states."""
    states = name_states(feed, load.read(among=_estimate_change_counts(feed)))
    run_concurrently(
        load.warehouse.spark,
        lambda: load.upsert(load.with_keys(current_states(states))),
        lambda: load.append(superseded_states(states), tables.SUPERSEDED_RESTAURANTS),
        lambda: load.append(feed, tables.APPLIED_RESTAURANT_ROWS),
    )


def load_products(
    warehouse: Warehouse, feed: DataFrame, tail: Tail | None = None
) -> None:
    """Apply newly arrived menus to the product history, up to the restaurant dimension's cursor."""
    load = warehouse.begin(tables.PRODUCTS)
    restaurant_cursor = get_cursors(warehouse.snapshot(tables.RESTAURANTS).state)
    aligned_tail = tail if tail and tail.end == restaurant_cursor else None
    increment = read_after_arrival(
        feed.where(arrived_by(restaurant_cursor)), load.state, tail=aligned_tail
    )
    if increment.is_empty:
        load.skip()
        return
    restaurants = warehouse.read(tables.RESTAURANTS)
    restaurant_states = warehouse.read(tables.SUPERSEDED_RESTAURANTS).unionByName(
        restaurants, allowMissingColumns=True
    )
    existing_versions = load.read(among=_estimate_change_counts(increment.rows))
    versions = join_dimension(
        current_states(
            build_product_states(increment.rows, restaurant_states, existing_versions)
        ),
        restaurants.selectExpr(
            "restaurant_key", "active_from AS restaurant_from", "id AS restaurant_id"
        ),
        ["restaurant_key", "restaurant_from"],
    )
    load.upsert(load.with_keys(versions))
    load.publish(increment.cursor)


def _estimate_change_counts(feed: DataFrame) -> DataFrame:
    """Return one restaurant key per feed row, to bound change counts without parsing.

    Each feed row changes a given name or product at most once.
    """
    return feed.selectExpr("object_id AS restaurant_key")
