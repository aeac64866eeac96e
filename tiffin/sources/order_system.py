"""Parsing of the order system's change feeds: orders, restaurants and users."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    lit,
    size,
    transform,
    when,
)

from tiffin.functions import json_fields as json
from tiffin.functions.times import time_literal
from tiffin.operators.latest import get_latest_records
from tiffin.session import repartition_small_input

CLOSED = "CLOSED"
CANCELLED = "CANCELLED"

# Only rows updated after this timestamp are extracted.
INITIAL_WATERMARK = datetime(2022, 1, 1)

# Sorting by these columns orders a document's states from oldest to latest.
RECENCY_COLUMNS = ("update_ts", "row_id")

TOTAL_TYPE = "decimal(28,2)"

_PRODUCT_FIELDS = {"product_key": json.text("id")}
_AMOUNT_FIELDS = {"price": json.money("price"), "quantity": json.integer("quantity")}

ORDER_FIELDS = {
    "order_status": json.text("final_status"),
    "order_ts": json.time("date"),
    "user_key": json.text("user.id"),
    "restaurant_key": json.text("restaurant.id"),
    # Three projections of order_items; each job should request the narrowest one it can use.
    "items": json.struct_array("order_items", **_PRODUCT_FIELDS, **_AMOUNT_FIELDS),
    "products": json.struct_array("order_items", **_PRODUCT_FIELDS),
    "items_sum": json.struct_array("order_items", **_AMOUNT_FIELDS),
}

RESTAURANT_FIELDS = {
    "restaurant_name": json.text("name"),
    "menu": json.struct_array(
        "menu",
        product_key=json.text("_id"),
        product_name=json.text("name"),
        product_price=json.money("price"),
    ),
}

USER_FIELDS = {"user_name": json.text("name"), "user_login": json.text("login")}


def filter_extractable(feed: DataFrame) -> DataFrame:
    """Return the rows updated after the initial watermark."""
    return feed.where(col("update_ts") > time_literal(INITIAL_WATERMARK))


def parse_order_states(feed: DataFrame, *fields: str) -> DataFrame:
    """Parse each order feed row into ``order_key`` and the requested ``ORDER_FIELDS``.

    ``items_sum`` is aggregated to the basket's total value.
    """
    states = _states(feed, "order_key", {name: ORDER_FIELDS[name] for name in fields})
    if "items_sum" in fields:
        states = states.withColumn("items_sum", compute_basket_value(col("items_sum")))
    return states


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each order's latest state, even if its JSON is malformed."""
    return get_latest_records(states, ["order_key"], RECENCY_COLUMNS)


def latest_orders(feed: DataFrame, *fields: str) -> DataFrame:
    """Return the latest row per order, parsing first so only the requested fields are shuffled."""
    return get_latest_states(parse_order_states(feed, *fields))


def get_closed_orders(
    feed: DataFrame, *fields: str, required: tuple[str, ...] = ()
) -> DataFrame:
    """Return closed orders with non-null ``required`` fields, parsing those and ``fields``."""
    orders = latest_orders(feed, "order_status", *required, *fields)
    orders = orders.where(col("order_status") == CLOSED)
    for name in required:
        orders = orders.where(col(name).isNotNull())
    return orders


def compute_basket_value(items: Column) -> Column:
    """Sum price times quantity over the items that have both, or return null if none do."""

    def add_item(acc: Column, item: Column) -> Column:
        line_total = item["price"] * item["quantity"]
        return coalesce(acc + line_total, acc, line_total).cast(TOTAL_TYPE)

    return aggregate(items, lit(None).cast(TOTAL_TYPE), add_item)


def parse_restaurant_states(feed: DataFrame, *fields: str) -> DataFrame:
    """Parse each restaurant feed row into ``restaurant_key`` and the requested fields.

    ``menu`` is deduplicated by product key, keeping the first entry and dropping null keys.
    """
    states = _states(
        feed, "restaurant_key", {name: RESTAURANT_FIELDS[name] for name in fields}
    )
    if "menu" not in fields:
        return states
    keys = col("_product_keys")
    has_valid_keys = size(array_distinct(array_compact(keys))) == size(keys)
    deduplicated_menu = F.filter(
        "menu",
        lambda entry, index: array_position(keys, entry["product_key"]) == index + 1,
    )
    return (
        states.withColumn(
            "_product_keys", transform("menu", lambda entry: entry["product_key"])
        )
        .withColumn(
            "menu", when(has_valid_keys, col("menu")).otherwise(deduplicated_menu)
        )
        .drop("_product_keys")
    )


def parse_user_states(feed: DataFrame) -> DataFrame:
    """Parse each user feed row into ``user_key``, name and login."""
    return _states(feed, "user_key", USER_FIELDS)


def _states(
    feed: DataFrame, key_col: str, fields: Mapping[str, json.Field]
) -> DataFrame:
    """Parse ``fields`` from the feed's JSON, skipping any that already exist as typed columns."""
    df = feed.withColumnsRenamed({"id": "row_id", "object_id": key_col})
    unparsed_fields = {
        name: field for name, field in fields.items() if name not in feed.columns
    }
    if unparsed_fields:
        df = json.parse_fields(
            repartition_small_input(df), "object_value", unparsed_fields
        )
    return df.drop("object_value")
