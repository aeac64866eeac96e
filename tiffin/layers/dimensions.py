"""Load the dimensions that do not track history: users, couriers, calendar and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, day, expr, lit, month, substring_index, year

from tiffin.functions.times import truncate_to_day, format_to_microseconds
from tiffin.layers import tables
from tiffin.layers.links import Link, check_links
from tiffin.operators.cursors import Tail, read_after_arrival, read_after_watermark
from tiffin.operators.joins import join_dimension, union_all
from tiffin.operators.keys import generate_new_keys
from tiffin.operators.latest import get_latest_records
from tiffin.operators.merge import has_changes, is_source_newer
from tiffin.operators.narrowing import find_new_rows, broadcast_if_small
from tiffin.operators.point_in_time import join_point_in_time
from tiffin.session import materialize
from tiffin.sources.order_system import (
    RECENCY_COLUMNS,
    get_latest_states,
    parse_order_states,
    parse_user_states,
)
from tiffin.storage.warehouse import Load, Warehouse

_ORDER_FIELDS = ("order_status", "user_key", "restaurant_key", "order_ts")

_USER_FK = Link("user_id", "user_key", tables.USERS)
_TIMESTAMP_FK = Link("timestamp_id", "order_ts", tables.CALENDAR)
_RESTAURANT_FK = Link("restaurant_id", "restaurant_key", tables.RESTAURANTS)


def load_users(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert each user's latest name and login (SCD Type 1), preserving surrogate keys."""
    load = warehouse.begin(tables.USERS)
    increment = read_after_arrival(feed, load.state)
    if increment.is_empty:
        load.skip()
        return
    users = get_latest_records(
        parse_user_states(increment.rows), load.table.key, RECENCY_COLUMNS
    )
    load.upsert(
        load.with_keys(load.changed_by(users, when=is_source_newer(*RECENCY_COLUMNS)))
    )
    load.publish(increment.cursor)


def load_couriers(warehouse: Warehouse) -> None:
    """Upsert the ODS couriers that changed since the watermark."""
    load = warehouse.begin(tables.COURIERS)
    increment = read_after_watermark(
        warehouse.read(tables.ODS["couriers"]), "updated_ts", load.state
    )
    if increment.is_empty:
        load.skip()
        return
    load.upsert(
        load.with_keys(load.changed_by(to_courier_dimension(increment.rows.drop("id"))))
    )
    load.publish(increment.cursor)


def to_courier_dimension(ods_couriers: DataFrame) -> DataFrame:
    """Rename ODS courier columns to match the dimension schema."""
    return ods_couriers.withColumnsRenamed(
        {"object_id": "courier_key", "name": "courier_name"}
    )


def load_calendar(
    warehouse: Warehouse, feed: DataFrame, tail: Tail | None = None
) -> None:
    """Append new order timestamps to the calendar, with IDs in timestamp order within each run."""
    load = warehouse.begin(tables.CALENDAR)
    increment = read_after_arrival(feed, load.state, tail=tail)
    if increment.is_empty:
        load.skip()
        return
    timestamps = parse_order_states(increment.rows, "order_ts").select(
        col("order_ts").alias("ts")
    )
    new_timestamps = find_new_rows(
        timestamps.where(col("ts").isNotNull()).distinct(), load.read(), ["ts"]
    )
    calendar_df = new_timestamps.repartitionByRange("ts").withColumns(
        {
            "id": lit(None).cast("bigint"),
            "ts_year": year("ts"),
            "ts_month": month("ts"),
            "ts_day": day("ts"),
            "ts_time": substring_index(format_to_microseconds("ts"), " ", -1),
            "ts_date": truncate_to_day("ts"),
        }
    )
    load.append(load.with_keys(calendar_df))
    load.publish(increment.cursor)


def load_orders(
    warehouse: Warehouse, feed: DataFrame, tail: Tail | None = None
) -> None:
    """Upsert new order states and refresh foreign keys made stale by dimension changes."""
    load = warehouse.begin(tables.ORDERS)
    increment = read_after_arrival(feed, load.state, tail=tail)
    fk_state, stale_fks = check_links(load, _USER_FK, _TIMESTAMP_FK, _RESTAURANT_FK)
    if increment.is_empty and not stale_fks:
        load.skip()
        return

    candidates = [parse_order_states(increment.rows, *_ORDER_FIELDS)]
    candidates += [fk.newly_resolvable(load) for fk in stale_fks]
    if _RESTAURANT_FK in stale_fks:
        candidates.append(_find_orders_with_expired_versions(load))
    states = union_all(
        df.select("order_key", *RECENCY_COLUMNS, *_ORDER_FIELDS) for df in candidates
    )
    batch = (
        get_latest_states(states)
        if load.is_first
        else materialize(get_latest_states(states))
    )

    restaurant_versions = warehouse.read(tables.RESTAURANTS).selectExpr(
        "restaurant_key", "active_from", "active_to", "id AS restaurant_id"
    )
    orders = join_point_in_time(
        batch, restaurant_versions, ["restaurant_key"], at="update_ts"
    )
    for fk in (_USER_FK, _TIMESTAMP_FK):
        orders = fk.resolve(load, orders, batch)
    only_fks_changed = ~has_changes(*RECENCY_COLUMNS) & has_changes(
        "user_id", "timestamp_id", "restaurant_id"
    )
    changed_orders = load.changed_by(
        orders, when=is_source_newer(*RECENCY_COLUMNS) | only_fks_changed
    )
    load.upsert(load.with_keys(changed_orders))
    load.absorb_changes()
    load.publish({**increment.cursor, **fk_state})


def extend_order_keys(warehouse: Warehouse, feed: DataFrame) -> None:
    """Assign surrogate keys to new orders in key order, so IDs do not depend on the query plan."""
    load = warehouse.begin(tables.ORDER_KEYS)
    increment = read_after_arrival(feed, load.state)
    if increment.is_empty:
        load.skip()
        return
    load.append(
        generate_new_keys(
            load.read(), parse_order_states(increment.rows), load.table.key
        )
    )
    load.publish(increment.cursor)


def _find_orders_with_expired_versions(load: Load) -> DataFrame:
    """Find stored orders outside their restaurant version's validity period after a rename."""
    current_df, previous_df = (
        df.selectExpr("id AS restaurant_id", "active_to")
        for df in (
            load.warehouse.read(tables.RESTAURANTS),
            _RESTAURANT_FK.as_last_linked(load),
        )
    )
    joined_df = current_df.join(
        previous_df.toDF("restaurant_id", "linked_to"), "restaurant_id", "full"
    )
    changed_versions = materialize(
        joined_df.where("active_to IS DISTINCT FROM linked_to")
    )
    orders = load.read(among=changed_versions.select("restaurant_id"))
    is_expired = expr("active_to IS NULL OR update_ts >= active_to")
    return join_dimension(
        orders,
        broadcast_if_small(changed_versions),
        ["restaurant_id"],
        "left_semi",
        is_expired,
    )
