"""Streams over the order system's change feeds."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tiffin.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    format_time,
    micros_between,
    time_literal,
    floor_divide,
)
from tiffin.layers import tables
from tiffin.layers.histories import merge_names
from tiffin.operators.constraints import validation_error
from tiffin.operators.cursors import State, read_after_arrival, arrived_by
from tiffin.operators.narrowing import find_new_rows
from tiffin.sources.catalog import Sources
from tiffin.sources.order_system import (
    CANCELLED,
    CLOSED,
    RECENCY_COLUMNS,
    latest_orders,
)
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Load
from tiffin.streaming.runner import Stream
from tiffin.streaming.state import insert_if_absent, upsert_if_newer

logger = logging.getLogger(__name__)

# An open order with no updates for longer than this is considered stuck.
INACTIVITY_THRESHOLD = 2 * MICROS_PER_HOUR

CURRENT_ORDERS = Table(
    "live.orders",
    """order_key string, update_ts timestamp_ntz, order_status string, user_key string,
    restaurant_key string, order_ts timestamp_ntz, items_sum decimal(28,2), row_id bigint""",
    key=("order_key",),
)

_STATUS_COLUMNS = "order_key string, order_status string, restaurant_key string, update_ts timestamp_ntz"
STUCK_ORDERS = Table(
    "live.stuck_orders", f"{_STATUS_COLUMNS}, quiet_minutes bigint", key=("order_key",)
)
# Retain closed and cancelled orders too, so a late, older update cannot mark them as stuck again.
_STATUSES = Table(
    "live.order_statuses",
    f"{_STATUS_COLUMNS}, row_id bigint",
    key=("order_key",),
    owner=STUCK_ORDERS,
)

LIVE_TABLES = (CURRENT_ORDERS, STUCK_ORDERS, _STATUSES)


def upsert_orders(load: Load, batch: Sources) -> None:
    """Upsert the latest state of each order. An older row never replaces a newer one."""
    fields = ("order_status", "user_key", "restaurant_key", "order_ts", "items_sum")
    upsert_if_newer(
        load,
        CURRENT_ORDERS,
        latest_orders(batch["ordersystem_orders"], *fields),
        RECENCY_COLUMNS,
    )


def list_stuck_orders(load: Load, batch: Sources) -> State | None:
    """Recompute stuck orders as of the latest event time seen, rather than wall-clock time."""
    feed = batch["ordersystem_orders"]
    batch_max_ts = feed.agg(F.max("update_ts")).first()[0]
    if batch_max_ts is None:
        return None
    max_event_time = max(format_time(batch_max_ts), load.state.get("clock", ""))
    upsert_if_newer(
        load,
        _STATUSES,
        latest_orders(feed, "order_status", "restaurant_key"),
        RECENCY_COLUMNS,
    )

    status = col("order_status")
    inactive_micros = micros_between("update_ts", time_literal(max_event_time))
    is_open = status.isNull() | ~status.isin(CLOSED, CANCELLED)
    stuck_orders = load.read(_STATUSES).where(
        is_open & (inactive_micros > INACTIVITY_THRESHOLD)
    )
    load.replace(
        stuck_orders.withColumn(
            "quiet_minutes", floor_divide(inactive_micros, MICROS_PER_MINUTE)
        )
    )
    return {"clock": max_event_time}


def extend_name_history(load: Load, batch: Sources) -> State:
    """Apply a micro-batch to the restaurant dimension.

    The stream shares the scheduled job's cursor, so either can resume where the other stopped.
    The history depends on arrival order, so late rows behind the cursor that were never applied
    are quarantined with a warning.
    """
    feed = batch["ordersystem_restaurants"]
    behind_cursor = feed.where(arrived_by(load.state))
    if not behind_cursor.isEmpty():
        late_rows = find_new_rows(
            behind_cursor.distinct(), load.read(tables.APPLIED_RESTAURANT_ROWS), ["id"]
        )
        late_rows = late_rows.withColumn(
            "problems", array(validation_error("load_ts", "out_of_order"))
        )
        if rejected_count := insert_if_absent(
            load, tables.RESTAURANT_REJECTS, late_rows
        ).count():
            logger.warning(
                "%d late rows went to %s",
                rejected_count,
                tables.RESTAURANT_REJECTS.name,
            )
    increment = read_after_arrival(feed, load.state)
    if not increment.is_empty:
        merge_names(load, increment.rows)
    return increment.cursor


CURRENT_ORDERS_STREAM = Stream(CURRENT_ORDERS, ["ordersystem_orders"], upsert_orders)
STUCK_ORDERS_STREAM = Stream(STUCK_ORDERS, ["ordersystem_orders"], list_stuck_orders)
NAME_HISTORY_STREAM = Stream(
    tables.RESTAURANTS, ["ordersystem_restaurants"], extend_name_history
)
