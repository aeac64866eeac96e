"""Both marts, kept current from streams.

A batch recomputes only the groups that one of its rows enters or leaves, with the same code as
the scheduled marts. That takes back amended orders and reprices a month whose tier has moved, and
a group that is left empty disappears.
"""

from __future__ import annotations

from dataclasses import replace

from tiffin.layers import ledger, settlement, tables
from tiffin.layers.histories import name_states
from tiffin.operators.history import current_states
from tiffin.session import cached, materialize, run_concurrently
from tiffin.sources.bonus_system import (
    PAYMENTS_TYPE,
    explode_bonus_lines,
    extract_transactions,
)
from tiffin.sources.catalog import Sources
from tiffin.sources.delivery_system import DELIVERIES, filter_valid
from tiffin.sources.order_system import RECENCY_COLUMNS, latest_orders
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Load
from tiffin.streaming.runner import Stream
from tiffin.streaming.state import (
    insert_if_absent,
    get_published_rows,
    get_affected_groups,
    upsert_if_newer,
)

LIVE_LEDGER = replace(tables.COURIER_LEDGER, name="live.courier_ledger")
LIVE_LEDGER_REJECTS = tables.define_rejects_table(
    LIVE_LEDGER, tables.REJECTED_DOCUMENT_COLUMNS, "row_id"
)
_DELIVERIES = Table(
    "live.courier_ledger_deliveries",
    """delivery_id string, load_ts timestamp_ntz, row_id bigint, order_key string,
    courier_key string, courier_name string, settlement_year int, settlement_month int,
    rate int, order_sum decimal(17,2), tip_sum decimal(17,2)""",
    key=("delivery_id",),
    owner=LIVE_LEDGER,
)

LIVE_REPORT = replace(tables.SETTLEMENT_REPORT, name="live.settlement_report")
_ORDERS = Table(
    "live.settlement_report_orders",
    """order_key string, update_ts timestamp_ntz, row_id bigint, restaurant_key string,
    restaurant_from timestamp_ntz, restaurant_name string, settlement_date date,
    items array<struct<product_key:string,price:decimal(14,2),quantity:int>>""",
    key=("order_key",),
    owner=LIVE_REPORT,
)
_EVENTS = Table(
    "live.settlement_report_events",
    f"event_id bigint, event_ts timestamp_ntz, order_key string, payments {PAYMENTS_TYPE}",
    key=("event_id",),
    owner=LIVE_REPORT,
)

LIVE_TABLES = (
    LIVE_LEDGER,
    LIVE_LEDGER_REJECTS,
    _DELIVERIES,
    LIVE_REPORT,
    _ORDERS,
    _EVENTS,
)


def ledger_stream(fixed: Sources) -> Stream:
    """The courier ledger from streamed deliveries, with couriers and orders as they are now."""
    orders = latest_orders(fixed["ordersystem_orders"], "order_ts").select(
        "order_key", "order_ts"
    )
    couriers, orders = run_concurrently(
        orders.sparkSession,
        lambda: materialize(ledger.get_current_couriers(fixed)),
        lambda: materialize(orders),
    )

    def apply(load: Load, batch: Sources) -> None:
        with cached(DELIVERIES.typed(batch[DELIVERIES.source])) as typed:
            arrived = DELIVERIES.last_winners(filter_valid(typed))
            placed = ledger.assign_ledger_groups(arrived, couriers, orders)
            changed, _ = run_concurrently(
                load.warehouse.spark,
                lambda: upsert_if_newer(
                    load, _DELIVERIES, placed, ["load_ts", "row_id"]
                ),
                lambda: insert_if_absent(
                    load, LIVE_LEDGER_REJECTS, DELIVERIES.rejects(typed)
                ),
            )
        groups = get_affected_groups(
            LIVE_LEDGER.key, get_published_rows(load, _DELIVERIES, changed), changed
        )
        load.upsert(
            ledger.build_ledger(load.read(_DELIVERIES, among=groups)), delete=groups
        )

    return Stream(LIVE_LEDGER, [DELIVERIES.source], apply)


def settlement_stream(fixed: Sources) -> Stream:
    """The settlement report from streamed orders and bonus events, with today's name history."""
    versions = current_states(name_states(fixed["ordersystem_restaurants"]))

    def apply(load: Load, batch: Sources) -> None:
        arrived = latest_orders(
            batch["ordersystem_orders"], *settlement.SETTLEMENT_FIELDS
        )
        amended, paid = run_concurrently(
            load.warehouse.spark,
            lambda: upsert_if_newer(
                load,
                _ORDERS,
                settlement.assign_settlement_groups(arrived, versions),
                RECENCY_COLUMNS,
            ),
            lambda: insert_if_absent(
                load, _EVENTS, extract_transactions(batch["bonussystem_events"])
            ),
        )
        changed = amended.select("order_key").union(paid.select("order_key"))
        groups = get_affected_groups(
            LIVE_REPORT.key, get_published_rows(load, _ORDERS, changed), amended
        )
        orders = materialize(
            load.read(_ORDERS, among=groups).where("settlement_date IS NOT NULL")
        )
        events = load.read(_EVENTS, among=orders.select("order_key"))
        bonuses = settlement.aggregate_bonus_lines(explode_bonus_lines(events))
        load.upsert(settlement.build_report_from_orders(orders, bonuses), delete=groups)

    return Stream(LIVE_REPORT, ["ordersystem_orders", "bonussystem_events"], apply)
