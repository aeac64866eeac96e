"""Schemas and keys for the tables in all four warehouse layers."""

from __future__ import annotations

from dataclasses import replace

from tiffin.operators.constraints import VALIDATION_ERRORS_TYPE
from tiffin.sources.catalog import (
    COLLECTIONS,
    ENDPOINTS,
    FEED_COLUMNS,
    PULL_COLUMNS,
    RESPONSE_COLUMNS,
    SOURCE_COLUMNS,
)
from tiffin.storage.table import JSON_ROW_GROUP_BYTES, Table

REJECTED_DOCUMENT_COLUMNS = "row_id bigint, load_ts timestamp_ntz, object_value string"


def define_rejects_table(table: Table, columns: str, *key: str) -> Table:
    """Define a quarantine table for rejected rows and their errors, committed with ``table``."""
    return Table(
        f"{table.name}_rejects",
        f"{columns}, problems {VALIDATION_ERRORS_TYPE}",
        key,
        owner=table,
    )


def _define_staging_table(name: str, columns: str, *key: str) -> Table:
    return Table(f"stg.{name}", columns, key, row_group_bytes=JSON_ROW_GROUP_BYTES)


# Staging layer: raw source rows.

STG_DOCUMENTS = {
    name: _define_staging_table(f"ordersystem_{name}", FEED_COLUMNS, "object_id")
    for name in COLLECTIONS
}
STG_FEEDS = {
    name: _define_staging_table(f"ordersystem_{name}_feed", FEED_COLUMNS)
    for name in COLLECTIONS
}

STG_BONUS = {
    name: _define_staging_table(
        f"bonussystem_{name}", SOURCE_COLUMNS[f"bonussystem_{name}"], "id"
    )
    for name in ("events", "users", "ranks")
}
STG_BONUS_REJECTS = {
    name: define_rejects_table(table, table.columns, "id")
    for name, table in STG_BONUS.items()
}

# Each row has either a pagination position or the timestamp of its pull in ``pulled_ts``.
_PAGINATED_PULL_COLUMNS = f"{PULL_COLUMNS}, walk_id bigint, page_offset bigint, entry_no int, pulled_ts timestamp_ntz"
STG_PULLS = {
    name: _define_staging_table(f"deliverysystem_{name}", _PAGINATED_PULL_COLUMNS)
    for name in ENDPOINTS
}
STG_PAGE_REJECTS = {
    name: define_rejects_table(table, RESPONSE_COLUMNS)
    for name, table in STG_PULLS.items()
}

# Operational data store: typed documents. Delivery system documents are also validated.

DELIVERY_COLUMNS = """
    delivery_id string, order_id string, order_ts timestamp_ntz, courier_id string, address string,
    delivery_ts timestamp_ntz, rate int, order_sum decimal(17,2), tip_sum decimal(17,2)"""

_NAMED_ENTITY_COLUMNS = (
    "id bigint, object_id string, name string, updated_ts timestamp_ntz"
)

ODS = {
    "couriers": Table("ods.couriers", _NAMED_ENTITY_COLUMNS, key=("object_id",)),
    "restaurants": Table("ods.restaurants", _NAMED_ENTITY_COLUMNS, key=("object_id",)),
    "deliveries": Table(
        "ods.deliveries",
        f"id bigint, {DELIVERY_COLUMNS}, updated_ts timestamp_ntz",
        key=("delivery_id",),
    ),
}
# These quarantine tables have their own versions and cursors, so rejects never modify a typed table.
ODS_REJECTS = {
    name: replace(define_rejects_table(table, REJECTED_DOCUMENT_COLUMNS), owner=None)
    for name, table in ODS.items()
}

# All staged order feed rows, parsed once and shared by downstream jobs.
TYPED_ORDER_FEED = Table(
    "ods.orders_feed",
    """id bigint, object_id string, update_ts timestamp_ntz, load_ts timestamp_ntz,
    order_status string, order_ts timestamp_ntz, user_key string, restaurant_key string,
    items array<struct<product_key:string,price:decimal(14,2),quantity:int>>""",
)

# Dimensional layer. Columns ending in _key are natural keys; those ending in _id are surrogate keys.
# update_ts and row_id identify the feed row that a dimension row was derived from.

USERS = Table(
    "dds.dm_users",
    """id bigint, user_key string, user_name string, user_login string,
    update_ts timestamp_ntz, row_id bigint""",
    key=("user_key",),
)

COURIERS = Table(
    "dds.dm_couriers",
    "id bigint, courier_key string, courier_name string, updated_ts timestamp_ntz",
    key=("courier_key",),
)

CALENDAR = Table(
    "dds.dm_timestamps",
    """id bigint, ts timestamp_ntz, ts_year int, ts_month int, ts_day int, ts_time string,
    ts_date date""",
    key=("ts",),
)

_VERSION_COLUMNS = """
    active_from timestamp_ntz, active_to timestamp_ntz,
    known_from timestamp_ntz, known_from_id bigint"""

RESTAURANTS = Table(
    "dds.dm_restaurants",
    f"id bigint, restaurant_key string, restaurant_name string, {_VERSION_COLUMNS}",
    key=("restaurant_key", "active_from"),
)

# Restaurant dimension versions superseded by late-arriving data.
SUPERSEDED_RESTAURANTS = Table(
    "dds.dm_restaurants_superseded",
    f"{RESTAURANTS.columns}, known_to timestamp_ntz, known_to_id bigint",
    owner=RESTAURANTS,
)

# Feed rows applied to the restaurant dimension, and those rejected for arriving too late.
APPLIED_RESTAURANT_ROWS = Table(
    "dds.dm_restaurants_applied", "id bigint", ("id",), RESTAURANTS
)
RESTAURANT_REJECTS = define_rejects_table(RESTAURANTS, FEED_COLUMNS, "id")

PRODUCTS = Table(
    "dds.dm_products",
    f"""id bigint, restaurant_id bigint, restaurant_key string, restaurant_from timestamp_ntz,
    product_key string, product_name string, product_price decimal(14,2), {_VERSION_COLUMNS}""",
    key=("restaurant_id", "product_key", "active_from"),
)

# Natural keys are stored alongside the foreign keys so the foreign keys can be repaired later.
ORDERS = Table(
    "dds.dm_orders",
    """id bigint, order_key string, order_status string,
    user_id bigint, restaurant_id bigint, timestamp_id bigint,
    user_key string, restaurant_key string, order_ts timestamp_ntz,
    update_ts timestamp_ntz, row_id bigint""",
    key=("order_key",),
)

ORDER_KEYS = Table("dds.order_keys", "order_key string, id bigint", key=("order_key",))

PRODUCT_SALES = Table(
    "dds.fct_product_sales",
    """order_id bigint, product_id bigint, product_key string, item_count int, price decimal(14,2),
    total_sum decimal(24,2), bonus_payment decimal(14,2), bonus_grant decimal(14,2)""",
)

DELIVERIES = Table(
    "dds.fct_delivery",
    """id bigint, delivery_key string, courier_id bigint, order_id bigint,
    rate int, order_sum decimal(17,2), tip_sum decimal(17,2),
    courier_key string, order_key string, updated_ts timestamp_ntz""",
    key=("delivery_key",),
)

# Data marts.

SETTLEMENT_REPORT = Table(
    "cdm.settlement_report",
    """restaurant_key string, restaurant_from timestamp_ntz, restaurant_name string,
    settlement_date date, orders_count bigint, orders_total_sum decimal(28,2),
    orders_bonus_payment_sum decimal(28,2), orders_bonus_granted_sum decimal(28,2),
    order_processing_fee decimal(30,4), restaurant_reward_sum decimal(30,4)""",
    key=("restaurant_key", "restaurant_from", "settlement_date"),
    partition=("settlement_month", "substring(CAST(settlement_date AS string), 1, 7)"),
)

COURIER_LEDGER = Table(
    "cdm.courier_ledger",
    """courier_key string, courier_name string, settlement_year int, settlement_month int,
    orders_count int, order_total_sum decimal(14,2), rate_avg double,
    order_processing_fee decimal(14,2), courier_order_sum decimal(14,2),
    courier_tips_sum decimal(14,2), courier_reward_sum decimal(14,2)""",
    key=("courier_key", "settlement_year", "settlement_month"),
)

LEDGER_VIOLATIONS = Table(
    "cdm.courier_ledger_violations",
    """courier_key string, settlement_year int, settlement_month int, column_name string,
    bad_value double""",
)

ORDER_SUMMARY = Table(
    "cdm.order_summary",
    """order_key string, order_status string, order_ts timestamp_ntz, user_key string,
    user_name string, restaurant_key string, restaurant_name string, sales_rows bigint,
    sales_sum decimal(28,2), bonus_payment_sum decimal(28,2), bonus_grant_sum decimal(28,2),
    deliveries bigint, couriers bigint, delivered_sum decimal(28,2), tips_sum decimal(28,2),
    rate_avg double""",
    key=("order_key",),
)

# Control and audit tables.

# Cursors used to resume each layer's incremental loads.
LOAD_SETTINGS = {
    layer: Table(
        f"{layer}.load_settings",
        "workflow_key string, workflow_settings string",
        ("workflow_key",),
    )
    for layer in ("stg", "ods", "dds")
}

ROW_RECONCILIATION = Table(
    "audit.row_account",
    "table_name string, load_date date, outcome string, row_count bigint",
)
LOST_ROWS = Table(
    "audit.lost_rows", "table_name string, row_id bigint", owner=ROW_RECONCILIATION
)

# Tables loaded by a scheduled run, keyed by name.
WAREHOUSE_TABLES = {
    table.name: table
    for table in (
        *STG_PULLS.values(),
        *STG_PAGE_REJECTS.values(),
        *STG_DOCUMENTS.values(),
        *STG_FEEDS.values(),
        *STG_BONUS.values(),
        *STG_BONUS_REJECTS.values(),
        *ODS.values(),
        *ODS_REJECTS.values(),
        TYPED_ORDER_FEED,
        USERS,
        RESTAURANTS,
        SUPERSEDED_RESTAURANTS,
        APPLIED_RESTAURANT_ROWS,
        RESTAURANT_REJECTS,
        CALENDAR,
        COURIERS,
        PRODUCTS,
        ORDERS,
        PRODUCT_SALES,
        DELIVERIES,
        SETTLEMENT_REPORT,
        COURIER_LEDGER,
        LEDGER_VIOLATIONS,
        *LOAD_SETTINGS.values(),
    )
}

# Scheduled tables plus those built on demand.
ALL_TABLES = WAREHOUSE_TABLES | {
    table.name: table for table in (ORDER_SUMMARY, ROW_RECONCILIATION, LOST_ROWS)
}
