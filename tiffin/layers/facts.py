"""The facts: product sales, rebuilt whole, and deliveries, merged incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, zeroifnull

from tiffin.layers import tables
from tiffin.layers.links import Link, check_links
from tiffin.operators.cursors import read_after_watermark, get_cursors
from tiffin.operators.joins import find_skewed_keys, join_dimension, union_all
from tiffin.operators.latest import get_latest_records
from tiffin.operators.narrowing import broadcast_if_small
from tiffin.operators.point_in_time import join_point_in_time
from tiffin.session import materialize, materialize_all
from tiffin.storage.warehouse import Warehouse

ITEM_KEY = ("order_key", "product_key")

# The most bonus lines of one order that each of its items is compared with.
MAX_LINES_PER_ORDER = 4096

_DELIVERY_FOREIGN_KEYS = (
    Link("courier_id", "courier_key", tables.COURIERS),
    Link("order_id", "order_key", tables.ORDERS),
)


def order_items(orders: DataFrame) -> DataFrame:
    """One row per basket entry, with ``product_key``, ``price`` and ``quantity``."""
    return orders.select("*", inline("items")).drop("items")


def with_bonus_lines(
    items: DataFrame, lines: DataFrame, limit: int = MAX_LINES_PER_ORDER
) -> DataFrame:
    """One row per item and bonus line for it; an item without any gets one row with bonuses of 0.

    Lines go to their order and find their item there, so items that lie by order are not shuffled.
    Spark cannot split the right side of a left join, and that is where a transaction that was sent
    over and over piles up. So orders with over ``limit`` lines take an inner join, where it can.
    """
    amounts = ("bonus_payment", "bonus_grant")
    lines = materialize(lines.select(*ITEM_KEY, *amounts).dropna(subset=ITEM_KEY))
    crowded = find_skewed_keys(lines, ["order_key"], limit).select("order_key")
    if crowded.isEmpty():
        sales = _join_on_order_key(items, lines)
    else:
        items, crowded = materialize_all(items, crowded)
        crowded = broadcast_if_small(crowded)
        ordinary, (items, lines) = (
            [
                join_dimension(side, crowded, ["order_key"], how)
                for side in (items, lines)
            ]
            for how in ("left_anti", "left_semi")
        )
        paid = join_dimension(items, lines, ITEM_KEY, "inner")
        unpaid = join_dimension(
            items, lines.select(*ITEM_KEY).distinct(), ITEM_KEY, "left_anti"
        )
        sales = _join_on_order_key(*ordinary).unionByName(paid)
        sales = sales.unionByName(unpaid, allowMissingColumns=True)
    return sales.withColumns({name: zeroifnull(name) for name in amounts})


def rebuild_product_sales(
    warehouse: Warehouse, baskets: DataFrame, lines: DataFrame
) -> None:
    """Replace the sales fact from each order's ``items`` and the bonus lines.

    An item links to the product version that was valid, under the order's restaurant version,
    when the order was last updated.
    """
    orders = warehouse.read(tables.ORDERS).selectExpr(
        "order_key", "id AS order_id", "restaurant_id", "update_ts"
    )
    products = warehouse.read(tables.PRODUCTS).selectExpr(
        "restaurant_id", "product_key", "active_from", "active_to", "id AS product_id"
    )
    items = order_items(
        baskets.select("order_key", "items").join(orders, "order_key", "left")
    )
    sales = with_bonus_lines(items, lines).drop("order_key")
    sales = join_point_in_time(
        sales, products, ["restaurant_id", "product_key"], at="update_ts"
    )
    sales = sales.withColumnRenamed("quantity", "item_count")
    total = col("price") * col("item_count")
    warehouse.overwrite(tables.PRODUCT_SALES, sales.withColumn("total_sum", total))


def load_deliveries(warehouse: Warehouse) -> None:
    """Merge changed deliveries, and link those whose courier or order has arrived since.

    An increment is stored once, as its keys pick their matches out of three tables. Without a
    cursor the batch is every delivery, so it meets those tables whole, in a single pass.
    """
    load = warehouse.begin(tables.DELIVERIES)
    increment = read_after_watermark(
        warehouse.read(tables.ODS["deliveries"]), "updated_ts", load.state
    )
    link_state, outdated = check_links(load, *_DELIVERY_FOREIGN_KEYS)
    if increment.is_empty and not outdated:
        load.skip()
        return

    batch = increment.rows.selectExpr(
        "delivery_id AS delivery_key",
        "courier_id AS courier_key",
        "order_id AS order_key",
        "rate",
        "order_sum",
        "tip_sum",
        "updated_ts",
    )
    if outdated:
        repairs = [
            link.newly_resolvable(load).select(*batch.columns) for link in outdated
        ]
        batch = get_latest_records(
            union_all([batch, *repairs]), load.table.key, ["updated_ts"]
        )
    is_whole = not get_cursors(load.state)
    if not is_whole:
        batch = materialize(batch)

    deliveries = batch
    for link in _DELIVERY_FOREIGN_KEYS:
        deliveries = link.resolve(load, deliveries, None if is_whole else batch)
    load.upsert(load.with_keys(load.changed_by(deliveries, whole=is_whole)))
    load.publish({**increment.cursor, **link_state})


def _join_on_order_key(items: DataFrame, lines: DataFrame) -> DataFrame:
    """The product is compared as a range, since an equality would join the key of the shuffle."""
    renamed = {"order_key": "_line_order", "product_key": "_line_product"}
    same_item = "order_key = _line_order AND product_key BETWEEN _line_product AND _line_product"
    joined = items.join(lines.withColumnsRenamed(renamed), expr(same_item), "left")
    return joined.drop(*renamed.values())
