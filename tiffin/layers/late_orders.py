"""Early-arriving facts: deliveries loaded before their order.

``facts.load_deliveries`` retries their unresolved foreign keys whenever the order dimension has
new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.layers import tables
from tiffin.layers.ledger import read_order_months
from tiffin.operators.joins import join_dimension
from tiffin.sources.delivery_system import DELIVERIES
from tiffin.storage.warehouse import Warehouse


def find_early_arriving_deliveries(
    warehouse: Warehouse, pulls: DataFrame, order_feed: DataFrame
) -> DataFrame:
    """Return delivery fact rows that were first ingested before their order.

    ``state`` is ``repaired`` if the order foreign key has since been resolved, otherwise ``open``.
    """
    pulls_by_delivery = DELIVERIES.valid(pulls).groupBy(
        col("delivery_id").alias("delivery_key")
    )
    feed_by_order = order_feed.groupBy(col("object_id").alias("order_key"))
    facts = warehouse.read(tables.DELIVERIES).join(
        pulls_by_delivery.agg(F.min("load_ts").alias("delivery_seen_ts")),
        "delivery_key",
    )
    facts = join_dimension(
        facts, feed_by_order.agg(F.min("load_ts").alias("order_seen_ts")), ["order_key"]
    )
    early_facts = facts.where(
        "order_seen_ts IS NULL OR order_seen_ts > delivery_seen_ts"
    )
    return join_dimension(
        early_facts, read_order_months(warehouse).drop("order_key"), ["order_id"]
    ).selectExpr(
        "delivery_key AS delivery_id",
        "order_key AS order_id",
        "order_sum",
        "delivery_seen_ts",
        "order_seen_ts",
        "if(order_id IS NULL, 'open', 'repaired') AS state",
        "settlement_year",
        "settlement_month",
    )
