"""Reports on order status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from tiffin.functions.times import MICROS_PER_SECOND, micros_between
from tiffin.operators.latest import get_latest_records
from tiffin.operators.ordered import OrderedGroups
from tiffin.sources.catalog import Sources
from tiffin.sources.order_system import parse_order_states


def compute_status_transitions(order_feed: DataFrame) -> DataFrame:
    """Compute the count and the mean and maximum duration in seconds of each status transition.

    Duration is measured from the first record of a status, so repeated records do not reset it.
    """
    states = parse_order_states(order_feed, "order_status").where(
        col("order_status").isNotNull()
    )
    states = get_latest_records(states, ["order_key", "update_ts"], ["row_id"])
    states = states.select("order_key", "update_ts", "order_status")
    status_changes = (
        OrderedGroups.of(states, ["order_key"], ["update_ts"])
        .changes_of(col("order_status"))
        .with_previous("before", struct("order_status", "update_ts"))
    )
    duration_seconds = (
        micros_between("before.update_ts", "update_ts") / MICROS_PER_SECOND
    )
    return (
        status_changes.rows.where(col("before").isNotNull())
        .groupBy(
            col("before.order_status").alias("from_status"),
            col("order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            avg(duration_seconds).alias("mean_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return status transition counts and durations from the order change feed."""
    return compute_status_transitions(
        Sources.from_folder(spark, folder)["ordersystem_orders"]
    )
