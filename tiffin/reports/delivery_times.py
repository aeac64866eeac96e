"""Delivery duration reports: exact percentiles per restaurant and approximate ones overall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tiffin.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    truncate_to_month,
    floor_divide,
)
from tiffin.operators.joins import join_dimension
from tiffin.sources.catalog import Sources
from tiffin.sources.delivery_system import DELIVERIES
from tiffin.sources.order_system import latest_orders

EXACT_PERCENTILES = (50, 95)
ESTIMATED_PERCENTILES = (50, 90, 99)

# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def join_deliveries_with_orders(sources: Sources, *fields: str) -> DataFrame:
    """Join the given order ``fields`` onto current deliveries, with nulls for unknown orders."""
    orders = latest_orders(sources["ordersystem_orders"], *fields)
    deliveries = DELIVERIES.current(sources[DELIVERIES.source])
    return join_dimension(
        deliveries, orders.selectExpr("order_key AS order_id", *fields), ["order_id"]
    )


def compute_duration_percentiles(deliveries: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of delivery duration per restaurant and month.

    Uses a histogram with one-second buckets, so each window partition holds one row per distinct
    duration rather than one per delivery.
    """
    group_keys = ["restaurant_key", "month_start"]
    histogram = (
        deliveries.where(col("delivery_ts") >= col("order_ts"))
        .groupBy(
            "restaurant_key",
            truncate_to_month("order_ts").alias("month_start"),
            _delivery_duration_seconds(),
        )
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("seconds")),
            "total": F.sum("count").over(group_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        meets_rank = col("reached") * 100 >= col("total") * percent
        return F.min(when(meets_rank, col("seconds"))).alias(f"p{percent}_seconds")

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("deliveries"),
        *map(compute_percentile, EXACT_PERCENTILES),
        F.max("seconds").alias("max_seconds"),
    )


def estimate_monthly_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of duration, order value and tip using mergeable sketches."""
    measures = deliveries.select(
        truncate_to_month("order_ts").alias("month_start"),
        _delivery_duration_seconds(),
        "order_sum",
        "tip_sum",
    ).unpivot("month_start", ["seconds", "order_sum", "tip_sum"], "measure", "value")
    probabilities = [percent / 100 for percent in ESTIMATED_PERCENTILES]
    estimates = percentile_approx(
        col("value").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    estimates_by_percentile = map_from_arrays(
        lit(list(ESTIMATED_PERCENTILES)), estimates
    )
    return (
        measures.groupBy("month_start", "measure")
        .agg(count("*").alias("deliveries"), estimates_by_percentile.alias("estimates"))
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("month_start", "measure", "percentile", "deliveries", "estimate")
    )


def delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median, p95 and maximum delivery time per restaurant and month."""
    sources = Sources.from_folder(spark, folder)
    return compute_duration_percentiles(
        join_deliveries_with_orders(sources, "restaurant_key")
    )


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of delivery time, order value and tips in bounded memory."""
    sources = Sources.from_folder(spark, folder)
    return estimate_monthly_quantiles(DELIVERIES.current(sources[DELIVERIES.source]))


def _delivery_duration_seconds() -> Column:
    return floor_divide(
        micros_between("order_ts", "delivery_ts"), MICROS_PER_SECOND
    ).alias("seconds")
