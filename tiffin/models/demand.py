"""Forecast daily closed orders per restaurant.

Per-restaurant daily counts are too sparse to fit reliably, so weekly seasonality and trend are
estimated across the whole platform. Only the level is estimated per restaurant.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lit, posexplode

from tiffin.functions.times import truncate_to_day
from tiffin.models.quality import publish_metrics
from tiffin.session import materialize
from tiffin.sources.catalog import DEFAULT_CUTOFF, Sources
from tiffin.sources.order_system import get_closed_orders
from tiffin.storage.warehouse import Warehouse

MODEL_NAME = "restaurant_demand"

TRAINING_DAYS = 92
FORECAST_DAYS = 28

# Number of training orders at which platform seasonality and trend get 50% weight.
_SEASONALITY_PRIOR = 100.0


def forecast_demand(
    warehouse: Warehouse,
    order_feed: DataFrame,
    start: date,
    forecast_days: int = FORECAST_DAYS,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Forecast ``forecast_days`` days from ``start`` using the preceding ``training_days`` days.

    Publishes the sum of squared errors of the model and of a per-restaurant daily mean baseline.
    """
    day = col("day")
    orders = get_closed_orders(order_feed, required=("order_ts", "restaurant_key"))
    daily_counts = materialize(
        orders.groupBy(
            "restaurant_key",
            datediff(truncate_to_day("order_ts"), lit(start)).alias("day"),
        )
        .agg(count("*").alias("actual_orders"))
        .where(day.between(-training_days, forecast_days - 1))
    )
    train_df = daily_counts.where(day < 0)
    daily_totals = dict(train_df.groupBy(day).sum("actual_orders").collect())
    history = np.array(
        [daily_totals.get(offset, 0) for offset in range(-training_days, 0)], float
    )
    factors = lit(daily_factors(history, forecast_days).tolist())

    levels = train_df.groupBy("restaurant_key").agg(
        (F.sum("actual_orders") / training_days).alias("level")
    )
    forecasts = (
        levels.select("*", posexplode(factors).alias("day", "factor"))
        .join(daily_counts, ["restaurant_key", "day"], "left")
        .fillna({"actual_orders": 0})
        .withColumn("forecast_orders", col("level") * col("factor"))
    )
    metrics = forecasts.agg(
        F.sum((col("forecast_orders") - col("actual_orders")) ** 2).alias(
            "model_error"
        ),
        F.sum((col("level") - col("actual_orders")) ** 2).alias("baseline_error"),
    )
    publish_metrics(warehouse, MODEL_NAME, metrics)
    forecast_date = date_add(lit(start), day).alias("forecast_date")
    return forecasts.select(
        "restaurant_key", forecast_date, "actual_orders", "forecast_orders"
    )


def daily_factors(history: np.ndarray, forecast_days: int) -> np.ndarray:
    """Return daily multipliers of the ``history`` mean: weekly seasonality times linear trend."""
    if not history.any() or len(history) < 7:
        return np.ones(forecast_days)
    past_days = np.arange(-len(history), 0)
    future_days = np.arange(forecast_days)
    normalized = history / history.mean()
    seasonality = np.array(
        [normalized[past_days % 7 == weekday].mean() for weekday in range(7)]
    )
    past_seasonality = seasonality[past_days % 7]
    design_matrix = np.column_stack([past_seasonality * past_days, past_seasonality])
    trend = np.polyval(
        np.linalg.lstsq(design_matrix, normalized, rcond=None)[0], future_days
    )
    weight = history.sum() / (history.sum() + _SEASONALITY_PRIOR)
    return 1 - weight + weight * seasonality[future_days % 7] * trend.clip(min=0)


def restaurant_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast orders per restaurant for four weeks from the default cutoff."""
    feed = Sources.from_folder(spark, folder)["ordersystem_orders"]
    return forecast_demand(Warehouse.scratch(spark), feed, DEFAULT_CUTOFF.date())
