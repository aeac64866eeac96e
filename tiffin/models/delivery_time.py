"""Predict delivery duration from features available at order time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    concat_ws,
    floor,
    greatest,
    hour,
    lit,
    log2,
    percentile_approx,
    weekday,
)

from tiffin.functions.times import MICROS_PER_MINUTE, micros_between, time_literal
from tiffin.models.effects import LOG_LINK, EffectsModel
from tiffin.models.quality import publish_metrics
from tiffin.reports.delivery_times import join_deliveries_with_orders
from tiffin.session import materialize
from tiffin.sources.catalog import DEFAULT_CUTOFF, Sources
from tiffin.storage.warehouse import Warehouse

# Fitting in log space approximates the median, which minimizes mean absolute error.
DELIVERY_TIME = EffectsModel(
    "delivery_time",
    LOG_LINK,
    priors={
        "hour": 3.0,
        "weekend_and_size": 10.0,
        "restaurant_key": 3.0,
        "courier_id": 3.0,
    },
)


def predict_delivery_times(
    warehouse: Warehouse, deliveries: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on deliveries ordered before ``cutoff`` and predict durations for the rest.

    Publishes the mean absolute error of the model and of a training-median baseline.
    """
    total_quantity = aggregate(
        "items", lit(0.0), lambda acc, item: acc + greatest(item["quantity"], lit(0))
    )
    size_bucket = floor(log2(total_quantity + 1))
    features = materialize(
        deliveries.where(col("delivery_ts") > col("order_ts")).select(
            "delivery_id",
            "restaurant_key",
            "courier_id",
            hour("order_ts").alias("hour"),
            concat_ws("/", weekday("order_ts") >= 5, size_bucket).alias(
                "weekend_and_size"
            ),
            (micros_between("order_ts", "delivery_ts") / MICROS_PER_MINUTE).alias(
                "label"
            ),
            (col("order_ts") < time_literal(cutoff)).alias("is_training"),
        )
    )
    train_df = features.where("is_training")
    DELIVERY_TIME.fit(warehouse, train_df)
    predictions = materialize(
        DELIVERY_TIME.predict(warehouse, features.where("NOT is_training"))
    )

    median = train_df.agg(percentile_approx("label", 0.5)).scalar()
    metrics = predictions.withColumn("median", median).agg(
        avg(F.abs(col("label") - col("prediction"))).alias("model_error"),
        avg(F.abs(col("label") - col("median"))).alias("baseline_error"),
    )
    publish_metrics(warehouse, DELIVERY_TIME.name, metrics)
    return predictions.selectExpr(
        "delivery_id", "label AS actual_minutes", "prediction AS predicted_minutes"
    )


def delivery_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted minutes for deliveries ordered since the default cutoff."""
    deliveries = join_deliveries_with_orders(
        Sources.from_folder(spark, folder), "restaurant_key", "items"
    )
    return predict_delivery_times(Warehouse.scratch(spark), deliveries, DEFAULT_CUTOFF)
