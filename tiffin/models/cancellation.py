"""Predict order cancellations from features available at order time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    hour,
    isnotnull,
    lit,
    log2,
    try_divide,
    zeroifnull,
)

from tiffin.functions.times import time_literal
from tiffin.models.effects import LOGIT_LINK, EffectsModel
from tiffin.models.quality import publish_metrics
from tiffin.operators.ordered import OrderedGroups
from tiffin.session import materialize
from tiffin.sources.catalog import DEFAULT_CUTOFF, Sources
from tiffin.sources.order_system import CANCELLED, CLOSED, latest_orders
from tiffin.storage.warehouse import Warehouse

CANCELLATION = EffectsModel(
    "order_cancellation",
    LOGIT_LINK,
    priors={"time_of_day": 30.0, "value_class": 50.0, "restaurant_key": 25.0},
    base_prior=1.0,
)


def predict_cancellations(
    warehouse: Warehouse, order_feed: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on closed or cancelled orders placed before ``cutoff`` and score the later ones."""
    orders = latest_orders(
        order_feed, "order_status", "order_ts", "restaurant_key", "items_sum"
    )
    finished = orders.where(
        col("order_status").isin(CLOSED, CANCELLED) & isnotnull("order_ts")
    )
    features = materialize(
        finished.select(
            "order_key",
            "restaurant_key",
            floor(hour("order_ts") / 2).alias("time_of_day"),
            floor(log2(greatest("items_sum", lit(1)))).alias("value_class"),
            (col("order_status") == CANCELLED).cast("int").alias("label"),
            (col("order_ts") < time_literal(cutoff)).alias("is_training"),
        )
    )
    CANCELLATION.fit(warehouse, features.where("is_training"))
    predictions = materialize(
        CANCELLATION.predict(warehouse, features.where("NOT is_training"))
    )
    publish_metrics(warehouse, CANCELLATION.name, compute_auc(predictions))
    return predictions.selectExpr(
        "order_key", "label = 1 AS cancelled", "prediction AS cancel_probability"
    )


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, counting tied positive-negative pairs as half."""
    counts = predictions.groupBy("prediction").agg(
        F.sum("label").cast("double").alias("positives"),
        F.sum(1 - col("label")).cast("double").alias("negatives"),
    )
    ranked = OrderedGroups.of(counts, [], ["prediction"]).with_earlier(
        {"below": col("negatives")}
    )
    concordant_pairs = col("positives") * (zeroifnull("below") + col("negatives") / 2)
    auc = try_divide(F.sum(concordant_pairs), F.sum("positives") * F.sum("negatives"))
    return ranked.rows.agg(auc.alias("area_under_roc"))


def order_cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return outcome and cancellation probability for finished orders since the default cutoff."""
    feed = Sources.from_folder(spark, folder)["ordersystem_orders"]
    return predict_cancellations(Warehouse.scratch(spark), feed, DEFAULT_CUTOFF)
