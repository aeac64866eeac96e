"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from tiffin.functions.times import truncate_to_day
from tiffin.session import materialize
from tiffin.sources.catalog import Sources
from tiffin.sources.order_system import TOTAL_TYPE, get_closed_orders
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

SEGMENT_COUNT = 5

RFM_COLUMNS = ("recency_days", "orders_count", "spent_sum")

# ``mean_point`` is the centroid: one log-transformed, standardised value per RFM feature.
SEGMENTS = Table(
    "models.user_segments",
    "segment int, users bigint, mean_point array<double>",
    key=("segment",),
)


def compute_rfm_features(order_feed: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and total spend from closed orders.

    Recency is the number of days from the customer's last order to the latest order overall.
    """
    orders = get_closed_orders(
        order_feed, "items_sum", required=("order_ts", "user_key")
    )
    users = materialize(
        orders.groupBy("user_key").agg(
            truncate_to_day(F.max("order_ts")).alias("last_day"),
            count("*").alias("orders_count"),
            zeroifnull(F.sum("items_sum")).cast(TOTAL_TYPE).alias("spent_sum"),
        )
    )
    reference_date = lit(users.agg(F.max("last_day")).first()[0])
    return users.withColumn(
        "recency_days", datediff(reference_date, "last_day")
    ).select("user_key", *RFM_COLUMNS)


def segment_customers(
    warehouse: Warehouse,
    users: DataFrame,
    num_segments: int = SEGMENT_COUNT,
    seed: int = 1,
) -> DataFrame:
    """Add each customer's 1-based k-means ``segment``, and publish segment sizes and centroids."""
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    stats = users.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    points = users.withColumn("point", array(*scaled_features))

    if users.isEmpty():
        clustered = points.withColumn("prediction", lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector(col("point")))
        clustered = (
            KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01)
            .fit(vectors)
            .transform(vectors)
        )
    segmented = clustered.withColumn("segment", col("prediction") + 1)

    centroid = array(*[avg(col("point")[index]) for index in range(len(RFM_COLUMNS))])
    profiles = segmented.groupBy("segment").agg(
        count("*").alias("users"), centroid.alias("mean_point")
    )
    warehouse.overwrite(SEGMENTS, profiles)
    return segmented.select(*users.columns, "segment")


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's RFM features and segment."""
    feed = Sources.from_folder(spark, folder)["ordersystem_orders"]
    return segment_customers(Warehouse.scratch(spark), compute_rfm_features(feed))
