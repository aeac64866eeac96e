"""Adjust courier ratings for restaurant effects.

A rating is modelled as the global mean plus a courier effect plus a restaurant effect, fitted by
ridge regression. The restaurant effects are eliminated algebraically, and the remaining system is
solved by preconditioned conjugate gradients. The matrix is stored as a table of (courier,
restaurant) pairs and the vectors as columns of the courier table. Only scalars are collected to
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tiffin.operators.joins import join_dimension
from tiffin.reports.delivery_times import join_deliveries_with_orders
from tiffin.session import materialize_as_table
from tiffin.sources.catalog import Sources

PENALTY = 5.0
TOLERANCE = 1e-6

_MAX_ITERATIONS = 1000


def adjust_ratings(
    deliveries: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each courier's average rating and adjusted rating, solved to within ``tolerance``.

    The system is diagonally dominant by ``penalty``, so the error in each effect is bounded by the
    maximum absolute residual divided by ``penalty``. This bound is the convergence criterion.
    """
    rated = deliveries.where(
        col("rate").between(1, 5) & col("restaurant_key").isNotNull()
    )
    pairs = materialize_as_table(
        rated.groupBy("courier_id", "restaurant_key").agg(
            count("*").alias("deliveries"), F.sum("rate").alias("points")
        )
    )
    global_mean = lit(pairs.agg(F.sum("points") / F.sum("deliveries")).first()[0]).cast(
        "double"
    )
    deviation = col("points") - global_mean * col("deliveries")
    residual, direction, product = map(col, ("residual", "direction", "product"))
    diagonal = col("deliveries") + penalty

    couriers = pairs.groupBy("courier_id").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("points").alias("points")
    )
    contributions = _compute_restaurant_contributions(
        pairs, pairs.withColumn("amount", deviation), penalty
    )
    couriers = materialize_as_table(
        couriers.join(contributions, "courier_id")
        .withColumns({"effect": lit(0.0), "residual": deviation - col("absorbed")})
        .withColumn("direction", residual / diagonal)
        .drop("absorbed")
    )
    for _ in range(_MAX_ITERATIONS):
        amounts = join_dimension(
            pairs, couriers.select("courier_id", direction), ["courier_id"]
        )
        amounts = amounts.withColumn("amount", direction * col("deliveries"))
        couriers = materialize_as_table(
            couriers.join(
                _compute_restaurant_contributions(pairs, amounts, penalty), "courier_id"
            )
            .withColumn("product", diagonal * direction - col("absorbed"))
            .drop("absorbed")
        )
        max_residual, norm_sq, curvature, cross_term, product_norm_sq = couriers.agg(
            F.max(F.abs(residual)),
            F.sum(residual * residual / diagonal),
            F.sum(direction * product),
            F.sum(residual * product / diagonal),
            F.sum(product * product / diagonal),
        ).first()
        if max_residual is None or max_residual <= tolerance * penalty:
            return couriers.select(
                "courier_id",
                "deliveries",
                (col("points") / col("deliveries")).alias("rate_avg"),
                (global_mean + col("effect")).alias("adjusted_rate"),
            )
        step = norm_sq / curvature
        next_norm_sq = norm_sq - 2 * step * cross_term + step * step * product_norm_sq
        couriers = couriers.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * product,
            }
        ).withColumn(
            "direction", residual / diagonal + (next_norm_sq / norm_sq) * direction
        )
    raise RuntimeError(f"the ratings did not converge in {_MAX_ITERATIONS} iterations")


def courier_adjusted_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return courier ratings adjusted for restaurant effects, to check that pay tiers are fair."""
    return adjust_ratings(
        join_deliveries_with_orders(
            Sources.from_folder(spark, folder), "restaurant_key"
        )
    )


def _compute_restaurant_contributions(
    pairs: DataFrame, amounts: DataFrame, penalty: float
) -> DataFrame:
    """Return the part of ``amount`` explained by restaurant effects per courier as ``absorbed``."""
    effect = F.sum("amount") / (F.sum("deliveries") + penalty)
    effects = amounts.groupBy("restaurant_key").agg(effect.alias("effect"))
    explained = F.sum(col("deliveries") * col("effect")).alias("absorbed")
    return (
        join_dimension(pairs, effects, ["restaurant_key"])
        .groupBy("courier_id")
        .agg(explained)
    )
