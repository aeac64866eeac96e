"""Recommend restaurants that a customer is likely to try next.

Each customer has a *favourite*: the restaurant they order from most, discounted by its popularity.
Two restaurants are scored by co-occurrence: the number of customers who have one as their favourite
and also ordered from the other. That needs one pair per customer and restaurant, whereas full
co-visit counts would need all pairs. Unvisited restaurants related to the customer's favourite are
recommended first, with the most popular restaurants as a fallback.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    zeroifnull,
)

from tiffin.functions.times import time_literal
from tiffin.models.quality import publish_metrics
from tiffin.operators.joins import join_dimension
from tiffin.operators.latest import get_top_n_per_key
from tiffin.operators.ordered import OrderedGroups, number_rows
from tiffin.session import materialize, run_concurrently
from tiffin.sources.catalog import DEFAULT_CUTOFF, Sources
from tiffin.sources.order_system import get_closed_orders
from tiffin.storage.warehouse import Warehouse

MODEL_NAME = "restaurant_recommendations"

TOP_K = 5

_VISIT_KEYS = ["user_key", "restaurant_key"]


def recommend(
    warehouse: Warehouse, order_feed: DataFrame, cutoff: datetime, top_k: int = TOP_K
) -> DataFrame:
    """Recommend ``top_k`` unvisited restaurants per customer with a closed order before ``cutoff``.

    Also publishes hit counts on the later orders, for the model and for a popularity baseline.
    """
    orders = get_closed_orders(order_feed, required=("order_ts", *_VISIT_KEYS))
    is_training = col("order_ts") < time_literal(cutoff)
    all_visits = materialize(
        orders.groupBy(*_VISIT_KEYS).agg(count_if(is_training).alias("orders"))
    )
    train_visits = all_visits.where("orders > 0")

    user_counts = train_visits.groupBy("restaurant_key").agg(
        (-count("*")).alias("minus_users")
    )
    popularity = number_rows(user_counts, ["minus_users", "restaurant_key"], "position")
    users = materialize(_find_favourites(train_visits, popularity))

    # Of the first ``tried + top_k`` entries of a ranking, at least ``top_k`` are unvisited.
    user_positions = users.withColumn(
        "position", explode(sequence(lit(1), col("tried") + top_k))
    )

    def get_top_unvisited(ranking: DataFrame, keys: list[str]) -> DataFrame:
        ranked = join_dimension(user_positions, ranking, keys, "inner").select(
            *_VISIT_KEYS, "position"
        )
        unvisited = ranked.join(train_visits, _VISIT_KEYS, "left_anti")
        return materialize(
            get_top_n_per_key(unvisited, ["user_key"], [col("position")], top_k).drop(
                "position"
            )
        )

    related, baseline = run_concurrently(
        warehouse.spark,
        lambda: get_top_unvisited(
            _rank_related_restaurants(train_visits, users), ["favourite", "position"]
        ),
        partial(get_top_unvisited, popularity, ["position"]),
    )
    candidates = related.unionByName(baseline.withColumn("place", col("place") + top_k))
    candidates = candidates.groupBy(*_VISIT_KEYS).agg(F.min("place").alias("order"))
    recommendations = get_top_n_per_key(candidates, ["user_key"], [col("order")], top_k)
    recommendations = materialize(
        recommendations.select("user_key", "place", "restaurant_key")
    )

    test_visits = join_dimension(
        all_visits.where("orders = 0"), popularity, ["restaurant_key"], "left_semi"
    )
    test_visits = join_dimension(test_visits, users, ["user_key"], "left_semi")
    publish_metrics(
        warehouse, MODEL_NAME, _count_hits(test_visits, recommendations, baseline)
    )
    return recommendations


def restaurant_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five restaurants per customer, trained on orders before the default cutoff."""
    feed = Sources.from_folder(spark, folder)["ordersystem_orders"]
    return recommend(Warehouse.scratch(spark), feed, DEFAULT_CUTOFF)


def _find_favourites(visits: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each customer's ``favourite`` and the number of restaurants they have ``tried``."""
    affinity = col("orders") / sqrt(-col("minus_users"))
    return (
        join_dimension(visits, popularity, ["restaurant_key"])
        .groupBy("user_key")
        .agg(
            max_by("restaurant_key", struct(affinity, "restaurant_key")).alias(
                "favourite"
            ),
            count("*").alias("tried"),
        )
    )


def _rank_related_restaurants(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Rank restaurants per ``favourite`` by descending co-occurrence count, in ``position``."""
    cooccurrences = (
        join_dimension(visits, users, ["user_key"])
        .where("favourite <> restaurant_key")
        .selectExpr(
            "stack(2, favourite, restaurant_key, restaurant_key, favourite)"
            " AS (favourite, restaurant_key)"
        )
        .groupBy("favourite", "restaurant_key")
        .agg((-count("*")).alias("minus_links"))
    )
    ranked = OrderedGroups.of(
        cooccurrences, ["favourite"], ["minus_links", "restaurant_key"]
    )
    return ranked.with_earlier({"ahead": lit(1)}).rows.select(
        "favourite", "restaurant_key", (zeroifnull("ahead") + 1).alias("position")
    )


def _count_hits(
    test_visits: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> DataFrame:
    for name, predictions in (("model", recommendations), ("baseline", baseline)):
        test_visits = test_visits.join(
            predictions.selectExpr(*_VISIT_KEYS, f"true AS {name}"), _VISIT_KEYS, "left"
        )
    user_hits = test_visits.groupBy("user_key").agg(
        bool_or("model").alias("model"), bool_or("baseline").alias("baseline")
    )
    return user_hits.agg(
        count("*").alias("testable_users"),
        count_if("model").alias("model_hits"),
        count_if("baseline").alias("baseline_hits"),
    )
