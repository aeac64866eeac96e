"""Tests that models beat their baselines on held-out data, handle edge cases and avoid leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, regexp_replace

from tests.comparison import run_sql
from tests.rows import day, feed, order, collect_tuples
from tiffin.models import (
    cancellation,
    delivery_time,
    demand,
    ratings,
    recommendations,
    segments,
)
from tiffin.models.quality import read_metrics
from tiffin.reports.delivery_times import join_deliveries_with_orders
from tiffin.sources.catalog import DEFAULT_CUTOFF, Sources
from tiffin.specifications import load_specification


def read_order_feed(spark, folder):
    return Sources.from_folder(spark, folder)["ordersystem_orders"]


def test_delivery_time_model_beats_median_without_leakage(
    spark, warehouse, sample_folder
):
    deliveries_df = join_deliveries_with_orders(
        Sources.from_folder(spark, sample_folder), "restaurant_key", "items"
    )
    scored_pdf = delivery_time.predict_delivery_times(
        warehouse, deliveries_df, DEFAULT_CUTOFF
    ).toPandas()
    metrics = read_metrics(warehouse, delivery_time.DELIVERY_TIME.name)
    mae = (scored_pdf.actual_minutes - scored_pdf.predicted_minutes).abs().mean()
    assert (
        mae == pytest.approx(metrics["model_error"])
        and mae < 0.7 * metrics["baseline_error"]
    )

    delayed_ts = expr(
        "if(order_ts >= '2023-02-01', delivery_ts + (delivery_ts - order_ts), delivery_ts)"
    )
    rescored_df = delivery_time.predict_delivery_times(
        warehouse, deliveries_df.withColumn("delivery_ts", delayed_ts), DEFAULT_CUTOFF
    )
    predictions = dict(zip(scored_pdf.delivery_id, scored_pdf.predicted_minutes))
    assert dict(
        collect_tuples(rescored_df, "delivery_id", "predicted_minutes")
    ) == pytest.approx(predictions)


def test_cancellations_rank_above_closed_orders(spark, warehouse, large_folder):
    scored_df = cancellation.predict_cancellations(
        warehouse, read_order_feed(spark, large_folder), DEFAULT_CUTOFF
    )
    scored_pdf = scored_df.toPandas()
    ranks = scored_pdf.cancel_probability.rank()
    num_cancelled = scored_pdf.cancelled.sum()
    auc = (ranks[scored_pdf.cancelled].mean() - (num_cancelled + 1) / 2) / (
        len(scored_pdf) - num_cancelled
    )
    assert auc > 0.68
    assert read_metrics(warehouse, cancellation.CANCELLATION.name) == pytest.approx(
        {"area_under_roc": auc}
    )
    assert scored_pdf.cancel_probability.mean() == pytest.approx(
        scored_pdf.cancelled.mean(), abs=0.02
    )


def test_scores_are_null_only_without_training_rows(spark, warehouse):
    test_row = (
        "later",
        order(restaurant=None, items=[], placed=day(40)),
        day(40),
        day(40),
    )
    train_row = ("earlier", order(), day(5), day(5))

    def score(*rows):
        scored_df = cancellation.predict_cancellations(
            warehouse, feed(spark, rows), DEFAULT_CUTOFF
        )
        return scored_df.first().cancel_probability

    assert score(test_row) is None
    assert 0 < score(test_row, train_row) < 0.5


def test_demand_forecast_beats_daily_mean_without_leakage(
    spark, warehouse, large_folder
):
    orders_df = read_order_feed(spark, large_folder)
    start_date = DEFAULT_CUTOFF.date()
    forecast_pdf = demand.forecast_demand(warehouse, orders_df, start_date).toPandas()
    metrics = read_metrics(warehouse, demand.MODEL_NAME)
    sse = ((forecast_pdf.actual_orders - forecast_pdf.forecast_orders) ** 2).sum()
    assert (
        sse == pytest.approx(metrics["model_error"])
        and sse < 0.9 * metrics["baseline_error"]
    )
    assert set(forecast_pdf.groupby("restaurant_key").forecast_date.nunique()) == {28}

    order_counts = Counter(
        (row["restaurant_key"], row["order_ts"].date())
        for row in run_sql(load_specification("latest_orders"), large_folder)
        if row["order_status"] == "CLOSED" and row["order_ts"]
    )
    assert list(forecast_pdf.actual_orders) == [
        order_counts[key]
        for key in zip(forecast_pdf.restaurant_key, forecast_pdf.forecast_date)
    ]

    shifted_payload = regexp_replace("object_value", '("date": ?")2023-02', "$12024-02")
    shifted_pdf = demand.forecast_demand(
        warehouse, orders_df.withColumn("object_value", shifted_payload), start_date
    ).toPandas()
    assert shifted_pdf.actual_orders.sum() == 0
    assert sorted(shifted_pdf.forecast_orders) == pytest.approx(
        sorted(forecast_pdf.forecast_orders)
    )


def test_daily_factors_extrapolate_seasonality_and_trend():
    days = np.arange(-91, 14)
    actuals = (20_000 + 50 * days) * np.where(days % 7 >= 5, 2.0, 1.0)
    history = actuals[:91]
    assert demand.daily_factors(history, 14) * history.mean() == pytest.approx(
        actuals[91:], rel=0.02
    )


@pytest.mark.parametrize("tables", ["sample_folder", "large_folder"])
def test_segments_are_compact_and_centroids_are_stored(
    spark, warehouse, request, tables
):
    rfm_df = segments.compute_rfm_features(
        read_order_feed(spark, request.getfixturevalue(tables))
    )
    segments_pdf = segments.segment_customers(warehouse, rfm_df).toPandas()
    log_features = np.log1p(
        segments_pdf[list(segments.RFM_COLUMNS)].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segments_pdf.segment).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() > 0.95
    assert (
        distances[range(len(segments_pdf)), segments_pdf.segment - 1].sum()
        < 0.3 * (points.values**2).sum()
    )

    for segment, size, centroid in warehouse.read(segments.SEGMENTS).collect():
        assert size == (segments_pdf.segment == segment).sum()
        assert centroid == pytest.approx(list(centroids.loc[segment]))


def test_identical_customers_share_one_segment(spark, warehouse):
    orders_df = feed(
        spark, [(f"o{n}", order(user=f"u{n}"), day(5), day(5)) for n in range(3)]
    )
    segments_df = segments.segment_customers(
        warehouse, segments.compute_rfm_features(orders_df)
    )
    assert collect_tuples(segments_df.drop("user_key").distinct()) == [(0, 1, 100, 1)]


@pytest.mark.parametrize(
    "tables, gain",
    [("large_folder", 1.8), ("sample_folder", 1.0), ("hostile_folder", 0)],
)
def test_recommendations_are_unseen_and_beat_popularity(
    spark, warehouse, request, tables, gain
):
    folder = request.getfixturevalue(tables)
    train_interactions = defaultdict(set)
    test_interactions = defaultdict(set)
    for row in run_sql(load_specification("latest_orders"), folder):
        order_ts = row["order_ts"]
        user = row["user_key"]
        restaurant = row["restaurant_key"]
        if row["order_status"] == "CLOSED" and None not in (order_ts, user, restaurant):
            interactions = (
                train_interactions if order_ts < DEFAULT_CUTOFF else test_interactions
            )
            interactions[user].add(restaurant)
    user_counts = Counter(key for keys in train_interactions.values() for key in keys)
    popularity_ranking = sorted(user_counts, key=lambda key: (-user_counts[key], key))

    recs_by_user = defaultdict(dict)
    recs_df = recommendations.recommend(
        warehouse, read_order_feed(spark, folder), DEFAULT_CUTOFF
    )
    for user, rank, key in recs_df.collect():
        recs_by_user[user][rank] = key
    assert set(recs_by_user) <= set(train_interactions)

    expected = Counter(testable_users=0, model_hits=0, baseline_hits=0)
    for user, seen in train_interactions.items():
        unseen = [key for key in popularity_ranking if key not in seen]
        recommended = set(recs_by_user[user].values())
        assert sorted(recs_by_user[user]) == list(range(1, len(recommended) + 1))
        assert recommended <= set(unseen) and len(recommended) == len(unseen[:5])
        for metric, keys in zip(expected, (unseen, recommended, unseen[:5])):
            expected[metric] += not test_interactions[user].isdisjoint(keys)
    assert read_metrics(warehouse, recommendations.MODEL_NAME) == dict(expected)
    assert expected["model_hits"] >= gain * expected["baseline_hits"]


@pytest.mark.parametrize("tables", ["sample_folder", "hostile_folder"])
def test_adjusted_ratings_match_closed_form_ridge_solution(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ratings_pdf = pd.DataFrame(
        run_sql(
            f"""SELECT courier_id, restaurant_key, rate
                FROM ({load_specification("ods_deliveries_load")})
                JOIN ({load_specification("latest_orders")}) ON order_key = order_id
                WHERE rate BETWEEN 1 AND 5 AND restaurant_key IS NOT NULL""",
            folder,
        )
    )
    design = pd.get_dummies(ratings_pdf[["courier_id", "restaurant_key"]], dtype=float)
    normal_matrix = design.T.values @ design.values + ratings.PENALTY * np.eye(
        design.shape[1]
    )
    effects = dict(
        zip(
            design,
            np.linalg.solve(
                normal_matrix,
                design.T.values @ (ratings_pdf.rate - ratings_pdf.rate.mean()),
            ),
        )
    )

    result_rows = ratings.courier_adjusted_rating(spark, folder).collect()
    assert len(result_rows) == ratings_pdf.courier_id.nunique()
    for courier, count, mean_rating, adjusted_rating in result_rows:
        courier_ratings = ratings_pdf.rate[ratings_pdf.courier_id == courier]
        assert (count, mean_rating) == (
            len(courier_ratings),
            pytest.approx(courier_ratings.mean()),
        )
        expected_rating = ratings_pdf.rate.mean() + effects[f"courier_id_{courier}"]
        assert abs(adjusted_rating - expected_rating) <= ratings.TOLERANCE


@pytest.mark.parametrize(
    "model",
    [
        delivery_time.delivery_time_model,
        cancellation.order_cancellation_model,
        demand.restaurant_demand_forecast,
    ],
    ids=lambda model: model.__name__,
)
def test_edge_case_rows_get_finite_predictions(spark, hostile_folder, model):
    predictions = np.array(
        [row[-1] for row in model(spark, hostile_folder).collect()], float
    )
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions > 0).all()
    )


@pytest.mark.parametrize(
    "model",
    [
        delivery_time.delivery_time_model,
        cancellation.order_cancellation_model,
        demand.restaurant_demand_forecast,
        segments.user_segments,
        recommendations.restaurant_recommendations,
        ratings.courier_adjusted_rating,
    ],
    ids=lambda model: model.__name__,
)
def test_empty_sources_produce_no_rows(spark, empty_folder, model):
    assert model(spark, empty_folder).isEmpty()
