"""Test that approximate reports match exact results within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from tests.comparison import run_sql
from tiffin.reports.customers import approx_active_users
from tiffin.reports.delivery_times import approx_delivery_quantiles
from tiffin.reports.products import approx_frequent_products, find_heavy_hitters
from tiffin.specifications import load_specification


@pytest.fixture(params=["large_folder", "hostile_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, folder):
    exact_rows = run_sql(
        f"""SELECT date_trunc('month', order_ts)::DATE AS month_start, restaurant_key,
                   count(*) AS orders, count(DISTINCT user_key) AS users
            FROM ({load_specification("latest_orders")})
            WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL
              AND restaurant_key IS NOT NULL AND user_key IS NOT NULL
            GROUP BY month_start, ROLLUP (restaurant_key)""",
        folder,
    )
    estimates = {row[:2]: row for row in approx_active_users(spark, folder).collect()}
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        row = estimates[expected["month_start"], expected["restaurant_key"]]
        assert row.orders_count == expected["orders"]
        assert row.users_estimate == pytest.approx(expected["users"], rel=0.05)


def test_delivery_quantiles(spark, folder):
    values = defaultdict(list)
    for row in run_sql(load_specification("ods_deliveries_load"), folder):
        row["seconds"] = math.floor(
            (row["delivery_ts"] - row["order_ts"]).total_seconds()
        )
        for measure in ("seconds", "order_sum", "tip_sum"):
            values[row["order_ts"].date().replace(day=1), measure].append(
                float(row[measure])
            )

    estimates = approx_delivery_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, p) for k in values for p in (50, 90, 99)
    )
    for month, measure, percentile, count, estimate in estimates:
        sorted_values = sorted(values[month, measure])
        min_rank = max(1, math.floor((percentile / 100 - 0.005) * count))
        max_rank = min(count, math.ceil((percentile / 100 + 0.005) * count))
        assert (
            count == len(sorted_values)
            and sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
        )


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    frequent_keys = {
        key for key, count in exact_counts.items() if count >= 0.001 * total
    }
    assert frequent_keys <= {row.product_key for row in estimates}
    for key, estimate, total_lines in estimates:
        assert total_lines == total and exact_counts[key] >= 0.0005 * total
        assert abs(estimate - exact_counts[key]) <= 0.0005 * total


def test_frequent_products(spark, folder):
    exact_rows = run_sql(
        f"""SELECT product_key, count(*) AS lines FROM ({load_specification("latest_order_items")})
            WHERE order_status = 'CLOSED' AND product_key IS NOT NULL GROUP BY ALL""",
        folder,
    )
    exact_counts = {row["product_key"]: row["lines"] for row in exact_rows}
    assert_heavy_hitters(
        approx_frequent_products(spark, folder).collect(), exact_counts
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, as_on_a_cluster
):
    product_expr = "CASE WHEN id < 100000 THEN -1 WHEN id < 140000 THEN sqrt(id - 100000) ELSE id END"
    document_expr = (
        "named_struct('final_status', 'CLOSED', 'order_items', array(struct(p AS id)))"
    )
    items_df = spark.range(300_000).selectExpr(
        "id", f"string(int({product_expr})) AS p"
    )
    feed_df = items_df.selectExpr(
        "id",
        "string(id) AS object_id",
        f"to_json({document_expr}) AS object_value",
        "TIMESTAMP_NTZ '2023-01-01' AS update_ts",
    )
    assert_heavy_hitters(
        find_heavy_hitters(feed_df).collect(),
        dict(items_df.groupBy("p").count().collect()),
    )
