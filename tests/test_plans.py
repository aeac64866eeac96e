"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.rows import day, delivery, feed, create_df, pulls, collect_tuples
from tiffin.layers import late_orders, ledger, settlement, tables
from tiffin.layers.facts import load_deliveries, with_bonus_lines
from tiffin.layers.operational import load_order_feed, load_typed, detect_pull_changes
from tiffin.layers.user_history import build_user_versions
from tiffin.operators import narrowing
from tiffin.operators.cursors import LAST_ARRIVAL, read_after_arrival
from tiffin.operators.joins import join_dimension
from tiffin.operators.latest import get_latest_records
from tiffin.operators.narrowing import find_new_rows
from tiffin.operators.ordered import OrderedGroups, repartition_unless_skewed
from tiffin.operators.point_in_time import join_point_in_time
from tiffin.reports.couriers import courier_shifts
from tiffin.session import materialize_as_table, repartition_small_input
from tiffin.sources.catalog import Sources
from tiffin.sources.delivery_system import DELIVERIES
from tiffin.sources.order_system import get_closed_orders, parse_order_states
from tiffin.storage.table import Table

KEYED_TABLE = Table("test.keyed", "id bigint, v bigint", key=("id",))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_json_parses(df) -> int:
    """Count ``from_json`` calls in the optimized plan; the physical plan omits aggregate outputs."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")


@pytest.fixture
def given(spark, sample_folder, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return Sources.from_folder(spark, sample_folder)


def test_filters_on_typed_fields_do_not_reparse_json(given):
    orders_df = get_closed_orders(
        given["ordersystem_orders"], "items_sum", required=("order_ts", "user_key")
    )
    assert count_json_parses(orders_df) == 1


def test_deduplication_applies_partial_window_limit_before_shuffle(given):
    plan = get_executed_plan(get_closed_orders(given["ordersystem_orders"]))
    assert re.search(
        r"Exchange hashpartitioning\(order_key.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_payload_column_is_pruned_when_no_fields_are_requested(given):
    assert "object_value" not in get_executed_plan(
        parse_order_states(given["ordersystem_orders"])
    )


def test_arrival_cursor_filter_is_pushed_down(given):
    increment = read_after_arrival(
        given["ordersystem_orders"], {LAST_ARRIVAL: ["2023-02-01 00:00:00", 1]}
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(load_ts,2023-02-01",
        get_executed_plan(increment.rows),
    )


def test_marts_parse_each_source_once_and_stay_distributed(given, as_on_a_cluster):
    marts = {
        3: ledger.build_ledger(ledger.read_ledger_deliveries_from_sources(given)),
        2: settlement.build_report_from_sources(given),
    }
    for source_count, mart_df in marts.items():
        assert count_json_parses(mart_df) == source_count
        assert not re.search(
            "SinglePartition|Cartesian|NestedLoop|Python|Broadcast",
            get_executed_plan(mart_df),
        )


def test_dimension_join_handles_skew_between_aggregations_on_join_key(
    spark, settings, as_on_a_cluster
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    fact_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    dimension_df = get_latest_records(
        spark.range(90_000).selectExpr("id AS k", "-id AS d"), ["k"], ["d"]
    )
    totals_df = (
        join_dimension(fact_df, dimension_df, ["k"])
        .groupBy("k")
        .agg(F.max("v"), F.max("d"))
    )
    totals_df.collect()
    assert "skew=true" in get_executed_plan(totals_df)


def test_repartitions_small_inputs_but_not_tiny_or_large_ones(spark):
    tiny_df = spark.range(10)
    small_df = spark.range(100_000)
    large_df = spark.range(10**12)
    assert (
        repartition_small_input(tiny_df) is tiny_df
        and repartition_small_input(large_df) is large_df
    )
    assert "RoundRobin" in get_executed_plan(repartition_small_input(small_df))


def test_chained_windows_over_unskewed_keys_share_one_shuffle(
    spark, given, sample_folder, as_on_a_cluster
):
    for df in (
        courier_shifts(spark, sample_folder),
        build_user_versions(given["ordersystem_users"]),
    ):
        assert (
            get_executed_plan(df).count("Exchange")
            == get_executed_plan(df).count("Scan")
            == 1
        )


def test_batch_lookup_pushes_down_id_range_and_avoids_table_shuffle(
    spark, warehouse, given, as_on_a_cluster
):
    warehouse.overwrite(KEYED_TABLE, spark.range(1000).selectExpr("id", "id AS v"))
    plan = get_executed_plan(
        find_new_rows(spark.range(990, 1010), warehouse.read(KEYED_TABLE), ["id"])
    )
    assert "GreaterThanOrEqual(id,990), LessThanOrEqual(id,1009)" in plan
    assert re.search("BroadcastHashJoin .* LeftSemi", plan)


def test_read_after_upsert_avoids_shuffle_and_preserves_pushdown(
    spark, warehouse, given
):
    transaction = warehouse.begin(KEYED_TABLE)
    transaction.append(spark.range(1000).selectExpr("id", "id AS v"))
    transaction.upsert(create_df(spark, KEYED_TABLE.columns, [(1, 2)]))
    plan = get_executed_plan(transaction.read().where("v = 2"))
    assert "Exchange hashpartitioning" not in plan and plan.count("EqualTo(v,2)") == 2


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and count all shuffle records written. Adaptive execution must be disabled."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def test_merge_shuffles_only_matched_rows_regardless_of_prior_upserts(
    spark, warehouse, settings, as_on_a_cluster
):
    settings({"spark.sql.adaptive.enabled": "false"})
    transaction = warehouse.begin(KEYED_TABLE)
    transaction.append(spark.range(9000).selectExpr("id", "0 AS v"))
    for step in (3, 4):
        transaction.upsert(spark.range(0, 9000, step).selectExpr("id", f"{step} AS v"))
    changes_df = transaction.changed_by(
        create_df(spark, KEYED_TABLE.columns, [(0, 4), (3, 4), (8999, 0), (9000, 1)])
    )
    assert 0 < count_shuffled_rows(changes_df) < 30
    assert sorted(changes_df.collect()) == [(3, 4), (9000, 1)]


def test_typed_order_feed_needs_no_json_parsing(warehouse, given):
    load_order_feed(warehouse, given["ordersystem_orders"])
    fields = ("order_status", "order_ts", "user_key", "restaurant_key", "items")
    assert (
        count_json_parses(
            parse_order_states(warehouse.read(tables.TYPED_ORDER_FEED), *fields)
        )
        == 0
    )


def test_load_and_late_order_detection_reuse_typed_pulls_without_reparsing(
    spark, warehouse
):
    rows = [
        (delivery(rate=None), day(5)),
        (delivery(), day(6)),
        (delivery(rate=4), day(7)),
    ]
    typed_df = materialize_as_table(DELIVERIES.typed(pulls(spark, rows)))
    assert load_typed(warehouse, DELIVERIES, typed_df) == 1
    assert collect_tuples(
        warehouse.read(tables.ODS_REJECTS["deliveries"]), "row_id"
    ) == [(1,)]
    load_deliveries(warehouse)
    early_df = late_orders.find_early_arriving_deliveries(
        warehouse, typed_df, feed(spark, [])
    )
    assert count_json_parses(early_df) == 0
    assert collect_tuples(early_df, "delivery_id", "delivery_seen_ts", "state") == [
        ("d1", day(6), "open")
    ]


def test_change_detection_uses_one_shuffle_unless_skewed(spark, as_on_a_cluster):
    rows = [
        (delivery(rate=rate), day(n)) for rate, n in ((1, 6), (2, 6), (2, 7), (3, 8))
    ]
    valid_df = DELIVERIES.valid(pulls(spark, rows))
    changes_df = detect_pull_changes(
        DELIVERIES, repartition_unless_skewed(valid_df, [DELIVERIES.key])
    )
    assert get_executed_plan(changes_df).count("Exchange") == 1
    assert collect_tuples(changes_df, "rate", "load_ts") == [(2, day(6)), (3, day(8))]
    assert repartition_unless_skewed(valid_df, [DELIVERIES.key], limit=3) is valid_df


def test_long_version_history_adds_no_shuffle_for_other_keys(
    spark, settings, as_on_a_cluster
):
    settings({"spark.sql.adaptive.enabled": "false"})
    versions_df = spark.range(40).selectExpr(
        "if(id < 20, 0, id) AS k", "id AS active_from", "id + 1 AS active_to"
    )
    joined_df = join_point_in_time(
        spark.range(5000).selectExpr("id AS k", "id AS at"), versions_df, ["k"], "at", 4
    )
    assert count_shuffled_rows(joined_df) < 5500
    assert collect_tuples(joined_df.dropna(), "k") == [(0,), *zip(range(20, 40))]


def test_skewed_group_adds_no_shuffle_for_other_groups(
    spark, settings, as_on_a_cluster
):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS k", "id")
    groups = OrderedGroups.of(df, ["k"], ["id"], limit=100).with_earlier(
        {"total": col("id")}
    )
    assert count_shuffled_rows(groups.ordinary) == 2000


def test_merge_too_large_to_broadcast_shuffles_each_side_once(
    spark, warehouse, settings, as_on_a_cluster, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", 0)
    transaction = warehouse.begin(KEYED_TABLE)
    transaction.append(spark.range(1000).selectExpr("id", "0 AS v"))
    changes_df = transaction.changed_by(
        spark.range(0, 1001, 2).selectExpr("id", "if(id = 4, 1L, 0L) AS v")
    )
    assert count_shuffled_rows(changes_df) == 1000 + 501
    assert sorted(changes_df.collect()) == [(4, 1), (1000, 0)]


def test_bonus_join_reuses_order_key_partitioning(spark, settings, as_on_a_cluster):
    settings({"spark.sql.adaptive.enabled": "false"})
    key_exprs = "string(id DIV 3) AS order_key", "string(id % 3) AS product_key"
    items_df = spark.range(900).selectExpr("id", *key_exprs).repartition("order_key")
    bonus_df = spark.range(0, 900, 2).selectExpr(
        *key_exprs, "id AS bonus_payment", "0 AS bonus_grant"
    )
    sales_df = with_bonus_lines(items_df, bonus_df)
    assert not re.search(r"hashpartitioning\(.*product", get_executed_plan(sales_df))
    assert count_shuffled_rows(sales_df) == 900 + 450
    assert collect_tuples(sales_df, "id", "bonus_payment") == [
        (n, 0 if n % 2 else n) for n in range(900)
    ]
