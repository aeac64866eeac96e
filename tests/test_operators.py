"""Tests for the generic operators against brute-force results on small datasets with a hot key."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.rows import MILLISECOND, day, feed, create_df, in_order, collect_tuples
from tiffin.operators import constraints, cursors, narrowing
from tiffin.operators.components import find_component_roots
from tiffin.operators.joins import join_null_safe, join_dimension
from tiffin.operators.keys import generate_new_keys, assign_surrogate_keys
from tiffin.operators.merge import label_actions, compute_upserts, is_source_newer
from tiffin.operators.ordered import OrderedGroups, number_rows
from tiffin.operators.point_in_time import join_point_in_time, join_by_interval_buckets
from tiffin.session import estimate_size_bytes


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.mark.parametrize("limit", [0, 100, 1000], ids=["sliced", "mixed", "plain"])
@pytest.mark.parametrize("keys", [["k"], []], ids=["by_key", "as_one_group"])
def test_ordered_groups_compute_windows_across_slices(
    spark, as_on_a_cluster, chance, keys, limit
):
    rows = [
        (
            chance.choice(["hot", "hot", None, f"k{n % 40}"]),
            n,
            chance.choice([None, -3, 1, 8]),
        )
        for n in range(600)
    ]
    windowed_groups = (
        OrderedGroups.of(
            create_df(spark, "k string, n int, v int", rows), keys, ["n"], limit
        )
        .with_earlier(sums={"total": col("v")}, maxima={"peak": col("v")})
        .with_previous("previous", col("v"))
        .with_next("next", col("v"))
    )
    expected = []
    for key, n, value in rows:
        group = [row for row in rows if not keys or row[0] == key]
        preceding = [v for _, m, v in group if m < n]
        following = [v for _, m, v in group if m > n]
        non_null = [v for v in preceding if v is not None]
        running_sum, running_max = (
            (sum(non_null), max(non_null)) if non_null else (None, None)
        )
        expected.append(
            (
                key,
                n,
                value,
                running_sum,
                running_max,
                [None, *preceding][-1],
                [*following, None][0],
            )
        )
    assert collect_tuples(windowed_groups.rows) == in_order(expected)


def test_skewed_group_is_split_into_slices(spark, as_on_a_cluster):
    df = spark.range(30_000).selectExpr("if(id < 10000, -1, id) AS k", "id")
    groups = OrderedGroups.of(df, ["k"], ["id"], limit=1000)
    assert groups.ordinary.count() == 20_000
    assert (
        groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 2_000
    )


def test_consecutive_duplicates_across_slices_count_as_one_change(
    spark, as_on_a_cluster
):
    rows = list(enumerate("a" * 5 + "b" * 300 + "a" * 3 + "c"))
    groups = OrderedGroups.in_slices(
        create_df(spark, "n int, v string", rows), [], ["n"]
    )
    changes = groups.changes_of(col("v"))
    run_starts = [next(run) for _, run in groupby(rows, key=lambda row: row[1])]
    assert collect_tuples(changes.rows) == run_starts
    assert collect_tuples(changes.with_next("until", col("n")).rows, "n", "until") == [
        (0, 5),
        (5, 305),
        (305, 308),
        (308, None),
    ]


def test_rows_are_numbered_consecutively_in_sort_order(spark, as_on_a_cluster, chance):
    values = chance.sample(range(10_000), 500)
    numbered_df = number_rows(
        create_df(spark, "v int", zip(values)), ["v"], "n", after=10
    )
    assert collect_tuples(numbered_df, "n", "v") == list(
        enumerate(sorted(values), start=11)
    )


def test_new_keys_continue_sequence_in_code_point_order(spark):
    existing_df = create_df(spark, "k string, id bigint", [("b", 1), ("z", 2)])
    incoming_df = create_df(spark, "k string", zip(["b", "🍜", "￮", "a", "B", "a"]))
    assert collect_tuples(
        generate_new_keys(existing_df, incoming_df, ["k"]), "id", "k"
    ) == [
        (3, "B"),
        (4, "a"),
        (5, "￮"),
        (6, "🍜"),
    ]


def test_surrogate_keys_are_contiguous_and_deterministic(spark, as_on_a_cluster):
    df = (
        spark.range(200)
        .selectExpr("id AS k", "if(id < 50, id + 1, NULL) AS id")
        .repartition("k")
    )
    first_run, second_run = (
        dict(collect_tuples(assign_surrogate_keys(df, ["k"], after=50)))
        for _ in range(2)
    )
    assert first_run == second_run and sorted(first_run.values()) == list(range(1, 201))
    assert all(
        value == k + 1 if k < 50 else value > 50 for k, value in first_run.items()
    )


def test_null_keys_match_in_null_safe_join_but_not_in_dimension_join(spark):
    left_df = create_df(spark, "k string, a int", [(None, 1), ("x", 2), ("", 3)])
    right_df = create_df(spark, "k string, b int", [(None, 10), ("x", 20), ("y", 30)])
    assert collect_tuples(join_dimension(left_df, right_df, ["k"])) == [
        (None, 1, None),
        ("", 3, None),
        ("x", 2, 20),
    ]
    assert collect_tuples(join_null_safe(left_df, right_df, ["k"], "full")) == [
        (None, 1, 10),
        ("", 3, None),
        ("x", 2, 20),
        ("y", None, 30),
    ]


@pytest.mark.parametrize("bucket_size", [3, 1000], ids=["bucketed", "plain"])
def test_point_in_time_lookup(spark, as_on_a_cluster, chance, bucket_size):
    starts = [
        day(-300),
        *sorted(day(n / 4) for n in chance.sample(range(400), 80)),
        day(9000),
    ]
    versions = [("hot", a, b - MILLISECOND) for a, b in zip(starts, starts[1:])]
    versions += [("cold", day(1), day(50)), ("cold", day(60), day(60))]
    timestamps = [
        start + MILLISECOND * offset for start in starts for offset in (-2, -1, 0)
    ]
    facts = [
        (key, ts)
        for key in ("hot", "cold", "unknown", None)
        for ts in [*timestamps, None]
    ]
    joined_df = join_point_in_time(
        create_df(spark, "k string, at timestamp_ntz", facts),
        create_df(
            spark,
            "k string, active_from timestamp_ntz, active_to timestamp_ntz",
            versions,
        ),
        ["k"],
        "at",
        bucket_size,
    )
    assert collect_tuples(joined_df, "k", "at", "active_from") == in_order(
        (
            key,
            ts,
            next((a for k, a, b in versions if k == key and ts and a <= ts < b), None),
        )
        for key, ts in facts
    )


def test_closely_spaced_versions_are_bucketed_by_count(spark):
    starts = [
        day(-300),
        *(day(1) + MILLISECOND * n for n in range(200)),
        day(9000),
        day(9001),
    ]
    versions_df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", zip(starts, starts[1:])
    )
    fact_df = create_df(
        spark, "k int, at timestamp_ntz", [(1, day(1) + MILLISECOND * 100)]
    )
    candidates_df = join_by_interval_buckets(
        fact_df,
        versions_df.withColumn("k", lit(1)),
        ["k"],
        "at",
        "a",
        "b",
        lit(True),
        bucket_size=8,
    )
    assert candidates_df.count() <= 9


def test_connected_components_of_chain_star_and_random_graphs(spark, chance):
    chain = chance.sample(range(1000, 1200), 200)
    edges = list(zip(chain, chain[1:])) + [(999, n) for n in range(700, 800)] + [(5, 5)]
    edges += [(chance.randrange(300), chance.randrange(300)) for _ in range(170)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    roots_df = find_component_roots(create_df(spark, "a int, b int", edges))
    assert collect_tuples(roots_df) == sorted(expected)
    assert (
        estimate_size_bytes(roots_df) < 1_000_000
    ), "the estimate must not compound from pass to pass"


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_batch_key_filters_match_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", broadcast_bytes)
    table_df = create_df(spark, "k bigint", zip([None, *range(100)]))
    batch_df = create_df(spark, "k bigint", zip([None, *range(90, 500)]))
    assert collect_tuples(
        narrowing.filter_by_batch_keys(table_df, batch_df, ["k"])
    ) == list(zip([None, *range(90, 100)]))
    assert collect_tuples(narrowing.find_new_rows(batch_df, table_df, ["k"])) == list(
        zip([None, *range(100, 500)])
    )
    assert narrowing.filter_by_batch_keys(
        table_df, batch_df.where("k < 0"), ["k"]
    ).isEmpty()


class TestMerge:
    @pytest.fixture
    def target(self, spark):
        rows = [
            (1, "same", None, 1),
            (2, "changed", "x", 1),
            (3, "to_null", "x", 9),
            (4, "left", "x", 1),
        ]
        return create_df(spark, "id int, k string, a string, b int", rows)

    @pytest.fixture
    def source(self, spark):
        rows = [
            ("same", None, 1),
            ("changed", "y", 2),
            ("to_null", None, 9),
            ("new", "z", 3),
        ]
        return create_df(spark, "k string, a string, b int", rows)

    def test_only_new_and_changed_rows_are_written(self, target, source):
        assert collect_tuples(compute_upserts(target, source, ["k"])) == [
            (None, "new", "z", 3),
            (2, "changed", "y", 2),
            (3, "to_null", None, 9),
        ]

    def test_unlisted_columns_keep_their_values(self, target, source):
        assert collect_tuples(compute_upserts(target, source, ["k"], update=["b"])) == [
            (None, "new", "z", 3),
            (2, "changed", "x", 2),
        ]

    def test_condition_applies_to_updates_but_not_inserts(self, target, source):
        upserts_df = compute_upserts(target, source, ["k"], when=is_source_newer("b"))
        assert collect_tuples(upserts_df, "k") == [("changed",), ("new",)]

    def test_labels_merge_actions(self, target, source):
        assert dict(
            collect_tuples(label_actions(target, source, ["k"], ["a"]), "k", "action")
        ) == {
            "same": "kept",
            "changed": "updated",
            "to_null": "updated",
            "new": "inserted",
        }


class TestCursors:
    def test_id_batches_keep_duplicate_ids_together(self, spark):
        df = create_df(spark, "id bigint", zip([-1, 0, 4, 4, 4, 9, 12, 30]))
        state = {}
        batches = []
        while not (
            increment := cursors.read_after_id(df, state, batch_size=2)
        ).is_empty:
            batches.append([row_id for (row_id,) in collect_tuples(increment.rows)])
            state = increment.cursor
        assert batches == [[0, 4, 4, 4], [9, 12], [30]]

    def test_arrival_batches_include_timestamp_ties_and_late_rows(self, spark):
        df = feed(
            spark, [("a", {}, day(3), day(4))] * 3 + [("late", {}, day(1), day(9))] * 2
        )
        state, batches = {}, []
        while not (
            increment := cursors.read_after_arrival(df, state, batch_size=2)
        ).is_empty:
            batches.append(
                [row_id for (row_id,) in collect_tuples(increment.rows, "id")]
            )
            state = increment.cursor
        assert batches == [[1, 2], [3, 4], [5]]
        assert state[cursors.LAST_TIME] == "2023-01-03 00:00:00.000000"

    def test_watermark_preserves_microsecond_precision(self, spark):
        first_ts, second_ts = (day(1) + timedelta(microseconds=n) for n in (1, 2))
        state = cursors.read_after_watermark(
            create_df(spark, "t timestamp_ntz", [(first_ts,)]), "t", {}
        ).cursor
        df = create_df(spark, "t timestamp_ntz", [(first_ts,), (second_ts,)])
        assert collect_tuples(cursors.read_after_watermark(df, "t", state).rows) == [
            (second_ts,)
        ]


class TestConstraints:
    def test_range_check_accepts_bounds_and_nulls(self, spark):
        df = create_df(
            spark, "k int, v double", enumerate([0.0, 5.0, None, -0.01, 5.5])
        )
        violations_df = constraints.find_range_violations(
            df, ["k"], [constraints.Range("v", 0, 5)]
        )
        assert collect_tuples(violations_df) == [(3, "v", -0.01), (4, "v", 5.5)]

    def test_duplicate_null_keys_violate_uniqueness(self, spark):
        with pytest.raises(constraints.ConstraintError):
            constraints.require_unique(
                create_df(spark, "k int", zip([1, None, None])), ["k"]
            )

    def test_orphan_keys_are_counted(self, spark):
        child_df = create_df(spark, "p int", zip([1, 2, 2, None]))
        parent_df = create_df(spark, "id int", [(1,)])
        orphans_df = constraints.find_orphan_keys(child_df, "p", parent_df, "id")
        assert collect_tuples(orphans_df) == [(None, 1), (2, 2)]
