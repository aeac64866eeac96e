"""Test SCD Type 2 dimensions against an in-memory reference that applies changes sequentially."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from tests.rows import MILLISECOND, day, create_df, in_order, collect_tuples
from tiffin.operators import segments
from tiffin.operators.history import (
    HISTORY_END,
    HISTORY_START,
    Scd2Dimension,
    current_states,
    lookup_as_known,
    states_before,
)
from tiffin.operators.ordered import OrderedGroups
from tiffin.operators.plain_history import flag_simple_groups
from tiffin.session import materialize

HISTORY = Scd2Dimension(keys=("k",), attributes=("a", "b"))
VERSION_COLUMNS = ("k", "active_from", "active_to", "a", "b")


@pytest.fixture(autouse=True)
def few_passes(monkeypatch):
    """Cap passes, as segments always exceed the tiny test limits; three cover nested splits."""
    monkeypatch.setattr(segments, "MAX_PASSES", 3)


def make_arrival(row_id: int):
    return day(100 + row_id // 3), row_id


def create_changes_df(spark, changes, first_row_id=0):
    """Build a DataFrame from (key, update time, a, b) rows in arrival order, three per load."""
    return create_df(
        spark,
        "k string, update_ts timestamp_ntz, a string, b int, load_ts timestamp_ntz, row_id bigint, "
        "open_from timestamp_ntz, open_to timestamp_ntz",
        [
            (*change, *make_arrival(row_id), HISTORY_START, HISTORY_END)
            for row_id, change in enumerate(changes, first_row_id)
        ],
    )


def brute_force_versions(changes, overwrite_empty=True):
    versions = []
    for key, update_ts, *new_values in changes:
        if all(version[0] != key for version in versions):
            versions.append((key, HISTORY_START, HISTORY_END, *new_values))
            continue
        updated_versions = []
        for k, start, end, *old_values in versions:
            has_changed = k == key and any(
                None not in pair and pair[0] != pair[1]
                for pair in zip(old_values, new_values)
            )
            if has_changed and start < update_ts < end:
                updated_versions += [
                    (k, start, update_ts - MILLISECOND, *old_values),
                    (k, update_ts, end, *new_values),
                ]
            elif (
                has_changed
                and update_ts == start
                and (overwrite_empty or update_ts < end)
            ):
                updated_versions.append((k, start, end, *new_values))
            else:
                updated_versions.append((k, start, end, *old_values))
        versions = updated_versions
    return in_order(versions)


def generate_random_changes(seed: int, count: int = 700):
    """Generate mostly ordered changes with late, tied, nearly tied and out-of-range timestamps."""
    rng = random.Random(seed)
    current_ts = day(1)
    changes = []
    for _ in range(count):
        current_ts += MILLISECOND * rng.choice([0, 0.5, 1, 1, 2, 5000])
        late_ts = (
            rng.choice(changes)[1] + MILLISECOND * rng.randint(-1, 1)
            if changes
            else current_ts
        )
        update_ts = rng.choices(
            [current_ts, late_ts, day(-900), day(40000)], [70, 26, 2, 2]
        )[0]
        key = rng.choice(["hot", "with_nulls", f"k{rng.randrange(25)}"])
        nulls = [] if key == "hot" else [None]
        changes.append(
            (
                key,
                update_ts,
                rng.choice([*"xxxxxyyz", *nulls]),
                rng.choice([1] * 9 + [2] + nulls),
            )
        )
    return changes


def test_applies_scd2_versioning_rules(spark):
    changes = [
        ("r", day(10), "First", 1),
        ("r", day(20), "First", 1),
        ("r", day(30), "Second", 1),
        ("r", day(30), "Second, corrected", 1),
        ("r", day(15), "Late", 1),
        ("r", day(30) - MILLISECOND, "In the gap", 1),
        ("r", day(40), None, None),
    ]
    assert collect_tuples(
        current_states(HISTORY.apply(create_changes_df(spark, changes))),
        *VERSION_COLUMNS[1:4],
    ) == [
        (HISTORY_START, day(15) - MILLISECOND, "First"),
        (day(15), day(30) - MILLISECOND, "Late"),
        (day(30), HISTORY_END, "Second, corrected"),
    ]


def test_zero_gap_produces_contiguous_versions(spark):
    changes_df = create_changes_df(
        spark, [("r", day(1), "x", 1), ("r", day(2), "y", 1)]
    )
    versions_df = current_states(replace(HISTORY, gap=timedelta(0)).apply(changes_df))
    assert collect_tuples(versions_df, "active_from", "active_to") == [
        (HISTORY_START, day(2)),
        (day(2), HISTORY_END),
    ]


@pytest.mark.parametrize("seed, overwrite_empty", [(1, True), (2, False), (3, True)])
def test_segmented_replay_matches_unsegmented(
    spark, as_on_a_cluster, seed, overwrite_empty
):
    changes = generate_random_changes(seed)
    unsegmented = replace(HISTORY, overwrite_empty=overwrite_empty)
    states_df = materialize(unsegmented.apply(create_changes_df(spark, changes)))
    assert collect_tuples(
        current_states(states_df), *VERSION_COLUMNS
    ) == brute_force_versions(changes, overwrite_empty)
    segmented_df = replace(unsegmented, steps_per_group=5).apply(
        create_changes_df(spark, changes)
    )
    assert collect_tuples(segmented_df) == collect_tuples(states_df)


@pytest.mark.parametrize("steps_per_group", [5, 10_000], ids=["segmented", "whole"])
def test_incremental_load_extends_stored_versions(
    spark, as_on_a_cluster, steps_per_group
):
    changes = generate_random_changes(4)
    dimension = replace(HISTORY, steps_per_group=steps_per_group)
    stored_df = current_states(HISTORY.apply(create_changes_df(spark, changes[:300])))
    stored_df = materialize(stored_df.withColumn("id", monotonically_increasing_id()))
    upserts_df = materialize(
        current_states(
            dimension.apply(create_changes_df(spark, changes[300:], 300), stored_df)
        )
    )

    merged_df = stored_df.join(
        upserts_df, ["k", "active_from"], "left_anti"
    ).unionByName(upserts_df)
    assert collect_tuples(merged_df, *VERSION_COLUMNS) == brute_force_versions(changes)
    key_columns = ("id", "k", "active_from")
    assert collect_tuples(
        merged_df.where("id IS NOT NULL"), *key_columns
    ) == collect_tuples(stored_df, *key_columns)


@pytest.mark.parametrize("overwrite_empty", [True, False])
def test_segmented_replay_handles_many_short_out_of_order_histories(
    spark, as_on_a_cluster, overwrite_empty
):
    rng, changes = random.Random(9), []
    for step in range(24):
        for key in range(2000):
            jittered_ts = day(1) + MILLISECOND * (
                step * (key % 3) + rng.randint(-4, 2)
            ) / (1 + key % 2)
            update_ts = rng.choices(
                [jittered_ts, day(-900), HISTORY_START, HISTORY_END], [60, 1, 1, 1]
            )[0]
            nulls = [None] if key % 5 == 0 else []
            values = rng.choice([*"xxxxy", *nulls]), rng.choice([1] * 8 + [2] + nulls)
            changes.append((f"k{key}", update_ts, *values))

    unsegmented = replace(HISTORY, overwrite_empty=overwrite_empty)
    midpoint = len(changes) // 2
    segmented = replace(unsegmented, steps_per_group=1)
    initial_df = create_changes_df(spark, changes[:midpoint])
    incremental_df = create_changes_df(spark, changes[midpoint:], midpoint)
    states_df = materialize(unsegmented.apply(initial_df))
    assert collect_tuples(segmented.apply(initial_df)) == collect_tuples(states_df)
    stored_df = current_states(states_df)
    assert collect_tuples(segmented.apply(incremental_df, stored_df)) == collect_tuples(
        unsegmented.apply(incremental_df, stored_df)
    )


def generate_resent_states(seed: int, jitter_ms: int):
    """Generate 40 states for one key, each sent 100 times with random timestamps; some are late."""
    rng, changes = random.Random(seed), []
    for n in range(40):
        start = day(1) + MILLISECOND * jitter_ms * (
            n - rng.choice([0, 0, 0, 0, 0.5, 3])
        )
        values = rng.choice("xyz"), rng.choice([1, 1, 2, None])
        timestamps = [
            start + MILLISECOND * rng.randrange(jitter_ms) for _ in range(100)
        ]
        changes += [("hot", update_ts, *values) for update_ts in timestamps]
    return changes


@pytest.mark.parametrize("seed, jitter", [(1, 4), (2, 20), (3, 100_000)])
def test_segmented_replay_handles_resent_states(spark, as_on_a_cluster, seed, jitter):
    changes_df = create_changes_df(spark, generate_resent_states(seed, jitter))
    segmented_df = replace(HISTORY, steps_per_group=100).apply(changes_df)
    assert collect_tuples(segmented_df) == collect_tuples(HISTORY.apply(changes_df))


def generate_renames(*dirty_changes):
    """Generate time-ordered changes for one key, inserting ``dirty_changes`` near the start."""
    changes = [("hot", day(1 + n / 100), f"name {n // 10}", 1) for n in range(4000)]
    return [
        *changes[:15],
        *[("hot", *change) for change in dirty_changes],
        *changes[15:],
    ]


HOT_KEY_CASES = {
    "in_order": generate_renames(),
    "shuffled": generate_resent_states(3, 1000),
    "early_null": generate_renames((day(1.145), None, 1)),
    "early_null_that_takes_effect": generate_renames((day(1.145), None, 2)),
    "dated_ahead": generate_renames((day(900), "ahead", 1)),
    "repeat_dated_ahead": generate_renames((day(900), "name 1", 1)),
}


@pytest.mark.parametrize("changes", HOT_KEY_CASES.values(), ids=HOT_KEY_CASES)
def test_hot_key_replay_is_distributed_across_partitions(
    spark, settings, as_on_a_cluster, changes
):
    settings({"spark.sql.shuffle.partitions": "32"})
    states_df = replace(HISTORY, steps_per_group=100).apply(
        create_changes_df(spark, changes)
    )
    states_df = materialize(states_df)
    partition_sizes = [
        count for _, count in states_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert collect_tuples(states_df) == collect_tuples(
        HISTORY.apply(create_changes_df(spark, changes))
    )


def test_segmented_replay_handles_key_too_large_for_one_window(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(OrderedGroups, "of", OrderedGroups.in_slices)
    changes_df = create_changes_df(spark, HOT_KEY_CASES["dated_ahead"])
    segmented_df = replace(HISTORY, steps_per_group=100).apply(changes_df)
    assert collect_tuples(segmented_df) == collect_tuples(HISTORY.apply(changes_df))


def test_only_keys_with_late_changes_or_nulls_require_replay(spark):
    changes_by_key = {
        "never changes": [(5, "x"), (3, "x"), (4, "x")],
        "in order": [(1, "x"), (2, "y"), (4, "y"), (3, "z")],
        "late": [(1, "x"), (4, "y"), (3, "z")],
        "null": [(1, "x"), (2, None), (3, "x")],
    }
    rows = [
        (key, day(n), value, 1)
        for key, key_changes in changes_by_key.items()
        for n, value in key_changes
    ]
    steps_df = create_changes_df(spark, rows).selectExpr(
        "*", "true AS is_change", "open_from AS stored_from"
    )
    simple_df = flag_simple_groups(steps_df, ["k"], ["a", "b"]).where("is_plain")
    assert set(collect_tuples(simple_df, "k")) == {("never changes",), ("in order",)}


@pytest.mark.parametrize("bucket_size", [4, 10_000], ids=["bucketed", "plain"])
def test_point_in_time_reads_return_versions_known_at_load_time(
    spark, as_on_a_cluster, bucket_size
):
    changes = generate_random_changes(5, count=200)
    states_df = materialize(HISTORY.apply(create_changes_df(spark, changes)))
    assert collect_tuples(
        states_before(states_df, make_arrival(90)[0]), *VERSION_COLUMNS
    ) == brute_force_versions(changes[:90])

    probes_df = create_changes_df(spark, changes).select(
        "k", "update_ts", "load_ts", "row_id"
    )
    result_df = lookup_as_known(
        probes_df, states_df, ["k"], VERSION_COLUMNS[1:], "version", bucket_size
    )
    expected = [
        (
            row_id,
            next(
                (
                    v[1:]
                    for v in brute_force_versions(changes[: row_id + 1])
                    if v[0] == key and v[1] <= update_ts < v[2]
                ),
                None,
            ),
        )
        for row_id, (key, update_ts, *_) in enumerate(changes)
    ]
    assert collect_tuples(result_df, "row_id", "version") == expected
