"""Tests for versioned tables: read isolation and the files each load touches."""

import atexit
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.rows import create_df, in_order, collect_tuples
from tiffin.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    create_scratch_folder,
    get_shared_folder,
)
from tiffin.storage import warehouse as storage
from tiffin.storage.table import Table
from tiffin.storage.warehouse import ExpiredVersionError, Warehouse

KEYED_TABLE = Table("test.things", "k string, v int", key=("k",))
CHILD_TABLE = Table("test.things_notes", "note string", owner=KEYED_TABLE)
SURROGATE_KEY_TABLE = Table("test.numbered", "id bigint, k string, v int", key=("k",))
PARTITIONED_TABLE = Table(
    "test.by_parity", "k string, v int", key=("k",), partition=("odd", "v % 2")
)


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, KEYED_TABLE.columns, rows).coalesce(1)


def test_publish_commits_rows_child_tables_and_state_atomically(
    spark, warehouse, things
):
    load = warehouse.begin(KEYED_TABLE)
    load.append(things(("a", 1)))
    load.append(create_df(spark, "note string", [("hello",)]), CHILD_TABLE)
    assert collect_tuples(load.read()) == [("a", 1)]
    assert (
        warehouse.read(KEYED_TABLE).isEmpty() and warehouse.read(CHILD_TABLE).isEmpty()
    )
    assert warehouse.snapshot(KEYED_TABLE).state == {}

    load.publish({"cursor": 7})
    assert collect_tuples(warehouse.read(KEYED_TABLE)) == [("a", 1)]
    assert collect_tuples(warehouse.read(CHILD_TABLE)) == [("hello",)]
    assert warehouse.snapshot(KEYED_TABLE).state == {"cursor": 7}


def test_write_matches_columns_by_name_and_casts_to_schema(spark, warehouse):
    warehouse.overwrite(
        KEYED_TABLE, create_df(spark, "extra int, v bigint, k string", [(0, 1, "a")])
    )
    assert warehouse.read(KEYED_TABLE).dtypes == [("k", "string"), ("v", "int")]
    assert collect_tuples(warehouse.read(KEYED_TABLE)) == [("a", 1)]


def test_filtered_read_returns_only_latest_row_versions(warehouse, things):
    load = warehouse.begin(KEYED_TABLE)
    load.append(
        things(("stays", 1), ("leaves", 1), ("enters", 2), ("goes", 1), (None, 1))
    )
    load.upsert(things(("leaves", 2), ("passes", 1)), delete=things(("goes", 0)))
    load.upsert(things(("enters", 1), ("passes", None)))

    filtered_df = load.read(among=things(("any", 1)).select("v"))
    assert collect_tuples(filtered_df) == in_order(
        [("stays", 1), ("enters", 1), (None, 1)]
    )
    keys_df = things(
        ("passes", 0), ("passes", 0), ("goes", 0), ("unknown", 0), (None, 0)
    ).select("k")
    assert collect_tuples(load.read(among=keys_df)) == in_order(
        [("passes", None), (None, 1)]
    )
    assert load.read(among=keys_df.limit(0)).isEmpty()


def test_upsert_writes_only_changed_rows(spark, tmp_path, things):
    root = tmp_path / "a folder with spaces"
    warehouse = Warehouse(spark, str(root))
    initial_df = spark.range(1600, numPartitions=16).selectExpr(
        "nullif(string(id), '0') AS k", "1 AS v"
    )
    warehouse.overwrite(KEYED_TABLE, initial_df)
    assert len(warehouse.read(KEYED_TABLE).inputFiles()) == 16

    load = warehouse.begin(KEYED_TABLE)
    changed_rows = [(None, 2), *[(str(n), 2) for n in range(50, 1700, 100)]]
    written_df = load.upsert(things(*changed_rows), delete=things(("1", 0), ("50", 0)))
    assert collect_tuples(written_df) == in_order(changed_rows)
    load.publish()

    assert (
        sum(pq.read_metadata(file).num_rows for file in root.rglob("*.parquet"))
        == 1600 + 18 + 2
    )
    stored_df = warehouse.read(KEYED_TABLE)
    assert collect_tuples(stored_df.where("v = 2")) == in_order(changed_rows)
    assert stored_df.count() == 1600 and stored_df.where("k = '1'").isEmpty()


@pytest.mark.parametrize("stored_rows", [1, 20_000], ids=["small_table", "large_table"])
def test_repeated_loads_keep_part_count_bounded_and_rows_correct(
    spark, warehouse, things, monkeypatch, stored_rows
):
    monkeypatch.setattr(storage, "MAX_PARTS", 2)
    rng = random.Random(1)
    expected = {str(n): 0 for n in range(stored_rows)}
    warehouse.overwrite(KEYED_TABLE, things(*expected.items()))
    [first_part] = warehouse.snapshot(KEYED_TABLE).files[KEYED_TABLE.name]
    for value in range(1, 8):
        upserted_key, deleted_key = rng.sample("0123", 2)
        load = warehouse.begin(KEYED_TABLE)
        load.upsert(things((upserted_key, value)), delete=things((deleted_key, 0)))
        load.append(create_df(spark, "note string", [(str(value),)]), CHILD_TABLE)
        load.publish()
        expected[upserted_key] = value
        expected.pop(deleted_key, None)

    assert collect_tuples(warehouse.read(KEYED_TABLE)) == sorted(expected.items())
    assert collect_tuples(warehouse.read(CHILD_TABLE)) == list(zip("1234567"))
    parts = warehouse.snapshot(KEYED_TABLE).files
    assert len(parts[KEYED_TABLE.name]) <= 3 and len(parts[CHILD_TABLE.name]) <= 2
    assert (first_part in parts[KEYED_TABLE.name]) == (stored_rows > 1)


def test_written_since_includes_noop_upserts_and_excludes_untouched_rows(
    warehouse, things
):
    warehouse.overwrite(KEYED_TABLE, things(("stale", 1), ("kept", 1), ("updated", 1)))
    assert collect_tuples(warehouse.written_since(KEYED_TABLE, 0)) == collect_tuples(
        warehouse.read(KEYED_TABLE)
    )
    upserted_rows = [(None, 3), ("kept", 1), ("updated", 2)]
    load = warehouse.begin(KEYED_TABLE)
    load.upsert(things(*upserted_rows))
    load.publish()
    assert collect_tuples(warehouse.written_since(KEYED_TABLE, 1)) == upserted_rows
    warehouse.compact(KEYED_TABLE)
    with pytest.raises(LookupError, match="rewritten"):
        warehouse.written_since(KEYED_TABLE, 1)


def test_changes_are_compacted_only_when_large_relative_to_table(
    spark, warehouse, things, monkeypatch
):
    monkeypatch.setattr(storage, "FEW_CHANGES_BYTES", 0)
    base_df = spark.range(9000, numPartitions=1).selectExpr(
        "md5(string(id)) AS k", "id AS v"
    )
    load = warehouse.begin(KEYED_TABLE)
    load.append(base_df)
    for batch_df, part_count in (
        (things((None, -1)), 2),
        (base_df.where("v < 4000"), 1),
    ):
        load.upsert(
            batch_df.selectExpr("k", "-v AS v"), delete=base_df.where("v = 8999")
        )
        expected = collect_tuples(load.read())
        load.absorb_changes()
        assert len(load.as_snapshot(1).files[KEYED_TABLE.name]) == part_count
        assert collect_tuples(load.read()) == expected


def test_parts_are_compressed_with_zstandard(warehouse, things, tmp_path):
    warehouse.overwrite(KEYED_TABLE, things(("a", 1)))
    [file] = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_deleted_key_can_be_appended_again(warehouse, things):
    load = warehouse.begin(KEYED_TABLE)
    load.append(things(("a", 1)))
    load.upsert(things(), delete=things(("a", 0)))
    load.append(things(("a", 2)))
    assert collect_tuples(load.read()) == [("a", 2)]


def test_expire_retains_latest_versions_and_deletes_only_current_run_parts(
    spark, warehouse, things
):
    previous_run = Warehouse(spark, warehouse.folder.root)
    previous_run.overwrite(KEYED_TABLE, things(("a", 1)))
    [previous_run_part] = warehouse.snapshot(KEYED_TABLE).files[KEYED_TABLE.name]
    warehouse.begin(KEYED_TABLE).append(things(("abandoned", 0)))
    for value in (2, 3, 4):
        warehouse.overwrite(KEYED_TABLE, things(("a", value)))

    for _ in range(2):
        orphan_paths = warehouse.expire(KEYED_TABLE, keep=2)
        assert orphan_paths == [
            warehouse.folder.path(f"{KEYED_TABLE.folder}/{previous_run_part}")
        ]
    assert len(warehouse.folder.children(KEYED_TABLE.folder)) == 3
    for operation in (warehouse.read, warehouse.roll_back):
        with pytest.raises(ExpiredVersionError):
            operation(KEYED_TABLE, 2)
    warehouse.roll_back(KEYED_TABLE, 3)
    assert collect_tuples(warehouse.read(KEYED_TABLE)) == [("a", 3)]


def test_rollback_restores_rows_and_state_and_preserves_history(warehouse, things):
    for value in (1, 2):
        load = warehouse.begin(KEYED_TABLE)
        load.upsert(things(("a", value)))
        load.publish({"cursor": value})
    warehouse.roll_back(KEYED_TABLE, 1)
    assert collect_tuples(warehouse.read(KEYED_TABLE)) == [("a", 1)]
    assert warehouse.snapshot(KEYED_TABLE).state == {"cursor": 1}
    assert collect_tuples(warehouse.read(KEYED_TABLE, version=2)) == [("a", 2)]
    with pytest.raises(ValueError, match="no version 9"):
        warehouse.roll_back(KEYED_TABLE, 9)


def test_surrogate_keys_resume_from_id_floor_after_update_compaction_and_rollback(
    warehouse, things
):
    def upsert_rows(*rows):
        load = warehouse.begin(SURROGATE_KEY_TABLE)
        load.upsert(load.with_keys(load.changed_by(things(*rows))))
        load.publish()
        return warehouse.snapshot(SURROGATE_KEY_TABLE).id_floor, collect_tuples(
            warehouse.read(SURROGATE_KEY_TABLE), "id", "k"
        )

    initial_keys = [(1, "a"), (2, "b")]
    assert upsert_rows(("a", 1), ("b", 1)) == (0, initial_keys)
    assert upsert_rows(("a", 2)) == (2, initial_keys)
    warehouse.compact(SURROGATE_KEY_TABLE)
    assert upsert_rows(("c", 1)) == (2, [*initial_keys, (3, "c")])
    assert upsert_rows(("d", 1)) == (3, [*initial_keys, (3, "c"), (4, "d")])
    warehouse.roll_back(SURROGATE_KEY_TABLE, 2)
    assert upsert_rows(("d", 1)) == (2, [*initial_keys, (3, "d")])


def test_conflicting_concurrent_load_fails_to_publish(warehouse, things):
    stale_load = warehouse.begin(KEYED_TABLE)
    stale_load.append(things(("slow", 1)))
    warehouse.overwrite(KEYED_TABLE, things(("fast", 1)))
    with pytest.raises(FileExistsError):
        stale_load.publish()
    assert collect_tuples(warehouse.read(KEYED_TABLE)) == [("fast", 1)]


def test_replace_partition_with_no_matching_rows_clears_only_that_partition(
    warehouse, things
):
    warehouse.overwrite(PARTITIONED_TABLE, things(("a", 1), ("b", 2), ("c", 4)))
    even_files = [
        file
        for file in warehouse.read(PARTITIONED_TABLE).inputFiles()
        if "/odd=0/" in file
    ]
    load = warehouse.begin(PARTITIONED_TABLE)
    load.replace_partition("1", things(("ignored", 6)))
    load.publish()
    assert collect_tuples(warehouse.read(PARTITIONED_TABLE)) == [("b", 2), ("c", 4)]
    assert warehouse.read(PARTITIONED_TABLE).inputFiles() == even_files


def test_replace_partition_also_replaces_upserted_rows(warehouse, things):
    load = warehouse.begin(PARTITIONED_TABLE)
    load.append(things(("a", 1), ("b", 2), ("c", 4)))
    load.upsert(things(("b", 3)))
    load.replace_partition("1", things(("d", 5)))
    assert collect_tuples(load.read()) == [("c", 4), ("d", 5)]


def test_compaction_preserves_rows_and_state(warehouse, things):
    load = warehouse.begin(KEYED_TABLE)
    for key in "abc":
        load.append(things((key, 1)))
    load.publish({"cursor": 3})
    warehouse.compact(KEYED_TABLE)
    assert len(warehouse.read(KEYED_TABLE).inputFiles()) == 1
    assert collect_tuples(warehouse.read(KEYED_TABLE)) == [("a", 1), ("b", 1), ("c", 1)]
    compacted_snapshot = warehouse.snapshot(KEYED_TABLE)
    assert (compacted_snapshot.version, compacted_snapshot.state) == (1, {"cursor": 3})
    warehouse.compact(KEYED_TABLE)
    assert warehouse.snapshot(KEYED_TABLE) == compacted_snapshot


def test_load_rejects_write_to_unrelated_table(warehouse, things):
    with pytest.raises(ValueError, match="not published with"):
        warehouse.begin(KEYED_TABLE).append(things(("a", 1)), PARTITIONED_TABLE)


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert Path(create_scratch_folder(spark)).parent == Path(get_shared_folder(spark))


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_exit_cleanup_removes_temporary_but_not_configured_shared_folder(
    tmp_path, monkeypatch
):
    exit_handlers = []
    monkeypatch.setattr(atexit, "register", exit_handlers.append)
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda _: None,
    )
    configured_folder, temp_folder = (
        Path(get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf=conf)))
        for conf in ({CHECKPOINT_SETTING: str(tmp_path)}, {})
    )
    assert temp_folder.exists()
    for handler in exit_handlers:
        handler()
    assert configured_folder.exists() and not temp_folder.exists()


def test_failing_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
