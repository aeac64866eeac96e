"""Operational data store (ODS): parse documents once and upsert delivery-system records by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct

from tiffin.functions.json_fields import parse_fields
from tiffin.functions.times import format_time, time_literal
from tiffin.layers import tables
from tiffin.operators.constraints import require_unique
from tiffin.operators.cursors import (
    LAST_TIME,
    Tail,
    read_after_arrival,
    read_after_watermark,
)
from tiffin.operators.latest import get_latest_records
from tiffin.operators.merge import has_changes
from tiffin.operators.ordered import repartition_unless_skewed
from tiffin.session import Workspace, run_concurrently, repartition_small_input
from tiffin.sources.delivery_system import Entity, is_typed, filter_valid
from tiffin.sources.order_system import ORDER_FIELDS
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Load, Warehouse

_VALIDATED_VERSION_KEY = "screened_against_version"


def load_typed(
    warehouse: Warehouse, entity: Entity, pulls: DataFrame, tail: Tail | None = None
) -> int:
    """Merge all pulls after the watermark into the entity's ODS table, as if applied sequentially.

    Writes only new and changed rows and returns their count. ``updated_ts`` is the load time of
    the pull that last changed the row, and its maximum becomes the watermark. If nothing changed,
    the table is not republished. Invalid rows go to a quarantine table with its own cursor.
    """
    load = warehouse.begin(tables.ODS[entity.endpoint])
    quarantine = warehouse.begin(tables.ODS_REJECTS[entity.endpoint])
    merge_cursor, quarantine_cursor = (
        table_load.state.get(LAST_TIME, "") for table_load in (load, quarantine)
    )
    # Skip pulls already validated against this table version, since they cannot change it.
    if quarantine.state.get(_VALIDATED_VERSION_KEY) == load.version:
        merge_cursor = max(merge_cursor, quarantine_cursor)
    increment = read_after_watermark(
        pulls,
        "load_ts",
        {LAST_TIME: min(merge_cursor, quarantine_cursor) or None},
        tail,
    )
    if increment.is_empty:
        load.skip()
        quarantine.skip()
        return 0

    with _materialize_parsed_pulls(entity, increment.rows) as parsed_pulls:
        upserted, _ = run_concurrently(
            warehouse.spark,
            lambda: _merge_pulls(
                load,
                entity,
                filter_valid(_filter_after_cursor(parsed_pulls, merge_cursor)),
            ),
            lambda: quarantine.append(
                entity.rejects(_filter_after_cursor(parsed_pulls, quarantine_cursor))
            ),
        )
    changed_count, watermark = upserted.agg(count("*"), F.max("updated_ts")).first()
    if changed_count:
        load.publish({LAST_TIME: format_time(watermark)})
    else:
        load.skip()
    quarantine.publish(
        {
            LAST_TIME: max(increment.cursor[LAST_TIME], quarantine_cursor),
            _VALIDATED_VERSION_KEY: warehouse.snapshot(load.table).version,
        }
    )
    return changed_count


def load_order_feed(
    warehouse: Warehouse, feed: DataFrame, tail: Tail | None = None
) -> None:
    """Parse and append new order feed rows so downstream jobs and later runs need not reparse them."""
    load = warehouse.begin(tables.TYPED_ORDER_FEED)
    increment = read_after_arrival(feed, load.state, tail=tail)
    if increment.is_empty:
        load.skip()
        return
    fields = {
        name: ORDER_FIELDS[name]
        for name in load.table.schema.names
        if name in ORDER_FIELDS
    }
    load.append(
        parse_fields(repartition_small_input(increment.rows), "object_value", fields)
    )
    load.publish(increment.cursor)


def detect_pull_changes(entity: Entity, valid_rows: DataFrame) -> DataFrame:
    """Return each key's first record and later changes, with the prior values in ``previous``.

    Pulls are deduplicated first, so each window partition has at most one row per pull.
    """
    values = struct(*entity.values)
    previous = lag(values).over(Window.partitionBy(entity.key).orderBy("load_ts"))
    deduplicated = entity.pull_winners(valid_rows).withColumn("previous", previous)
    return deduplicated.where(~values.eqNullSafe(col("previous")))


def merge_columns(
    warehouse: Warehouse, table: Table, source: DataFrame, update_columns: Sequence[str]
) -> None:
    """Upsert ``source``: insert full rows for new keys and set only ``update_columns`` on matches.

    Raises ``ConstraintError`` if the source contains duplicate keys.
    """
    require_unique(source, table.key)
    load = warehouse.begin(table)
    load.upsert(load.changed_by(source, update=update_columns))
    load.publish()


@contextmanager
def _materialize_parsed_pulls(entity: Entity, pulls: DataFrame) -> Iterator[DataFrame]:
    if is_typed(pulls):
        yield pulls
        return
    with Workspace(pulls.sparkSession) as workspace:
        yield workspace.store(entity.typed(pulls))


def _merge_pulls(load: Load, entity: Entity, valid_rows: DataFrame) -> DataFrame:
    changes = detect_pull_changes(
        entity, repartition_unless_skewed(valid_rows, [entity.key])
    )
    latest_changes = get_latest_records(changes, [entity.key], ["load_ts"])
    # A key that changed between these pulls gets a new updated_ts even if the change was reverted.
    should_update = col("previous").isNotNull() | has_changes(*entity.values)
    updates = latest_changes.withColumnRenamed("load_ts", "updated_ts")
    merged = load.changed_by(updates, when=should_update)
    return load.upsert(load.with_keys(merged))


def _filter_after_cursor(pulls: DataFrame, cursor: str) -> DataFrame:
    return pulls.where(col("load_ts") > time_literal(cursor)) if cursor else pulls
