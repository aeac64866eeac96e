"""Find the latest increment of an append-only table from its manifests, without a table scan."""

from __future__ import annotations

from pyspark.sql.functions import col

from tiffin.layers.staging import LAST_PAGES
from tiffin.operators.cursors import LAST_TIME, Tail, get_cursors
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


def get_last_append(warehouse: Warehouse, table: Table) -> Tail | None:
    """Return the last part appended to a feed or staged pull table, with its cursor range.

    Returns None if the latest version was not an append, e.g. a compaction or rollback. Do not use
    for tables upserted by key: their cursors can be rewound, so they do not bound the table's rows.
    """
    latest = warehouse.snapshot(table)
    parts = latest.files.get(table.name)
    if not parts or warehouse.is_expired(table, latest.version - 1):
        return None
    previous = warehouse.snapshot(table, latest.version - 1)
    start = get_cursors(previous.state)
    end = get_cursors(latest.state)
    if start == end or parts[:-1] != previous.files.get(table.name, []):
        return None
    # Staging pages does not advance the cursor, so they may be ahead of it.
    if latest.state.get(LAST_PAGES, "") > start.get(LAST_TIME, ""):
        return None
    # This filter lets Spark prune the other parts' files. Reading the part directly would make it
    # look small enough for ``repartition_small_input`` to shuffle every increment's raw documents.
    is_latest_part = col("_metadata.file_path").contains(parts[-1])
    return Tail(warehouse.read_parts(table, parts).where(is_latest_part), start, end)
