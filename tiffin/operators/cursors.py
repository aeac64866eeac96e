"""Incremental extraction: read the rows after a stored cursor and compute the next cursor.

The upper bound of an increment is fixed before its rows are read, so rows that reach the source in
the meantime are left for the next run. Both bounds are simple predicates pushed down to the scan.
An increment contains all pending rows, unless ``batch_size`` is set to catch up in bounded batches.

Spark cannot prune Parquet row groups on ``timestamp_ntz`` columns, so finding an increment by time
or arrival scans the whole input. A load that is caught up with its input uses its ``Tail`` instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tiffin.functions.times import format_time, time_literal

LAST_ID = "last_loaded_id"
LAST_TIME = "last_loaded_ts"
LAST_ARRIVAL = "last_arrival"
CURSORS = (LAST_ID, LAST_TIME, LAST_ARRIVAL)

INITIAL_ID_CURSOR = -1

State = Mapping[str, Any]


@dataclass(frozen=True)
class Increment:
    """New rows and the cursor that marks them as loaded (empty if there are no rows)."""

    rows: DataFrame
    cursor: State

    @property
    def is_empty(self) -> bool:
        return not self.cursor


@dataclass(frozen=True)
class Tail:
    """All input rows after the ``start`` cursor, with the ``end`` cursor that they advance to."""

    rows: DataFrame
    start: State
    end: State

    def after(self, state: State) -> Increment | None:
        """Return the increment if ``state`` is at the start or end cursor, otherwise ``None``."""
        cursors = get_cursors(state)
        if cursors == self.end:
            return _empty_increment(self.rows)
        return Increment(self.rows, self.end) if cursors == self.start else None


def get_cursors(state: State) -> State:
    """Return the cursors that are set in a load state."""
    return {name: state[name] for name in CURSORS if state.get(name) is not None}


def read_after_id(
    df: DataFrame, state: State, batch_size: int | None = None
) -> Increment:
    """Read the rows of an append-only table whose ``id`` is greater than the stored cursor."""
    pending = df.where(col("id") > state.get(LAST_ID, INITIAL_ID_CURSOR))
    batch = _next_batch(pending.select("id"), batch_size)
    max_id = batch.agg(F.max("id")).first()[0]
    if max_id is None:
        return _empty_increment(df)
    return Increment(pending.where(col("id") <= max_id), {LAST_ID: max_id})


def read_after_watermark(
    df: DataFrame, column: str, state: State, tail: Tail | None = None
) -> Increment:
    """Read the rows whose ``column`` is later than the stored watermark."""
    if tail and (increment := tail.after(state)):
        return increment
    pending = df
    if state.get(LAST_TIME) is not None:
        pending = df.where(col(column) > time_literal(state[LAST_TIME]))
    next_watermark = pending.agg(F.max(column)).first()[0]
    if next_watermark is None:
        return _empty_increment(df)
    batch = pending.where(col(column) <= time_literal(next_watermark))
    return Increment(batch, {LAST_TIME: format_time(next_watermark)})


def read_after_arrival(
    feed: DataFrame,
    state: State,
    batch_size: int | None = None,
    tail: Tail | None = None,
) -> Increment:
    """Read the change feed rows after the stored arrival cursor (``load_ts``, ``id``).

    Unlike a watermark on ``update_ts``, this also picks up late-arriving rows. That watermark is
    stored alongside the cursor to track table freshness, and never decreases.
    """
    if tail and batch_size is None and (increment := tail.after(state)):
        return increment
    pending = feed.where(~arrived_by(state))
    batch = _next_batch(pending.select("load_ts", "id", "update_ts"), batch_size)
    last_arrival, max_update_ts = batch.agg(
        F.max(struct("load_ts", "id")), F.max("update_ts")
    ).first()
    if last_arrival is None:
        return _empty_increment(feed)
    cursor = {
        LAST_ARRIVAL: [format_time(last_arrival.load_ts), last_arrival.id],
        LAST_TIME: max(format_time(max_update_ts), state.get(LAST_TIME, "")),
    }
    return Increment(pending.where(arrived_by(cursor)), cursor)


def arrived_by(state: State) -> Column:
    """Return a predicate for feed rows at or before the arrival cursor in ``state``."""
    if LAST_ARRIVAL not in state:
        return lit(False)
    load_ts, row_id = state[LAST_ARRIVAL]
    last_load_ts = time_literal(load_ts)
    return (col("load_ts") <= last_load_ts) & (
        (col("load_ts") < last_load_ts) | (col("id") <= row_id)
    )


def _next_batch(cursor_values: DataFrame, batch_size: int | None) -> DataFrame:
    if batch_size is None:
        return cursor_values
    return cursor_values.distinct().orderBy(*cursor_values.columns).limit(batch_size)


def _empty_increment(df: DataFrame) -> Increment:
    return Increment(df.where(lit(False)), {})
