"""Apply each key's changes in arrival order, the only sequential stage of a versioned dimension.

Spark groups, splits and sorts the changes (see ``history``). This module streams over one sorted
partition and keeps only the current group's versions in memory. Times are in microseconds.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

# Step kinds: a stored version, a change, and a hand-over. A hand-over is a change that only closes
# the version containing it, because another group continues the history from that point.
STORED, CHANGE, HAND_OVER = 0, 1, 2

STEP_COLUMNS = ("kind", "id", "update_ts", "open_from", "open_to", "load_ts", "row_id")
STATE_COLUMNS = (
    "id",
    "active_from",
    "active_to",
    "known_from",
    "known_from_id",
    "known_to",
    "known_to_id",
)

_BATCH_ROWS = 10_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def replay_group(
    steps: Iterable[tuple], gap: int, overwrite_empty: bool
) -> Iterator[tuple]:
    """Apply the steps and yield every superseded or final state as ``STATE_COLUMNS`` + values.

    Each step holds a group key, the ``STEP_COLUMNS`` and a tuple of attribute values. Unmodified
    stored versions are not yielded.
    """
    starts: list[int] = []
    versions: dict[int, tuple] = {}
    modified_starts: set[int] = set()
    for (
        _,
        kind,
        version_id,
        update_ts,
        open_from,
        open_to,
        load_ts,
        row_id,
        values,
    ) in steps:
        if kind == STORED or not starts:
            starts.append(open_from)
            versions[open_from] = (version_id, open_to, (load_ts, row_id), values)
            if kind != STORED:
                modified_starts.add(open_from)
            continue

        insert_index = bisect_right(starts, update_ts)
        if insert_index == 0:
            continue
        start = starts[insert_index - 1]
        version_id, end, known_from, current_values = versions[start]
        if current_values == values or not _values_differ(current_values, values):
            continue
        if update_ts >= end and not (overwrite_empty and update_ts == start):
            continue

        arrival = (load_ts, row_id)
        yield (version_id, start, end, *known_from, *arrival, *current_values)
        modified_starts.add(start)
        if update_ts == start:
            versions[start] = (version_id, end, arrival, values)
            continue
        versions[start] = (version_id, update_ts - gap, arrival, current_values)
        if kind == CHANGE:
            starts.insert(insert_index, update_ts)
            versions[update_ts] = (None, end, arrival, values)
            modified_starts.add(update_ts)

    for start in starts:
        if start in modified_starts:
            version_id, end, known_from, current_values = versions[start]
            yield (version_id, start, end, *known_from, None, None, *current_values)


def replay_partition(
    batches: Iterable[pa.RecordBatch],
    key_count: int,
    output: pa.Schema,
    gap: int,
    overwrite_empty: bool,
) -> Iterator[pa.RecordBatch]:
    """Replay sorted batches of (keys, segment, ``STEP_COLUMNS``, attributes), group by group."""
    states = (
        (*group_key[:key_count], *state)
        for group_key, steps in groupby(_steps(batches, key_count + 1), itemgetter(0))
        for state in replay_group(steps, gap, overwrite_empty)
    )
    while chunk := list(islice(states, _BATCH_ROWS)):
        columns = [
            pa.array(column, field.type) for column, field in zip(zip(*chunk), output)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=output)


def _steps(batches: Iterable[pa.RecordBatch], group_key_count: int) -> Iterator[tuple]:
    values_offset = group_key_count + len(STEP_COLUMNS)
    for batch in batches:
        columns = [_to_python_values(column) for column in batch.columns]
        group_keys = zip(*columns[:group_key_count])
        values = zip(*columns[values_offset:])
        yield from zip(group_keys, *columns[group_key_count:values_offset], values)


def _to_python_values(column: pa.Array) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    return column.to_pandas(integer_object_nulls=True).tolist()


def _values_differ(old_values: tuple, new_values: tuple) -> bool:
    """Return whether any attribute differs under SQL ``<>``, ignoring pairs that contain a null."""
    return any(
        old is not None and new is not None and old != new
        for old, new in zip(old_values, new_values)
    )
