"""Join a batch to a much larger stored table without shuffling the table.

A 15-minute batch may be joined to years of history. One pass over the batch's keys computes their
range, which is pushed down to the table scan, and their size. Small key sets are broadcast; larger
ones fall back to Spark's shuffle join, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from tiffin.operators.joins import join_null_safe
from tiffin.session import is_known_empty, materialize

# Maximum estimated size of a DataFrame to broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_ROW = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    return df.agg(_estimated_bytes()).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. The size check costs an extra scan."""
    return broadcast(df) if fits_broadcast(df) else df


def make_key_filter(
    filter_keys: DataFrame, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the rows matching ``filter_keys`` on all of its columns.

    Matching is null-safe. ``filter_keys`` is scanned here for statistics, and again by the join.
    If ``exact`` is false and the keys are too large to broadcast, rows are only filtered by key
    range, which avoids a shuffle.
    """
    first_key = col(filter_keys.columns[0])
    # Collect the bounds as strings, because Python would read timestamps in the local time zone.
    size_bytes, has_null, *bounds = filter_keys.agg(
        _estimated_bytes(),
        bool_or(first_key.isNull()),
        F.min(first_key).cast("string"),
        F.max(first_key).cast("string"),
    ).first()
    in_range = first_key.between(
        *[lit(bound).cast(filter_keys.schema[0].dataType) for bound in bounds]
    )
    may_match = in_range | first_key.isNull() if has_null else in_range
    if size_bytes > BROADCAST_BYTES and not exact:
        return lambda df: df.where(may_match)
    keys = (
        broadcast(filter_keys)
        if size_bytes <= BROADCAST_BYTES
        else filter_keys.distinct()
    )
    return lambda df: join_null_safe(
        df.where(may_match), keys, filter_keys.columns, "left_semi"
    )


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``batch``, with null-safe matching. Reads ``batch`` twice."""
    return (
        table if is_known_empty(table) else make_key_filter(batch.select(*keys))(table)
    )


def find_new_rows(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose keys are not in ``table``. Computes ``batch`` only once."""
    if is_known_empty(table):
        return batch
    batch = materialize(batch)
    return batch.join(
        filter_by_batch_keys(table.select(*keys), batch, keys), [*keys], "left_anti"
    )


def _estimated_bytes() -> Column:
    return zeroifnull(F.sum(octet_length(struct("*").cast("string")) + _BYTES_PER_ROW))
