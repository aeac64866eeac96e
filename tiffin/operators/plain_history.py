"""Window-function fast path for histories that need no sequential replay.

A group of steps is *simple* if every change falls within its latest version and either repeats the
previous values or differs from them on a non-null comparison. Each differing change then closes one
version and opens the next. Nearly all keys are simple, including those that never change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from tiffin.operators.replay import CHANGE, STATE_COLUMNS
from tiffin.operators.segments import STEP_ORDER


def flag_simple_groups(
    steps: DataFrame, group_keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Flag the steps of simple groups with ``is_plain``, using one shuffle on the group keys."""
    group_window = Window.partitionBy(*group_keys)
    ordered_window = group_window.orderBy(*STEP_ORDER)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    values = struct(*attributes)
    update_ts = col("update_ts")

    # A seed row (a stored version or a key's first change) defines its own validity interval.
    is_seed = ~col("is_change") | isnull("previous")
    has_changed = expr(
        " OR ".join(f"`{name}` <> previous.`{name}`" for name in attributes)
    )
    start = when(is_seed, col("open_from")).when(has_changed, update_ts)
    end = last(when(is_seed, col("open_to")), ignorenulls=True)
    is_duplicate = values.eqNullSafe(col("previous")) & (update_ts >= col("last_start"))
    opens_version = (
        has_changed & (update_ts > col("last_start")) & (update_ts < col("end"))
    )
    is_simple = bool_and((is_seed | is_duplicate | opens_version).eqNullSafe(True))
    return (
        steps.withColumn("previous", lag(values).over(ordered_window))
        .withColumns(
            {
                "start": start,
                "last_start": F.max(start).over(preceding_window),
                "end": end.over(ordered_window),
            }
        )
        .withColumn("is_plain", is_simple.over(group_window))
    )


def build_simple_states(
    flagged_steps: DataFrame,
    group_keys: Sequence[str],
    attributes: Sequence[str],
    gap: timedelta,
) -> DataFrame:
    """Build the replay output for simple groups: group keys, ``STATE_COLUMNS`` and attributes."""
    ordered_window = Window.partitionBy(*group_keys).orderBy(*STEP_ORDER)
    next_change = lead(when(col("is_change"), struct("start", "load_ts", "row_id")))
    versions = flagged_steps.where("is_plain AND start IS NOT NULL")

    def build_state(end: Column, known_from: Sequence, known_to: Sequence) -> Column:
        fields = [col("id"), col("start"), end, *known_from, *known_to]
        return struct(
            *[field.alias(name) for field, name in zip(fields, STATE_COLUMNS)]
        )

    arrival = col("load_ts"), col("row_id")
    next_arrival = col("next.load_ts"), col("next.row_id")
    open_ended = lit(None).cast("timestamp_ntz"), lit(None).cast("bigint")
    closed_state = build_state(col("next.start") - gap, next_arrival, open_ended)
    split_states = array(build_state(col("end"), arrival, next_arrival), closed_state)
    states = when(isnotnull("next"), split_states).when(
        col("kind") == CHANGE, array(build_state(col("end"), arrival, open_ended))
    )
    return versions.withColumn("next", next_change.over(ordered_window)).select(
        *group_keys, inline(states), *attributes
    )
