"""Split the changes of a skewed key into segments that can be replayed independently.

The effect of a change depends on earlier arrivals, so each key is replayed sequentially. However,
running maxima over sliced groups can determine two outcomes without a replay:

* a change is a no-op if the version containing it is known to have matching values;
* a change opens a version if it is the latest so far and the last version is known to differ.

No change has an effect across a version start, so each guaranteed start is a segment boundary.
A segment that is still skewed is treated as a separate history and split again. A far-future row
is therefore the latest only in the first pass, and a null causes uncertainty only in its segment.
Steps are the rows that ``history`` prepares for the replay.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tiffin.functions.times import epoch_micros
from tiffin.operators.joins import find_skewed_keys, join_null_safe, union_all
from tiffin.operators.ordered import OrderedGroups
from tiffin.operators.replay import HAND_OVER
from tiffin.session import materialize, materialize_as_table

# Stored versions sort first, by start time, followed by changes in arrival order.
STEP_ORDER = ("is_change", "stored_from", "load_ts", "row_id")

# Segments that are still skewed after this many passes are replayed without further splitting.
MAX_PASSES = 6


def split_into_segments(
    steps: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    gap: timedelta,
    limit: int,
) -> DataFrame:
    """Return an equivalent set of steps, each assigned to a replay ``segment``.

    Splitting stops when no segment exceeds ``limit`` steps, or no boundaries or no-ops are found.
    """
    group_keys, finished = [*keys, "segment"], []
    null_ts = lit(None).cast("timestamp_ntz")
    pending = steps.withColumns({"segment": null_ts, "segment_end": null_ts})
    for _ in range(MAX_PASSES):
        flagged_steps = materialize(
            _mark_noops_and_boundaries(pending, group_keys, attributes, gap)
        )
        if flagged_steps.where("is_cut OR is_idle").isEmpty():
            break
        segmented = _assign_segments(flagged_steps.where("NOT is_idle"), group_keys)
        pending = materialize_as_table(segmented.select(*pending.columns))
        skewed_keys = find_skewed_keys(pending, group_keys, limit).select(*group_keys)
        if skewed_keys.isEmpty():
            break
        finished.append(join_null_safe(pending, skewed_keys, group_keys, "left_anti"))
        pending = join_null_safe(pending, skewed_keys, group_keys, "left_semi")
    return union_all([*finished, pending]).drop("segment_end")


def _mark_noops_and_boundaries(
    steps: DataFrame,
    group_keys: Sequence[str],
    attributes: Sequence[str],
    gap: timedelta,
) -> DataFrame:
    """Flag no-ops (``is_idle``) and segment boundaries (``is_cut``).

    Also add the last version's ``end`` and the timestamp used to assign a segment (``moment``).

    A *run* is a series of consecutive arrivals with the same values. Once one of them is dated at
    or after every step preceding the run, all versions from its timestamp onward match the run.
    """
    position = struct(*STEP_ORDER)
    values = struct(*attributes)
    update_ts = col("update_ts")
    end = col("end")
    is_applicable = col("acts")
    previous, latest, run, covered = map(col, ("previous", "latest", "run", "covered"))
    is_applicable_change = col("is_change") & is_applicable
    is_hand_over = col("kind") == HAND_OVER

    running_maxima = {
        "previous": _struct_when(
            is_applicable, place=position, values=values, moment=update_ts
        ),
        "latest": _struct_when(is_applicable, moment=update_ts, place=position),
        "had_blank": is_applicable & _all(isnull(name) for name in attributes),
        **{
            f"null_{name}": when(is_applicable & isnull(name), position)
            for name in attributes
        },
    }
    starts_run = is_applicable & ~values.eqNullSafe(previous["values"])
    new_run = _struct_when(starts_run, start=position, floor=latest["moment"])
    current_run = coalesce(new_run, run)
    reaches_run_floor = is_applicable & (
        current_run["floor"].isNull() | (update_ts >= current_run["floor"])
    )
    coverage = _struct_when(
        reaches_run_floor, run=current_run["start"], reach=-epoch_micros(update_ts)
    )

    # The change falls within the last version, which is known to match the previous arrival.
    in_known_version = (
        is_applicable_change
        & (latest["place"] >= run["start"])
        & (update_ts > latest["moment"])
    )
    changed = {
        name: in_known_version & (col(name) != previous["values"][name])
        for name in attributes
    }
    last_changes = {
        f"changed_{name}": when(changed[name], position) for name in attributes
    }
    df = (
        _with_version_ends(steps, group_keys, gap)
        .with_earlier(maxima=running_maxima)
        .with_earlier(maxima={"run": new_run})
        .with_earlier(maxima={"covered": coverage, **last_changes})
        .rows
    )

    is_boundary = _any(
        changed[name] & _is_known_non_null(name, attributes) for name in attributes
    )
    is_duplicate = (
        is_applicable_change
        & ~starts_run
        & ((covered >= coverage) | (update_ts == previous["moment"]))
    )
    is_null_or_unchanged = in_known_version & _all(
        isnull(name) | (col(name) == previous["values"][name]) for name in attributes
    )
    is_past_end = (
        _in_span() & ~is_applicable & ~is_hand_over & (update_ts > latest["moment"])
    )
    # Assign a hand-over to the segment of the version that was last when it arrived.
    assignment_ts = when(is_hand_over, latest["moment"]).when(_in_span(), update_ts)
    return df.select(
        *steps.columns,
        end,
        coalesce(assignment_ts, "open_from").alias("moment"),
        (is_duplicate | is_null_or_unchanged | is_past_end)
        .eqNullSafe(True)
        .alias("is_idle"),
        is_boundary.eqNullSafe(True).alias("is_cut"),
    )


def _with_version_ends(
    steps: DataFrame, group_keys: Sequence[str], gap: timedelta
) -> OrderedGroups:
    """Add the last version's ``end`` as of each step's arrival, and whether it applies (``acts``).

    A first change opens its entire interval, so it is backdated to the start of that interval.
    """
    is_hand_over = col("kind") == HAND_OVER
    is_first = isnull("span_end")
    earliest_hand_over = _struct_when(
        is_hand_over, rank=-epoch_micros("update_ts"), end=col("update_ts") - gap
    )
    time_columns = {
        "update_ts": when(is_first, col("open_from")).otherwise(col("update_ts")),
        "end": least(coalesce("segment_end", "span_end"), "handed_over.end"),
    }
    has_target_version = is_first | expr("NOT is_change OR update_ts < end")
    return (
        OrderedGroups.of(steps, group_keys, STEP_ORDER)
        .with_earlier(
            maxima={"span_end": col("open_to"), "handed_over": earliest_hand_over}
        )
        .with_columns(time_columns)
        .with_columns({"acts": ~is_hand_over & _in_span() & has_target_version})
    )


def _is_known_non_null(name: str, attributes: Sequence[str]) -> Column:
    """Check whether attribute ``name`` is guaranteed to be non-null in the last version.

    A null in a version never compares as different. It is replaced once a later change takes
    effect, which is guaranteed if a never-null attribute, or every attribute, has changed since.
    """
    last_null = col(f"null_{name}")
    last_null_overall = array_max(array(*[f"null_{other}" for other in attributes]))
    any_non_null_changed = _any(
        isnull(f"null_{other}") & (col(f"changed_{other}") > last_null)
        for other in attributes
    )
    all_changed = _all(
        col(f"changed_{other}") > last_null_overall for other in attributes
    )
    return last_null.isNull() | any_non_null_changed | (all_changed & ~col("had_blank"))


def _assign_segments(steps: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Set ``segment`` to the latest stored version start or boundary at or before ``moment``.

    A boundary step is emitted twice: to close the previous segment's last version and to open a
    new segment.
    """
    is_boundary, assignment_ts, end, kind = map(
        col, ("is_cut", "moment", "end", "kind")
    )
    segment_end = when(is_boundary, end).otherwise(col("open_to"))
    boundary = _struct_when(
        is_boundary | ~col("is_change"), segment=assignment_ts, segment_end=segment_end
    )
    groups = OrderedGroups.of(steps, group_keys, ["moment", *STEP_ORDER])
    df = groups.with_earlier(maxima={"last_boundary": boundary}).rows

    def build_step(
        segment: Column, kind: Column, open_from: Column, open_to: Column
    ) -> Column:
        return struct(
            segment["segment"].alias("segment"),
            segment["segment_end"].alias("segment_end"),
            kind.alias("kind"),
            open_from.alias("open_from"),
            open_to.alias("open_to"),
        )

    previous_boundary = coalesce("last_boundary", struct("segment", "segment_end"))
    regular_step = build_step(
        coalesce(boundary, previous_boundary), kind, col("open_from"), col("open_to")
    )
    closing_step = build_step(previous_boundary, lit(HAND_OVER), assignment_ts, end)
    opening_step = build_step(boundary, kind, assignment_ts, end)
    output_steps = when(is_boundary, array(closing_step, opening_step)).otherwise(
        array(regular_step)
    )
    other_columns = df.drop(
        "segment", "segment_end", "kind", "open_from", "open_to"
    ).columns
    return df.select(*other_columns, inline(output_steps))


def _in_span() -> Column:
    """Return false for a change outside the key's span, which at most opens the first version."""
    return expr("NOT is_change OR (open_from <= update_ts AND update_ts < open_to)")


def _struct_when(condition: Column, **fields: Column) -> Column:
    return when(
        condition, struct(*[value.alias(name) for name, value in fields.items()])
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)
