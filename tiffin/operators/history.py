"""Type 2 slowly changing dimensions (SCD2) whose history can be corrected by late-arriving changes.

A key's changes are applied in arrival order. The first opens a version spanning
``open_from`` to ``open_to``. A later one that differs from the version it falls in overwrites
that version if both start at the same time, and splits it otherwise: the old version ends one
``gap`` before the change, and the new one runs to the old end. Other versions are unchanged.

The result is bitemporal. Each *state* of a version records its valid time (``active_from``,
``active_to``) and its system time, the arrivals between which it was current (``known_from``,
``known_to``). The states with a null ``known_to`` form the current dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tiffin.functions.times import time_literal
from tiffin.operators.joins import find_skewed_keys, join_dimension
from tiffin.operators.plain_history import flag_simple_groups, build_simple_states
from tiffin.operators.point_in_time import (
    INTERVALS_PER_BUCKET,
    join_by_interval_buckets,
)
from tiffin.operators.replay import (
    CHANGE,
    STATE_COLUMNS,
    STEP_COLUMNS,
    STORED,
    replay_partition,
)
from tiffin.operators.segments import STEP_ORDER, split_into_segments
from tiffin.session import materialize

# Bounds of a history: the start of the first version and the end of the last.
HISTORY_START = datetime(2022, 1, 1)
HISTORY_END = datetime(2100, 1, 1)

# Keys with more steps than this are split into segments that are replayed independently.
STEPS_PER_GROUP = 100_000


@dataclass(frozen=True)
class Scd2Dimension:
    """The versioning rules for an SCD2 dimension.

    ``gap`` separates a closed version from its successor. A version closed within one gap of its
    start has an empty interval; ``overwrite_empty`` controls whether a change at that start still
    overwrites it. Null attributes never count as a difference, so missing data opens no versions.
    """

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    gap: timedelta = timedelta(milliseconds=1)
    overwrite_empty: bool = True
    steps_per_group: int = STEPS_PER_GROUP

    def apply(
        self,
        changes: DataFrame,
        versions: DataFrame | None = None,
        skew_input: DataFrame | None = None,
    ) -> DataFrame:
        """Return the states that ``changes`` create or supersede in the stored ``versions``.

        ``changes`` has the keys, the attributes, ``update_ts``, the arrival (``load_ts``,
        ``row_id``) and the interval to open if the key is new. Across a key's changes,
        ``open_from`` must be constant and ``open_to`` must never increase.

        ``versions`` only needs to contain the changed keys. Skewed keys are detected from the
        changes, or from a cheaper ``skew_input``: a subset of the key columns, with at least as
        many rows per value as any single matching key has changes.
        """
        if skew_input is None:
            skew_input = changes.select(*self.keys)
        if versions is not None:
            skew_input = skew_input.unionByName(versions.select(*skew_input.columns))
        steps = self._steps(changes, versions)
        skewed_keys = find_skewed_keys(
            skew_input, skew_input.columns, self.steps_per_group
        )
        null_segment = lit(None).cast("timestamp_ntz")
        if skewed_keys.isEmpty():
            return self._states(steps.withColumn("segment", null_segment))

        steps = materialize(join_dimension(steps, skewed_keys, skew_input.columns))
        is_skewed = col("row_count").isNotNull()
        segmented = split_into_segments(
            steps.where(is_skewed),
            self.keys,
            self.attributes,
            self.gap,
            self.steps_per_group,
        )
        unsegmented = steps.where(~is_skewed).withColumn("segment", null_segment)
        return self._states(unsegmented.unionByName(segmented))

    def _steps(self, changes: DataFrame, versions: DataFrame | None) -> DataFrame:
        """Union stored versions and changes into one schema, with the ``STEP_ORDER`` columns."""
        columns = [*self.keys, *STEP_COLUMNS, *self.attributes]
        steps = changes.withColumns(
            {"kind": lit(CHANGE), "id": lit(None).cast("bigint")}
        )
        steps = steps.select(*columns)
        if versions is not None:
            stored_steps = versions.withColumns(
                {
                    "kind": lit(STORED),
                    "update_ts": col("active_from"),
                    "open_from": col("active_from"),
                    "open_to": col("active_to"),
                    "load_ts": col("known_from"),
                    "row_id": col("known_from_id"),
                }
            )
            steps = steps.unionByName(stored_steps.select(*columns))
        is_change = col("kind") != STORED
        return steps.withColumns(
            {"is_change": is_change, "stored_from": when(~is_change, col("open_from"))}
        )

    def _states(self, steps: DataFrame) -> DataFrame:
        """Build states for simple groups in the JVM and replay the rest; both share one shuffle."""
        group_keys = [*self.keys, "segment"]
        flagged = flag_simple_groups(steps, group_keys, self.attributes)
        simple_states = build_simple_states(
            flagged, group_keys, self.attributes, self.gap
        ).drop("segment")
        return self._replay(flagged.where("NOT is_plain"), group_keys).unionByName(
            simple_states
        )

    def _replay(self, steps: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Replay ``steps`` in order to build states. Each group must be in a single partition."""
        types = {field.name: field.dataType for field in steps.schema}
        for name in STATE_COLUMNS:
            types[name] = LongType() if name.endswith("id") else TimestampNTZType()
        output_columns = [*self.keys, *STATE_COLUMNS, *self.attributes]
        schema = StructType([StructField(name, types[name]) for name in output_columns])
        replay = partial(
            replay_partition,
            key_count=len(self.keys),
            output=to_arrow_schema(schema),
            gap=self.gap // timedelta(microseconds=1),
            overwrite_empty=self.overwrite_empty,
        )
        return (
            steps.sortWithinPartitions(*group_keys, *STEP_ORDER)
            .select(*group_keys, *STEP_COLUMNS, *self.attributes)
            .mapInArrow(replay, schema)
        )


def current_states(states: DataFrame) -> DataFrame:
    """Return the states that are current after all arrivals."""
    return states.where(col("known_to").isNull())


def superseded_states(states: DataFrame) -> DataFrame:
    """Return the states that were superseded by a later arrival."""
    return states.where(col("known_to").isNotNull())


def states_before(states: DataFrame, as_of: datetime) -> DataFrame:
    """Return the states that were current just before ``as_of`` in system time."""
    cutoff = time_literal(as_of)
    not_superseded = col("known_to").isNull() | (col("known_to") >= cutoff)
    return states.where((col("known_from") < cutoff) & not_superseded)


def lookup_as_known(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    output_column: str,
    bucket_size: int = INTERVALS_PER_BUCKET,
) -> DataFrame:
    """Look up the version valid at each fact's ``update_ts``, as of its arrival (``load_ts``,
    ``row_id``). Add the version's ``columns`` as the struct ``output_column``, null if unmatched.

    Every version starts open-ended, so a key's open-ended states all overlap in valid time but are
    sequential in system time. For long histories, open-ended states are therefore bucketed by
    system time and closed states by valid time.
    """
    state = col("_state")
    arrival = struct("load_ts", "row_id")

    def get_arrival_bound(bound: str) -> Column:
        return struct(
            state[bound].alias("load_ts"), state[f"{bound}_id"].alias("row_id")
        )

    join_condition = (
        (state["active_from"] <= col("update_ts"))
        & (col("update_ts") < state["active_to"])
        & (get_arrival_bound("known_from") <= arrival)
        & (state["known_to"].isNull() | (arrival < get_arrival_bound("known_to")))
    )

    lookup = states.select(
        *keys,
        struct(*STATE_COLUMNS).alias("_state"),
        struct(*columns).alias(output_column),
    )
    if find_skewed_keys(states, keys, bucket_size).isEmpty():
        return join_dimension(facts, lookup, keys, condition=join_condition).drop(
            "_state"
        )

    def join_states(
        df: DataFrame,
        state_filter: Column,
        time_column: str,
        start: Column,
        end: Column,
    ) -> DataFrame:
        intervals = lookup.where(state_filter).withColumns(
            {"_start": start, "_stop": end}
        )
        joined = join_by_interval_buckets(
            df,
            intervals,
            keys,
            time_column,
            "_start",
            "_stop",
            join_condition,
            bucket_size,
        )
        return joined.drop("_start", "_stop", "_state")

    is_open = state["active_to"] >= time_literal(HISTORY_END)
    known_to = coalesce(state["known_to"], time_literal(datetime.max))
    facts = join_states(facts, is_open, "load_ts", state["known_from"], known_to)
    facts = facts.withColumnRenamed(output_column, "_open")
    facts = join_states(
        facts, ~is_open, "update_ts", state["active_from"], state["active_to"]
    )
    return facts.withColumn(output_column, coalesce("_open", output_column)).drop(
        "_open"
    )
