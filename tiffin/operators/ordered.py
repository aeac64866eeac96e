"""Running totals, lag/lead values and row numbers over groups of any size.

Non-skewed groups use a regular window, and chained operations share its single shuffle. A window
would send a skewed group to one task, so its rows are range-partitioned by key *and* sort order
into slices of roughly equal size. Windows run within each slice, and a key's aggregates from its
other slices are merged in from a table with at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tiffin.operators.joins import find_skewed_keys, join_null_safe, union_all
from tiffin.operators.narrowing import broadcast_if_small
from tiffin.session import materialize, get_partition_count

# Maximum number of rows per group to process in a single window partition.
ROWS_PER_WINDOW = 100_000

_KEY_BINS = 4096

_SLICE = "_slice"
_ONLY_GROUP = "_only_group"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


class _Aggregator(NamedTuple):
    name: str
    value: Column
    total: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Without keys, all rows form one group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame | None = None
    sliced: DataFrame | None = None
    # The first group key of each slice; only these groups can span multiple slices.
    openers: DataFrame | None = None
    # Each window operation reads the slices twice, so its input must be materialized first.
    slices_are_stored: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        limit: int = ROWS_PER_WINDOW,
    ) -> OrderedGroups:
        """Materialize ``df`` and split groups with more than ``limit`` rows into slices."""
        df, keys = _ensure_group_keys(df, keys)
        df = materialize(df)
        skewed_keys = materialize(find_skewed_keys(df, keys, limit).select(*keys))
        if skewed_keys.isEmpty():
            return cls(tuple(keys), tuple(order), ordinary=df)
        # Checkpointing loses the size estimate, so Spark would shuffle all rows to join a few keys.
        skewed_keys = broadcast_if_small(skewed_keys)
        groups = cls.in_slices(
            materialize(join_null_safe(df, skewed_keys, keys, "left_semi")), keys, order
        )
        return replace(
            groups, ordinary=join_null_safe(df, skewed_keys, keys, "left_anti")
        )

    @classmethod
    def in_slices(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition all groups into slices. Use when groups are known to be few and large."""
        partitioned, keys = _ensure_group_keys(
            df.repartitionByRange(*keys, *order), keys
        )
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        first_key = F.min(struct(*keys)).alias("opener")
        first_keys = sliced.groupBy(_SLICE).agg(first_key).select("opener.*")
        return cls(tuple(keys), tuple(order), sliced=sliced, openers=first_keys)

    @property
    def rows(self) -> DataFrame:
        dfs = [df for df in (self.ordinary, self.sliced) if df is not None]
        return union_all(df.drop(_SLICE, _ONLY_GROUP) for df in dfs)

    def with_earlier(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add sums and maxima over the group's strictly preceding rows; null if there are none."""
        aggregators = [_Aggregator(*item, F.sum, _add) for item in (sums or {}).items()]
        aggregators += [
            _Aggregator(*item, F.max, greatest) for item in (maxima or {}).items()
        ]
        window = _preceding_rows_window(self.keys, self.order, asc)
        window_columns = {
            name: agg(value).over(window) for name, value, agg, _ in aggregators
        }
        return self._step(window_columns, aggregators, asc)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value`` (lag); null for the first row of a group."""
        return self._neighbour(name, value, backwards=False)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value`` (lead); null for the last row of a group."""
        return self._neighbour(name, value, backwards=True)

    def with_columns(self, columns: Mapping[str, Column]) -> OrderedGroups:
        """Add or replace columns other than the key and sort columns."""
        return self._each(lambda df: df.withColumns(dict(columns)))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter by ``condition``; subsequent operations see only the matching rows."""
        return self._each(lambda df: df.where(condition))

    def changes_of(self, value: Column) -> OrderedGroups:
        """Drop consecutive duplicates of a non-null ``value``, keeping the first row of each run."""
        changed = self.with_previous("_before", value).where(
            ~value.eqNullSafe(col("_before"))
        )
        return changed._each(lambda df: df.drop("_before"))

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        ordinary, sliced = (
            None if df is None else transform(df) for df in (self.ordinary, self.sliced)
        )
        return replace(self, ordinary=ordinary, sliced=sliced)

    def _neighbour(self, name: str, value: Column, backwards: bool) -> OrderedGroups:
        shift, direction, agg, combine = (
            (lead, desc, F.min, least) if backwards else (lag, asc, F.max, greatest)
        )
        sortable_value = struct(
            struct(*self.order).alias("place"), value.alias("value")
        )
        shifted = shift(sortable_value).over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        groups = self._step(
            {name: shifted},
            [_Aggregator(name, sortable_value, agg, combine)],
            direction,
        )
        return groups._each(lambda df: df.withColumn(name, col(name)["value"]))

    def _step(
        self,
        window_columns: Mapping[str, Column],
        aggregators: Sequence[_Aggregator],
        direction: Callable,
    ) -> OrderedGroups:
        """Apply ``window_columns`` to non-skewed groups and equivalent ``aggregators`` to slices."""
        ordinary = (
            None
            if self.ordinary is None
            else self.ordinary.withColumns(dict(window_columns))
        )
        sliced = (
            None if self.sliced is None else self._scan_slices(aggregators, direction)
        )
        return replace(self, ordinary=ordinary, sliced=sliced, slices_are_stored=False)

    def _scan_slices(
        self, aggregators: Sequence[_Aggregator], direction: Callable
    ) -> DataFrame:
        sliced = self.sliced if self.slices_are_stored else materialize(self.sliced)
        slice_keys = [_SLICE, *self.keys]
        slice_window = _preceding_rows_window(slice_keys, self.order, direction)
        partial_aggregates = sliced.withColumns(
            {name: agg(value).over(slice_window) for name, value, agg, _ in aggregators}
        )

        # Both broadcasts are bounded by the slice count: one and two rows per slice, respectively.
        cross_slice_window = _preceding_rows_window(self.keys, [_SLICE], direction)
        carryover = (
            join_null_safe(sliced, broadcast(self.openers), self.keys, "left_semi")
            .groupBy(*slice_keys)
            .agg(*[agg(value).alias(name) for name, value, agg, _ in aggregators])
            .select(
                *slice_keys,
                struct(
                    *[
                        agg(name).over(cross_slice_window).alias(name)
                        for name, _, agg, _ in aggregators
                    ]
                ).alias("_carried"),
            )
        )
        joined = join_null_safe(
            partial_aggregates, broadcast(carryover), slice_keys, "left"
        )
        combined = {
            name: combine(col(name), col("_carried")[name])
            for name, _, _, combine in aggregators
        }
        return joined.withColumns(combined).drop("_carried")


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], limit: int = ROWS_PER_WINDOW
) -> DataFrame:
    """Repartition a materialized ``df`` by ``keys`` so all per-key windows share one shuffle.

    If any key may exceed ``limit`` rows, return ``df`` unchanged to be reduced before any shuffle.
    Counting rows per hash bucket gives an upper bound for each key without shuffling the keys.
    """
    bins = df.select(pmod(xxhash64(*keys), lit(_KEY_BINS)).alias("bin"))
    return (
        df.repartition(*keys)
        if find_skewed_keys(bins, ["bin"], limit).isEmpty()
        else df
    )


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Number all rows ``after + 1``, ``after + 2``, ... in ``order``, without a global window."""
    partitioned = df.repartitionByRange(*order).withColumn(
        name, lit(None).cast("bigint")
    )
    return fill_missing_row_numbers(partitioned, order, name, after)


def fill_missing_row_numbers(
    df: DataFrame, order: Sequence[str], name: str, after: int
) -> DataFrame:
    """Fill nulls in column ``name`` with consecutive numbers from ``after + 1``, without a shuffle.

    Numbers increase by partition, then by ``order`` within each. The rows are materialized first,
    so task retries produce the same numbers. Only one count per partition is collected.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed = materialize(
        df.sortWithinPartitions(isnotnull(name), *order).withColumns(
            {_SLICE: spark_partition_id(), "_position": position}
        )
    )
    counts = indexed.where(isnull(name)).groupBy(_SLICE).count()
    partition_counts = (
        dict(counts.collect()) if get_partition_count(indexed) > 1 else {}
    )
    preceding_counts = (
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0))
    )
    offsets = ",".join(
        f"{offset}L" for offset in accumulate(preceding_counts, initial=after + 1)
    )
    row_number = coalesce(name, expr(f"array({offsets})[{_SLICE}] + _position"))
    return indexed.withColumn(name, row_number).drop(_SLICE, "_position")


def _ensure_group_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    return (df, keys) if keys else (df.withColumn(_ONLY_GROUP, lit(0)), [_ONLY_GROUP])


def _preceding_rows_window(
    partition_keys: Sequence[str], order: Sequence[str], direction: Callable
) -> WindowSpec:
    window = Window.partitionBy(*partition_keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
