"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr

from tiffin.operators.constraints import all_not_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join facts to a dimension on ``keys``. Null keys never match.

    Adaptive query execution broadcasts the dimension if it is small enough, and otherwise splits
    skewed partitions across tasks. It can only split a join that has its own shuffle on both sides
    and whose partitioning no downstream operator requires. Plain equality would let Spark share
    the shuffle of an adjacent aggregation on the same key; null-safe equality prevents that.
    """
    return join_null_safe(
        facts, dimension.where(all_not_null(keys)), keys, how, condition
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with more than ``threshold`` rows, and their ``row_count``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .where(f"row_count > {threshold}")
    )
