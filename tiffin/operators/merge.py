"""Change detection: compute the upserts for a merge and classify the changes made by a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

_MATCHED = "_matched"


def has_changes(*columns: str) -> Column:
    """Return a merge condition that is true if any column changed, using null-safe comparison."""
    return expr(
        " OR ".join(
            f"`{name}` IS DISTINCT FROM {_target_column(name)}" for name in columns
        )
    )


def is_source_newer(*order_by: str) -> Column:
    """Return a merge condition that is true if source is newer than target by ``order_by``."""
    source_fields = ", ".join(f"`{name}`" for name in order_by)
    target_fields = ", ".join(
        f"{_target_column(name)} AS `{name}`" for name in order_by
    )
    return expr(f"struct({source_fields}) > struct({target_fields})")


def compute_upserts(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
    when: Column | None = None,
) -> DataFrame:
    """Return the rows to upsert when merging ``source`` into ``target``, with their final values.

    A matched row takes the ``update`` columns (by default, all that the source has) if ``when`` is
    true (by default, if any of them differs) and keeps its other values. An inserted row is null
    in columns missing from the source, such as a surrogate key. ``source`` must be unique on
    ``keys``; null keys never match.
    """
    source_columns = [
        name for name in target.columns if name in source.columns and name not in keys
    ]
    update = source_columns if update is None else update

    def build_merge_expr(name: str) -> str:
        if name in keys or name in update:
            return f"`{name}`"
        insert_value = f"`{name}`" if name in source_columns else "NULL"
        return f"if({_MATCHED}, {_target_column(name)}, {insert_value}) AS `{name}`"

    return (
        _join_target(source, target, keys)
        .where(isnull(_MATCHED) | (has_changes(*update) if when is None else when))
        .selectExpr(*map(build_merge_expr, target.columns))
    )


def label_actions(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Add an ``action`` to each row of ``after``: inserted, updated (in ``compare_columns``) or kept."""
    action = (
        F.when(col(_MATCHED).isNull(), "inserted")
        .when(has_changes(*compare_columns), "updated")
        .otherwise("kept")
    )
    return _join_target(after, before, keys).select(
        *after.columns, action.alias("action")
    )


def _join_target(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliased_columns = [
        f"`{name}` AS {_target_column(name)}"
        for name in target.columns
        if name not in keys
    ]
    return source.join(
        target.selectExpr(*keys, *aliased_columns, f"true AS {_MATCHED}"),
        [*keys],
        "left",
    )


def _target_column(name: str) -> str:
    return f"`_stored_{name}`"
