"""Table constraint checks: not null, value ranges, unique keys and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructType

VALIDATION_ERRORS_TYPE = "array<struct<field_name:string,reason:string>>"


class ConstraintError(ValueError):
    """Raised when rows violate a constraint and cannot be published."""


class Range(NamedTuple):
    """The inclusive range of valid values for a column. Nulls always pass."""

    column: str
    low: float
    high: float = float("inf")


def validation_error(field_name: str, reason: Column | str) -> Column:
    """Build a validation error struct. A null reason means that the field is valid."""
    return struct(lit(field_name).alias("field_name"), lit(reason).alias("reason"))


def validation_errors(candidates: Sequence[Column]) -> Column:
    """Return an array of the candidate errors that have a non-null reason."""
    return F.filter(
        array(*candidates), lambda candidate: candidate["reason"].isNotNull()
    )


def missing_value_errors(columns: Sequence[str]) -> Column:
    """Return a ``missing`` validation error for each column that is null."""
    return validation_errors(
        [
            validation_error(name, when(col(name).isNull(), "missing"))
            for name in columns
        ]
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def find_range_violations(
    df: DataFrame, keys: Sequence[str], ranges: Sequence[Range]
) -> DataFrame:
    """Return the ``keys``, ``column_name`` and ``bad_value`` for each out-of-range value."""
    violation_conditions = {
        column: ~col(column).between(low, high) for column, low, high in ranges
    }
    return _find_invalid_values(df, keys, violation_conditions)


def find_overflows(df: DataFrame, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Like ``find_range_violations``, but for numbers that overflow their type in ``schema``."""
    violation_conditions = {
        field.name: isnotnull(field.name)
        & col(field.name).try_cast(field.dataType).isNull()
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    return _find_invalid_values(df, keys, violation_conditions)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls compare as equal."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).where("row_count > 1")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ConstraintError`` if a key occurs more than once."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate is not None:
        raise ConstraintError(f"key is not unique, for example {duplicate.asDict()}")


def find_orphan_keys(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return foreign keys with no parent row, including null, as ``missing_key``, ``row_count``.

    Keys are aggregated before the join, so a hot key contributes only one row.
    """
    key_counts = df.groupBy(col(column).alias("missing_key")).agg(
        count("*").alias("row_count")
    )
    parent_keys = parent_df.select(col(parent_column).alias("missing_key")).distinct()
    return key_counts.join(parent_keys, "missing_key", "left_anti")


def _find_invalid_values(
    df: DataFrame, keys: Sequence[str], violation_conditions: Mapping[str, Column]
) -> DataFrame:
    violations = [
        when(
            is_invalid,
            struct(
                lit(column).alias("column_name"),
                col(column).cast("double").alias("bad_value"),
            ),
        )
        for column, is_invalid in violation_conditions.items()
    ]
    return df.select(*keys, inline(array_compact(array(*violations))))
