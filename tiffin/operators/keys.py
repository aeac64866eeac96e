"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.operators.narrowing import find_new_rows
from tiffin.operators.ordered import fill_missing_row_numbers, number_rows


def get_max_surrogate_key(table: DataFrame, lower_bound: int = 0) -> int:
    """Return the maximum ``id``, at least ``lower_bound``. The bound is pushed down to the scan."""
    return (
        table.where(col("id") > lower_bound).agg(F.max("id")).first()[0] or lower_bound
    )


def assign_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], after: int
) -> DataFrame:
    """Assign consecutive ids, starting at ``after + 1``, to the rows whose ``id`` is null.

    If ``df`` is range-partitioned by ``natural_key``, the ids follow natural key order.
    """
    return fill_missing_row_numbers(df, natural_key, "id", after)


def generate_new_keys(
    key_map: DataFrame, df: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Return the natural keys in ``df`` missing from ``key_map``, with the next ids in key order."""
    new_keys = find_new_rows(df.select(*natural_key).distinct(), key_map, natural_key)
    return number_rows(
        new_keys, natural_key, "id", after=get_max_surrogate_key(key_map)
    )
