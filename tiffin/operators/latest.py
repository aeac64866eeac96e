"""Top-N and latest-record selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark plans this as a window group limit on both sides of the shuffle: each map task emits at
    most ``n`` rows per key, so a hot key cannot overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order_by``. Rows are reduced before the shuffle."""
    return get_top_n_per_key(
        df, keys, [desc(name) for name in order_by], 1, "_place"
    ).drop("_place")
