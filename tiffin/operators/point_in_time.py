"""Point-in-time joins that stay efficient when one key has many facts and many versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence

from tiffin.operators.joins import find_skewed_keys, join_dimension, union_all
from tiffin.operators.narrowing import broadcast_if_small
from tiffin.operators.ordered import OrderedGroups
from tiffin.session import materialize

# Each fact is compared with about this many intervals of its key, regardless of history length.
INTERVALS_PER_BUCKET = 64


def join_point_in_time(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    bucket_size: int = INTERVALS_PER_BUCKET,
) -> DataFrame:
    """Left-join each fact to the version of its key with ``active_from <= at < active_to``.

    ``versions`` is read more than once, so it should be stored or materialized.
    """
    is_active = expr(f"active_from <= {at} AND {at} < active_to")
    return join_by_interval_buckets(
        facts, versions, keys, at, "active_from", "active_to", is_active, bucket_size
    )


def join_by_interval_buckets(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start_col: str,
    end_col: str,
    condition: Column,
    bucket_size: int,
) -> DataFrame:
    """Left-join facts to intervals on a ``condition`` that implies ``start_col <= at <= end_col``.

    Comparing every fact with every interval of its key is quadratic for a key that has many of
    both. A skewed key's timeline is split into buckets of ``bucket_size`` interval starts, however
    close together they are, and the bucket becomes part of the join key.
    """
    skewed_keys = find_skewed_keys(intervals, keys, bucket_size).select(*keys)
    if skewed_keys.isEmpty():
        return join_dimension(facts, intervals, keys, condition=condition)

    facts, skewed_keys = materialize(facts), broadcast_if_small(
        materialize(skewed_keys)
    )
    timestamps = union_all(
        df.selectExpr(*keys, f"{time_col} AS _moment", f"{is_start} AS _starts")
        for df, time_col, is_start in (
            (intervals, start_col, 1),
            (intervals, end_col, 0),
            (facts, at, 0),
        )
    )
    buckets = materialize(
        _assign_buckets(
            join_dimension(timestamps, skewed_keys, keys, "left_semi"),
            keys,
            bucket_size,
        )
    )

    def add_buckets(df: DataFrame, **time_cols: str) -> DataFrame:
        """Add a bucket for each time column. Non-skewed keys get bucket 0 without a shuffle."""
        non_skewed, skewed = (
            join_dimension(df, skewed_keys, keys, how)
            for how in ("left_anti", "left_semi")
        )
        for bucket_col, time_col in time_cols.items():
            skewed = join_dimension(
                skewed, buckets.toDF(*keys, time_col, bucket_col), [*keys, time_col]
            )
        return skewed.unionByName(non_skewed, allowMissingColumns=True).fillna(
            0, list(time_cols)
        )

    bucketed_intervals = add_buckets(intervals, _first=start_col, _last=end_col)
    bucketed_intervals = bucketed_intervals.withColumn(
        "_bucket", explode(sequence("_first", "_last"))
    )
    facts = add_buckets(facts, _bucket=at)
    joined = join_dimension(
        facts, bucketed_intervals, [*keys, "_bucket"], condition=condition
    )
    return joined.drop("_bucket", "_first", "_last")


def _assign_buckets(
    timestamps: DataFrame, keys: Sequence[str], bucket_size: int
) -> DataFrame:
    """Bucket each timestamp of a key by the number of intervals that start before it."""
    timeline = timestamps.groupBy(*keys, "_moment").agg(
        F.sum("_starts").alias("_starts")
    )
    groups = OrderedGroups.of(timeline, keys, ["_moment"])
    running_counts = groups.with_earlier({"_before": col("_starts")})
    return running_counts.rows.selectExpr(
        *keys, "_moment", f"zeroifnull(_before) DIV {bucket_size}"
    )
