"""Strict delivery loading with no quarantine: each pull is committed or rejected atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    struct,
    when,
    zeroifnull,
)

from tiffin.functions.times import format_time, time_literal
from tiffin.layers.tables import DELIVERY_COLUMNS
from tiffin.operators.cursors import LAST_TIME, read_after_watermark
from tiffin.operators.joins import join_dimension
from tiffin.operators.ordered import OrderedGroups
from tiffin.session import materialize
from tiffin.sources.delivery_system import DELIVERIES, filter_valid
from tiffin.sources.order_system import TOTAL_TYPE
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

STRICT_DELIVERIES = Table(
    "ods.strict_deliveries", DELIVERY_COLUMNS, key=("delivery_id",)
)


def load_valid_pulls(warehouse: Warehouse, pulls: DataFrame) -> DataFrame:
    """Upsert pulls after the watermark that pass validation and reject the rest.

    All pending pulls are validated in one pass. Accepted pulls are published together, with the
    latest load time as the watermark. Returns one row per pull: its validation result, and the
    table's row count, total tips and watermark as of that pull.
    """
    load = warehouse.begin(STRICT_DELIVERIES)
    existing_rows = load.read()
    pending_pulls = read_after_watermark(pulls, "load_ts", load.state).rows
    parsed_pulls = materialize(DELIVERIES.typed(pending_pulls).drop("object_value"))
    validation_results = materialize(validate_pulls(parsed_pulls))
    committed_pulls = validation_results.where("committed").select("load_ts")
    accepted_rows = join_dimension(
        filter_valid(parsed_pulls), committed_pulls, ["load_ts"], "left_semi"
    )

    watermark = committed_pulls.agg(F.max("load_ts")).first()[0]
    if watermark is not None:
        load.upsert(DELIVERIES.last_winners(accepted_rows))
        load.publish({LAST_TIME: format_time(watermark)})
    return _compute_cumulative_table_stats(
        validation_results, accepted_rows, existing_rows, load.state.get(LAST_TIME)
    )


def validate_pulls(parsed_pulls: DataFrame) -> DataFrame:
    """Validate each pull, counting its rows, invalid rows, and keys with conflicting valid rows."""
    values = when(col("is_valid"), struct(*DELIVERIES.values))
    key_stats = parsed_pulls.groupBy("load_ts", "delivery_id").agg(
        count("*").alias("row_count"),
        count_if(~col("is_valid")).alias("invalid_rows"),
        (F.min(values) != F.max(values)).alias("conflicts"),
    )
    pull_stats = key_stats.groupBy("load_ts").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("invalid_rows").alias("invalid_rows"),
        count_if("conflicts").alias("conflicting_keys"),
    )
    is_valid_pull = (col("invalid_rows") == 0) & (col("conflicting_keys") == 0)
    return pull_stats.withColumn("committed", is_valid_pull)


def _compute_cumulative_table_stats(
    validation_results: DataFrame,
    accepted_rows: DataFrame,
    existing_rows: DataFrame,
    previous_watermark: str | None,
) -> DataFrame:
    """Compute running table totals per pull, treating existing rows as a first pull with null ``load_ts``."""
    states = DELIVERIES.pull_winners(accepted_rows).select(
        "delivery_id", "tip_sum", "load_ts"
    )
    states = states.unionByName(
        existing_rows.select("delivery_id", "tip_sum"), allowMissingColumns=True
    )
    previous_tip = lag("tip_sum").over(
        Window.partitionBy("delivery_id").orderBy("load_ts")
    )
    deltas = (
        states.withColumn("old_tip", previous_tip)
        .groupBy("load_ts")
        .agg(
            count_if(col("old_tip").isNull()).alias("new_rows"),
            F.sum(col("tip_sum") - zeroifnull("old_tip")).alias("new_tips"),
        )
    )
    committed_ts = when(col("committed"), col("load_ts"))
    running_totals = OrderedGroups.of(
        validation_results.join(deltas, "load_ts", "full"), [], ["load_ts"]
    )
    running_totals = running_totals.with_earlier(
        sums={"old_rows": col("new_rows"), "old_tips": col("new_tips")},
        maxima={"old_watermark": committed_ts},
    )
    watermarks = [committed_ts, col("old_watermark")]
    if previous_watermark is not None:
        watermarks.append(time_literal(previous_watermark))
    total_tips = zeroifnull("old_tips") + zeroifnull("new_tips")
    return running_totals.rows.where(col("load_ts").isNotNull()).select(
        *validation_results.columns,
        (zeroifnull("old_rows") + zeroifnull("new_rows")).alias("table_rows"),
        total_tips.cast(TOTAL_TYPE).alias("table_tip_sum"),
        coalesce(*watermarks).alias("watermark_ts"),
    )
