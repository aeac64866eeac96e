"""Simulate streaming runs by replaying stored source tables as incoming files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from tiffin.functions.times import epoch_micros
from tiffin.session import run_concurrently, create_scratch_folder
from tiffin.sources.catalog import Sources
from tiffin.storage.table import JSON_ROW_GROUP_BYTES, ROW_GROUP_OPTION
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import bonuses, marts, orders
from tiffin.streaming.runner import Stream

DEFAULT_BATCHES = 3


def replay_stream(
    warehouse: Warehouse,
    stream: Stream,
    sources: Sources,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the inputs in ``num_batches`` batches, oldest first, and return the final table.

    The stream stops after each batch and resumes from its checkpoint for the next.
    """
    landing_path = create_scratch_folder(warehouse.spark)
    batches_by_source = {
        name: _split_into_batches(sources[name], num_batches) for name in stream.inputs
    }
    for index in range(num_batches):
        writes = [
            partial(_append_to_landing, batches[index], f"{landing_path}/{name}")
            for name, batches in batches_by_source.items()
        ]
        run_concurrently(warehouse.spark, *writes)
        stream.start(warehouse, landing_path).awaitTermination()
    return warehouse.read(stream.table)


def stream_bonus_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the outbox and return parsed bonus lines, processing each event exactly once."""
    return _replay_from_folder(spark, folder, bonuses.BONUS_LINES_STREAM)


def stream_bonus_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return bonuses spent and earned per 15-minute event-time window."""
    return _replay_from_folder(spark, folder, bonuses.WINDOW_TOTALS_STREAM)


def stream_order_bonus_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order closing to the order's bonus transactions within one hour of it."""
    return _replay_from_folder(spark, folder, bonuses.MATCHES_STREAM)


def stream_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the change feed and return the latest state of each order."""
    return _replay_from_folder(spark, folder, orders.CURRENT_ORDERS_STREAM).drop(
        "row_id"
    )


def stream_stuck_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return inactive orders that are neither closed nor cancelled."""
    return _replay_from_folder(spark, folder, orders.STUCK_ORDERS_STREAM)


def stream_restaurant_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the restaurant feed and return the name history, including late-arriving renames."""
    history = _replay_from_folder(spark, folder, orders.NAME_HISTORY_STREAM)
    return history.select(
        "restaurant_key", "active_from", "active_to", "restaurant_name"
    )


def stream_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Replay delivery extracts and return the incrementally updated courier ledger."""
    return _replay_from_folder(
        spark, folder, marts.ledger_stream(Sources.from_folder(spark, folder))
    )


def stream_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replay orders and bonus events and return the incrementally updated settlement report."""
    return _replay_from_folder(
        spark, folder, marts.settlement_stream(Sources.from_folder(spark, folder))
    )


def _replay_from_folder(spark: SparkSession, folder: str, stream: Stream) -> DataFrame:
    return replay_stream(
        Warehouse.scratch(spark), stream, Sources.from_folder(spark, folder)
    )


def _append_to_landing(rows: DataFrame, folder: str) -> None:
    rows.write.option(ROW_GROUP_OPTION, JSON_ROW_GROUP_BYTES).parquet(
        folder, mode="append"
    )


def _split_into_batches(rows: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``rows`` into disjoint batches of roughly equal size, in arrival order."""
    arrival_order = epoch_micros("load_ts") if "load_ts" in rows.columns else col("id")
    percentiles = [index / num_batches for index in range(1, num_batches + 1)]
    upper_bounds = (
        rows.agg(percentile_approx(arrival_order, percentiles, 100)).first()[0] or []
    )
    batch_index = sum(
        ((arrival_order > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    return [rows.where(batch_index == index) for index in range(num_batches)]
