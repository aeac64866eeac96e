"""Streams over the bonus outbox. Events are deduplicated no matter how late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    lit,
    when,
    zeroifnull,
)

from tiffin.functions.json_fields import IS_OBJECT, parse_fields
from tiffin.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_time,
    micros_between,
    floor_divide,
)
from tiffin.layers.tables import define_rejects_table
from tiffin.operators.constraints import (
    missing_value_errors,
    validation_error,
    validation_errors,
)
from tiffin.operators.cursors import INITIAL_ID_CURSOR
from tiffin.operators.joins import join_dimension
from tiffin.operators.narrowing import find_new_rows, filter_by_batch_keys
from tiffin.session import materialize, run_concurrently
from tiffin.sources.bonus_system import (
    TRANSACTION_EVENT_TYPE,
    TRANSACTION_FIELDS,
    explode_bonus_lines,
    is_valid,
    sum_payments,
    extract_transactions,
)
from tiffin.sources.catalog import EVENT_COLUMNS, Sources
from tiffin.sources.order_system import CLOSED, parse_order_states
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Load
from tiffin.streaming.runner import Stream
from tiffin.streaming.state import insert_if_absent

WINDOW_LENGTH = 15 * MICROS_PER_MINUTE
MATCH_TOLERANCE = MICROS_PER_HOUR

BONUS_LINES = Table(
    "live.bonus_lines",
    """event_id bigint, line_no int, event_ts timestamp_ntz, order_key string, product_key string,
    bonus_payment decimal(14,2), bonus_grant decimal(14,2)""",
    key=("event_id", "line_no"),
)
BONUS_LINE_REJECTS = define_rejects_table(BONUS_LINES, EVENT_COLUMNS)
_INGESTED_EVENTS = Table(
    "live.bonus_lines_events", "id bigint", key=("id",), owner=BONUS_LINES
)

WINDOW_TOTALS = Table(
    "live.bonus_window_totals",
    """window_start timestamp_ntz, event_count bigint, line_count bigint,
    bonus_payment_sum decimal(28,2), bonus_grant_sum decimal(28,2)""",
    key=("window_start",),
)
_COUNTED_EVENTS = Table(
    "live.bonus_window_events",
    f"event_id bigint, {WINDOW_TOTALS.columns}",
    key=("event_id",),
    owner=WINDOW_TOTALS,
)

MATCHES = Table(
    "live.order_bonus_matches",
    """order_key string, closed_ts timestamp_ntz, event_id bigint, event_ts timestamp_ntz,
    bonus_payment_sum decimal(28,2)""",
    key=("order_key", "closed_ts", "event_id"),
)
_CLOSINGS = Table(
    "live.order_bonus_closings",
    "order_key string, closed_ts timestamp_ntz",
    key=("order_key", "closed_ts"),
    owner=MATCHES,
)
_PAYMENTS = Table(
    "live.order_bonus_payments",
    "event_id bigint, event_ts timestamp_ntz, order_key string, bonus_payment_sum decimal(28,2)",
    key=("event_id",),
    owner=MATCHES,
)

LIVE_TABLES = (
    *(BONUS_LINES, BONUS_LINE_REJECTS, _INGESTED_EVENTS),
    *(WINDOW_TOTALS, _COUNTED_EVENTS),
    *(MATCHES, _CLOSINGS, _PAYMENTS),
)


def ingest_lines(load: Load, batch: Sources) -> None:
    """Append the parsed lines of new transactions and quarantine invalid or malformed events."""
    events = batch["bonussystem_events"].distinct()
    new_events = find_new_rows(events, load.read(_INGESTED_EVENTS), ["id"])
    parsed = materialize(parse_fields(new_events, "event_value", TRANSACTION_FIELDS))

    is_malformed = col("event_value").isNotNull() & ~col(IS_OBJECT)
    errors = validation_errors(
        [
            validation_error("id", when(col("id") <= INITIAL_ID_CURSOR, "negative")),
            validation_error("event_value", when(is_malformed, "not_json")),
        ]
    )
    rejects = parsed.where(~is_valid(events) | is_malformed).withColumn(
        "problems", concat(missing_value_errors(events.columns), errors)
    )
    valid_transactions = parsed.where(
        is_valid(events) & (col("event_type") == TRANSACTION_EVENT_TYPE)
    )
    run_concurrently(
        load.warehouse.spark,
        lambda: load.append(
            explode_bonus_lines(valid_transactions.withColumnRenamed("id", "event_id"))
        ),
        lambda: load.append(rejects, BONUS_LINE_REJECTS),
        lambda: load.append(parsed, _INGESTED_EVENTS),
    )


def total_windows(load: Load, batch: Sources) -> None:
    """Add new transactions to their tumbling window totals, no matter how late they arrive."""
    event_totals = extract_transactions(batch["bonussystem_events"]).select(
        "event_id",
        floor_time("event_ts", WINDOW_LENGTH).alias("window_start"),
        lit(1).alias("event_count"),
        zeroifnull(array_size("payments")).alias("line_count"),
        sum_payments("bonus_payment").alias("bonus_payment_sum"),
        sum_payments("bonus_grant").alias("bonus_grant_sum"),
    )
    increments = insert_if_absent(load, _COUNTED_EVENTS, event_totals).drop("event_id")
    existing_totals = load.read(among=increments.select(*WINDOW_TOTALS.key))
    sum_exprs = [
        F.sum(name).alias(name) for name in increments.drop("window_start").columns
    ]
    load.upsert(
        increments.unionByName(existing_totals).groupBy("window_start").agg(*sum_exprs)
    )


def match_closings(load: Load, batch: Sources) -> None:
    """Join order closings to bonus transactions, emitting each match once both sides arrive."""
    closings = (
        parse_order_states(batch["ordersystem_orders"], "order_status")
        .where(col("order_status") == CLOSED)
        .selectExpr("order_key", "update_ts AS closed_ts")
        .distinct()
    )
    payments = extract_transactions(batch["bonussystem_events"]).withColumn(
        "bonus_payment_sum", sum_payments("bonus_payment")
    )
    existing_closings = load.read(_CLOSINGS)
    new_closings, new_payments = run_concurrently(
        load.warehouse.spark,
        lambda: insert_if_absent(load, _CLOSINGS, closings),
        lambda: insert_if_absent(load, _PAYMENTS, payments),
    )
    all_payments = filter_by_batch_keys(
        load.read(_PAYMENTS), new_closings, ["order_key"]
    )
    existing_closings = filter_by_batch_keys(
        existing_closings, new_payments, ["order_key"]
    )
    load.append(
        _join_within_tolerance(new_closings, all_payments).unionByName(
            _join_within_tolerance(existing_closings, new_payments)
        )
    )


def _join_within_tolerance(closings: DataFrame, payments: DataFrame) -> DataFrame:
    """Range join on order key and time bucket, so closings are only compared to nearby events."""
    time_bucket = floor_divide(epoch_micros("closed_ts"), MATCH_TOLERANCE)
    return join_dimension(
        closings.withColumn(
            "slot", explode(array(time_bucket - 1, time_bucket, time_bucket + 1))
        ),
        payments.withColumn(
            "slot", floor_divide(epoch_micros("event_ts"), MATCH_TOLERANCE)
        ),
        ["order_key", "slot"],
        "inner",
        F.abs(micros_between("closed_ts", "event_ts")) <= MATCH_TOLERANCE,
    )


BONUS_LINES_STREAM = Stream(BONUS_LINES, ["bonussystem_events"], ingest_lines)
WINDOW_TOTALS_STREAM = Stream(WINDOW_TOTALS, ["bonussystem_events"], total_windows)
MATCHES_STREAM = Stream(
    MATCHES, ["ordersystem_orders", "bonussystem_events"], match_closings
)
