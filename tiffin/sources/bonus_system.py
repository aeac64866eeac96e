"""Validation and parsing for the bonus system's accounts, ranks and event outbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, lit, posexplode, zeroifnull

from tiffin.functions import json_fields as json
from tiffin.operators.constraints import all_not_null
from tiffin.operators.cursors import INITIAL_ID_CURSOR
from tiffin.operators.latest import get_latest_records
from tiffin.session import repartition_small_input
from tiffin.sources.order_system import TOTAL_TYPE

TRANSACTION_EVENT_TYPE = "bonus_transaction"

TRANSACTION_FIELDS = {
    "order_key": json.text("order_id"),
    "payments": json.struct_array(
        "product_payments",
        product_key=json.text("product_id"),
        bonus_payment=json.money("bonus_payment"),
        bonus_grant=json.money("bonus_grant"),
    ),
}

PAYMENTS_TYPE = "array<struct<product_key:string,bonus_payment:decimal(14,2),bonus_grant:decimal(14,2)>>"


def is_valid(df: DataFrame) -> Column:
    """Return a predicate for rows with an id above the initial cursor and no null columns."""
    return (col("id") > INITIAL_ID_CURSOR) & all_not_null(df.columns)


def deduplicate_valid_rows(df: DataFrame) -> DataFrame:
    """Return the distinct valid rows of a bonus table; rows sharing an id are exact duplicates."""
    return df.where(is_valid(df)).distinct()


def parse_transactions(events: DataFrame) -> DataFrame:
    """Parse validated events into ``event_id``, ``event_ts``, ``order_key`` and ``payments``."""
    transactions = events.where(col("event_type") == TRANSACTION_EVENT_TYPE).select(
        col("id").alias("event_id"), "event_ts", "event_value"
    )
    return json.parse_fields(transactions, "event_value", TRANSACTION_FIELDS).drop(
        "event_value"
    )


def extract_transactions(outbox: DataFrame) -> DataFrame:
    """Extract and deduplicate the valid bonus transactions in the raw outbox.

    The JSON is parsed first, so only typed fields are shuffled.
    """
    transactions = parse_transactions(
        repartition_small_input(outbox.where(is_valid(outbox)))
    )
    return get_latest_records(transactions, ["event_id"], ["event_ts"])


def explode_bonus_lines(transactions: DataFrame) -> DataFrame:
    """Explode transactions into one row per payment entry, with a 1-based ``line_no``."""
    event_cols = ["event_id", "event_ts", "order_key"]
    lines = transactions.select(
        *event_cols, posexplode("payments").alias("position", "line")
    )
    return lines.select(*event_cols, (col("position") + 1).alias("line_no"), "line.*")


def sum_payments(amount_field: str) -> Column:
    """Sum a transaction's ``bonus_payment`` or ``bonus_grant`` values, defaulting to 0."""

    def add_payment(acc: Column, payment: Column) -> Column:
        return (acc + zeroifnull(payment[amount_field])).cast(TOTAL_TYPE)

    zero = lit(0).cast(TOTAL_TYPE)
    return coalesce(aggregate("payments", zero, add_payment), zero)
