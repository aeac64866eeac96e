"""Test helpers for building small source tables and collecting results. All data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.sources.catalog import FEED_COLUMNS, PULL_COLUMNS, SOURCE_COLUMNS, Sources

MILLISECOND = timedelta(milliseconds=1)


def day(day_number: float) -> datetime:
    """Return the timestamp for a day number, where day 1 is 2023-01-01."""
    return datetime(2023, 1, 1) + timedelta(days=day_number - 1)


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return in_order(rows)


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def feed(spark: SparkSession, rows) -> DataFrame:
    """Build a change feed with sequential IDs from (key, document, update time, load time) rows."""
    rows_with_ids = [
        (n, key, _serialize_document(doc), *timestamps)
        for n, (key, doc, *timestamps) in enumerate(rows, start=1)
    ]
    return create_df(spark, FEED_COLUMNS, rows_with_ids)


def pulls(spark: SparkSession, rows) -> DataFrame:
    """Build a pull-based source table with sequential IDs from (document, load time) rows."""
    rows_with_ids = [
        (n, _serialize_document(doc), load_ts)
        for n, (doc, load_ts) in enumerate(rows, start=1)
    ]
    return create_df(spark, PULL_COLUMNS, rows_with_ids)


def sources(spark: SparkSession, **tables: DataFrame) -> Sources:
    """Build a source catalog from the given tables; all other tables are empty."""
    return Sources(
        lambda name: (
            tables[name]
            if name in tables
            else create_df(spark, SOURCE_COLUMNS[name], [])
        )
    )


def order(
    restaurant="r1", status="CLOSED", placed=day(5), items=(("p1", 100, 1),), user="u1"
):
    return {
        "restaurant": {"id": restaurant},
        "user": {"id": user},
        "final_status": status,
        "date": str(placed),
        "order_items": [dict(zip(("id", "price", "quantity"), item)) for item in items],
    }


def delivery(key="d1", **overrides):
    return {
        "delivery_id": key,
        "order_id": "o1",
        "order_ts": str(day(5)),
        "courier_id": "c1",
        "address": "1 Main Row",
        "delivery_ts": str(day(5.02)),
        "rate": 5,
        "sum": 1000,
        "tip_sum": 0,
        **overrides,
    }


def make_transaction_event(
    event_id, order_key="o1", line_items=(("p1", 10, 1),), at=day(5)
):
    field_names = ("product_id", "bonus_payment", "bonus_grant")
    payload = {
        "order_id": order_key,
        "product_payments": [dict(zip(field_names, item)) for item in line_items],
    }
    return event_id, at, "bonus_transaction", json.dumps(payload)


def _serialize_document(document) -> str | None:
    return json.dumps(document) if isinstance(document, dict) else document
