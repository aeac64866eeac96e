"""Run a SQL specification in DuckDB, and compare tables as multisets of rows."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from tiffin.sources.catalog import SOURCE_COLUMNS
from tiffin.specifications import load_specification

# The JSON column of each query, compared ignoring whitespace and key order.
_JSON_COLUMN_BY_QUERY = {"stg_delivery_pages_load": "object_value"}


def run_sql(sql: str, source_dir: str) -> list[dict]:
    """Run ``sql`` against the source tables in ``source_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in SOURCE_COLUMNS:
            path = Path(source_dir, f"{table}.parquet")
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        relation = connection.sql(sql)
        column_names = list(relation.columns)
        return [dict(zip(column_names, row)) for row in relation.fetchall()]


def assert_matches_specification(
    query_name: str, result: pa.Table, source_dir: str
) -> None:
    """Assert that ``result`` matches the query's SQL specification, ignoring row order.

    The SQL cannot express surrogate keys, so they are only checked to be unique and positive.
    """
    expected = run_sql(load_specification(query_name), source_dir)
    if not expected:
        assert result.num_rows == 0
        return
    if "id" in result.column_names and "id" not in expected[0]:
        ids = result["id"].to_pylist()
        assert len(set(ids)) == len(ids) and all(value > 0 for value in ids)
        result = result.drop_columns("id")
    assert result.column_names == list(expected[0])

    def to_multiset(rows: list[dict]) -> Counter:
        return Counter(
            tuple(
                _normalize_value(value, column == _JSON_COLUMN_BY_QUERY.get(query_name))
                for column, value in row.items()
            )
            for row in rows
        )

    actual_counts = to_multiset(result.to_pylist())
    expected_counts = to_multiset(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=str)[:2]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=str)[:2]}"
    )


def _normalize_value(value: object, is_json: bool) -> object:
    if is_json:
        parsed = json.loads(value, parse_float=Decimal, parse_int=Decimal)
        return json.dumps(
            parsed, sort_keys=True, default=lambda number: [str(number.normalize())]
        )
    if isinstance(value, float):
        return float(f"{value * (1 + 1e-13):.10g}")
    return value
