"""Tests for end-to-end pipeline invariants and the CLI."""

import json

import pytest

from tests.rows import day, delivery, create_df, pulls, sources, collect_tuples
from tiffin.cli import main
from tiffin.layers import tables
from tiffin.operators.joins import join_dimension
from tiffin.sources.catalog import RESPONSE_COLUMNS
from tiffin.sources.pages import write_responses

FOREIGN_KEYS = {
    "user_id": tables.USERS,
    "restaurant_id": tables.RESTAURANTS,
    "timestamp_id": tables.CALENDAR,
    "product_id": tables.PRODUCTS,
    "order_id": tables.ORDERS,
    "courier_id": tables.COURIERS,
}
FULL_REFRESH_TABLES = {
    tables.PRODUCT_SALES,
    tables.SETTLEMENT_REPORT,
    tables.COURIER_LEDGER,
    tables.LEDGER_VIOLATIONS,
}
SURROGATE_KEY_TABLES = [*tables.ODS.values(), *FOREIGN_KEYS.values(), tables.DELIVERIES]


def get_table_versions(warehouse):
    return {
        table: warehouse.snapshot(table).version
        for table in tables.WAREHOUSE_TABLES.values()
    }


def resolve_surrogate_keys(warehouse, table):
    """Return the table's rows with each foreign key replaced by the referenced row's values."""
    df = warehouse.read(table)
    if table.name.startswith("dds."):
        for foreign_key in set(FOREIGN_KEYS) & set(df.columns):
            parent_df = warehouse.read(FOREIGN_KEYS[foreign_key])
            value_columns = ", ".join(parent_df.drop("id", *FOREIGN_KEYS).columns)
            lookup_df = parent_df.selectExpr(
                f"id AS {foreign_key}",
                f"struct({value_columns}) AS {foreign_key}_target",
            )
            df = join_dimension(df, lookup_df, [foreign_key]).drop(foreign_key)
    if not table.name.startswith("stg."):
        df = df.drop("id")
    return collect_tuples(
        df.selectExpr(f"string(struct({', '.join(sorted(df.columns))})) AS row")
    )


def test_cli_updates_cursor_state_and_compacts_table(warehouse):
    warehouse_args = ["--warehouse", warehouse.folder.root]
    main(
        [
            "state",
            *warehouse_args,
            "dds_fct_delivery",
            "--set",
            '{"last_loaded_ts": "2023-02-01"}',
        ]
    )
    expected_state = {"last_loaded_ts": "2023-02-01 00:00:00.000000"}
    assert warehouse.snapshot(tables.DELIVERIES).state == expected_state
    main(["state", *warehouse_args, "dds_fct_delivery", "--delete"])
    assert warehouse.snapshot(tables.DELIVERIES).state == {}

    settings_table = tables.LOAD_SETTINGS["dds"]
    main(["compact", *warehouse_args, settings_table.name, "--keep", "1"])
    assert warehouse.is_expired(settings_table, 1)
    assert len(warehouse.snapshot(settings_table, 2).files[settings_table.name]) == 1


def test_cli_upserts_or_overwrites_both_marts(spark, warehouse):
    marts = tables.SETTLEMENT_REPORT, tables.COURIER_LEDGER
    for mart in marts:
        stale_row = ("gone", *[None] * (len(mart.schema) - 1))
        warehouse.overwrite(mart, create_df(spark, mart.columns, [stale_row]))
    for flags, expected_count in ((["--upsert-marts"], 1), ([], 0)):
        assert main(["layer", "--warehouse", warehouse.folder.root, "cdm", *flags]) == 0
        assert [warehouse.read(mart).count() for mart in marts] == [
            expected_count,
            expected_count,
        ]


def write_api_page(spark, folder, documents, timestamp):
    body = f"[{', '.join(documents)}]"
    write_responses(
        create_df(
            spark, RESPONSE_COLUMNS, [(1, 1, "deliveries", 0, 200, body, timestamp)]
        ),
        str(folder),
    )
    return str(folder)
