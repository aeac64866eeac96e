"""Not-null, unique and foreign key constraint checks for the published Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from tiffin.layers import tables
from tiffin.operators.constraints import (
    all_not_null,
    find_orphan_keys,
    find_duplicate_keys,
)
from tiffin.operators.joins import union_all
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


@dataclass(frozen=True)
class IntegrityRules:
    """Constraints checked in addition to a table's unique key.

    ``required`` lists the not-null columns, and ``links`` maps foreign keys to parent tables.
    """

    table: Table
    required: tuple[str, ...] | None = None
    links: Mapping[str, Table] = field(default_factory=dict)


# If no required columns are specified, all columns must be non-null.
WAREHOUSE_RULES = (
    *[IntegrityRules(table) for table in tables.STG_DOCUMENTS.values()],
    *[IntegrityRules(table) for table in tables.STG_BONUS.values()],
    *[IntegrityRules(table) for table in tables.ODS.values()],
    IntegrityRules(tables.USERS, ("id", "user_key")),
    IntegrityRules(tables.COURIERS),
    IntegrityRules(tables.CALENDAR),
    IntegrityRules(tables.RESTAURANTS),
    IntegrityRules(
        tables.PRODUCTS,
        ("id", *tables.PRODUCTS.key),
        {"restaurant_id": tables.RESTAURANTS},
    ),
    IntegrityRules(
        tables.ORDERS,
        ("id", "order_key"),
        {
            "user_id": tables.USERS,
            "restaurant_id": tables.RESTAURANTS,
            "timestamp_id": tables.CALENDAR,
        },
    ),
    IntegrityRules(
        tables.PRODUCT_SALES,
        ("order_id", "bonus_payment", "bonus_grant"),
        {"order_id": tables.ORDERS, "product_id": tables.PRODUCTS},
    ),
    IntegrityRules(
        tables.DELIVERIES,
        ("id", "delivery_key", "rate", "order_sum", "tip_sum"),
        {"courier_id": tables.COURIERS, "order_id": tables.ORDERS},
    ),
    IntegrityRules(tables.SETTLEMENT_REPORT, ("settlement_date",)),
    IntegrityRules(tables.COURIER_LEDGER, ("orders_count", "courier_reward_sum")),
)


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Return the number of violating rows for each ``table_name`` and ``rule``.

    A foreign key that is null because the source references an unknown entity is not a violation.
    Such rows are counted in ``unlinked_rows``, the number of fact rows with no dimension match.
    """
    return union_all(
        check_df.select(lit(rules.table.name).alias("table_name"), "*")
        for rules in WAREHOUSE_RULES
        for check_df in _build_checks(warehouse, rules)
    )


def _build_checks(warehouse: Warehouse, rules: IntegrityRules) -> list[DataFrame]:
    df = warehouse.read(rules.table)
    null_violations = count_if(~all_not_null(rules.required or df.columns))
    checks = [_summarize_violations(df, "not_null", null_violations)]

    surrogate_key = ("id",) if "id" in df.columns else ()
    for key in sorted({rules.table.key, surrogate_key} - {()}):
        rule = f"unique({', '.join(key)})"
        checks.append(
            _summarize_violations(
                find_duplicate_keys(df, key), rule, F.sum("row_count")
            )
        )

    is_null_key = col("missing_key").isNull()
    row_count = col("row_count")
    orphan_count = F.sum(when(~is_null_key, row_count))
    null_key_count = zeroifnull(F.sum(when(is_null_key, row_count)))
    for foreign_key, parent_table in rules.links.items():
        orphans_df = find_orphan_keys(
            df, foreign_key, warehouse.read(parent_table), "id"
        )
        checks.append(
            _summarize_violations(
                orphans_df,
                f"{foreign_key} references {parent_table.name}",
                orphan_count,
                null_key_count,
            )
        )
    return checks


def _summarize_violations(
    df: DataFrame,
    rule: str,
    violation_count: Column,
    null_key_count: Column | None = None,
) -> DataFrame:
    return df.agg(
        lit(rule).alias("rule"),
        zeroifnull(violation_count).alias("violations"),
        lit(null_key_count).cast("bigint").alias("unlinked_rows"),
    )
