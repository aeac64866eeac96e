"""Tests for the state that layer jobs persist: rejects, cursors, surrogate keys and foreign keys.

All documents, including malformed ones, are synthetic.
"""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.rows import (
    day,
    delivery,
    feed,
    create_df,
    order,
    pulls,
    sources,
    make_transaction_event,
    collect_tuples,
)
from tiffin.audits.accounting import reconcile_rows
from tiffin.audits.pulls import (
    VALIDATED_DELIVERIES,
    REJECTED_DELIVERIES,
    validate_and_store_deliveries,
)
from tiffin.layers import (
    dimensions,
    facts,
    histories,
    late_orders,
    ledger,
    settlement,
    tables,
)
from tiffin.layers.operational import load_typed, merge_columns
from tiffin.layers.strict_pulls import STRICT_DELIVERIES, load_valid_pulls
from tiffin.operators.constraints import ConstraintError
from tiffin.operators.cursors import LAST_TIME
from tiffin.sources.catalog import EVENT_COLUMNS
from tiffin.sources.delivery_system import COURIERS, DELIVERIES


def collect_reject_reasons(rejects_df, key_column):
    return collect_tuples(rejects_df.selectExpr(key_column, "inline(problems)"))


def make_courier(name, key="c1"):
    return {"_id": key, "name": name}


class TestOperationalStore:
    def test_timestamp_updates_on_change_and_revert_but_not_on_duplicate(
        self, spark, warehouse
    ):
        table = tables.ODS["couriers"]
        rows = [
            (make_courier(name), day(n))
            for n, name in enumerate(["A", "B", "A", "A"], start=1)
        ]
        load_typed(warehouse, COURIERS, pulls(spark, rows[:1]))
        [(surrogate_key,)] = collect_tuples(warehouse.read(table), "id")
        load_typed(warehouse, COURIERS, pulls(spark, rows[:3]))
        load_typed(warehouse, COURIERS, pulls(spark, rows))
        assert collect_tuples(warehouse.read(table)) == [
            (surrogate_key, "c1", "A", day(3))
        ]
        assert warehouse.snapshot(table).version == 2

    def test_reject_only_pull_is_quarantined_once_and_keeps_watermark(
        self, spark, warehouse
    ):
        rows = [
            (make_courier("A"), day(1)),
            (make_courier("A"), day(2)),
            (make_courier(None), day(2)),
        ]
        load_typed(warehouse, COURIERS, pulls(spark, rows[:1]))
        initial_snapshot = warehouse.snapshot(tables.ODS["couriers"])
        for _ in range(2):
            assert load_typed(warehouse, COURIERS, pulls(spark, rows)) == 0
        assert warehouse.snapshot(tables.ODS["couriers"]) == initial_snapshot
        assert initial_snapshot.state == {LAST_TIME: "2023-01-01 00:00:00.000000"}

        warehouse.roll_back(tables.ODS["couriers"], 0)
        assert load_typed(warehouse, COURIERS, pulls(spark, rows)) == 1
        assert collect_tuples(
            warehouse.read(tables.ODS_REJECTS["couriers"]), "row_id"
        ) == [(3,)]

    def test_reconciliation_reports_rows_neither_stored_nor_quarantined(
        self, spark, warehouse
    ):
        rows = [
            (make_courier("A"), day(1)),
            (make_courier(None), day(1)),
            (make_courier("B", "c2"), day(1)),
        ]
        load_typed(warehouse, COURIERS, pulls(spark, rows))
        rows += [(make_courier("Renamed"), day(2)), (make_courier(None), day(2))]
        source_tables = sources(spark, deliverysystem_couriers=pulls(spark, rows))
        assert not reconcile_rows(warehouse, source_tables)
        assert collect_tuples(warehouse.read(tables.LOST_ROWS), "row_id") == [
            (4,),
            (5,),
        ]
        assert collect_tuples(
            warehouse.read(tables.ROW_RECONCILIATION), "outcome", "row_count"
        ) == [
            ("lost", 2),
            ("rejected", 1),
            ("stored", 1),
            ("superseded", 1),
        ]

    def test_every_row_is_accepted_or_quarantined_with_raw_payload(
        self, spark, warehouse
    ):
        documents = [
            delivery(),
            delivery("x" * 25, rate="good", sum=None),
            '{"cut',
            None,
        ]
        validate_and_store_deliveries(
            warehouse, pulls(spark, [(document, day(1)) for document in documents])
        )
        assert collect_tuples(warehouse.read(VALIDATED_DELIVERIES), "row_id") == [(1,)]
        assert collect_reject_reasons(
            warehouse.read(REJECTED_DELIVERIES), "row_id"
        ) == [
            (2, "delivery_id", "too_long"),
            (2, "rate", "unreadable"),
            (2, "sum", "missing"),
            (3, "object_value", "not_json"),
            (4, "object_value", "not_json"),
        ]
        assert (3, '{"cut') in collect_tuples(
            warehouse.read(REJECTED_DELIVERIES), "row_id", "object_value"
        )

    def test_rejected_pull_publishes_no_rows(self, spark, warehouse):
        rows = [
            (delivery("d1", tip_sum=5), day(1)),
            (delivery("d2"), day(2)),
            (delivery("d3", rate=None), day(2)),
            (delivery("d1", tip_sum=7), day(3)),
            (delivery("d4", tip_sum=1), day(3)),
        ]
        load_valid_pulls(warehouse, pulls(spark, rows[:3]))
        assert collect_tuples(warehouse.read(STRICT_DELIVERIES), "delivery_id") == [
            ("d1",)
        ]
        assert (
            warehouse.snapshot(STRICT_DELIVERIES)
            .state[LAST_TIME]
            .startswith("2023-01-01")
        )

        log_df = load_valid_pulls(warehouse, pulls(spark, rows))
        columns = (
            "load_ts",
            "committed",
            "table_rows",
            "table_tip_sum",
            "watermark_ts",
        )
        assert collect_tuples(log_df, *columns) == [
            (day(2), False, 1, 5, day(1)),
            (day(3), True, 2, 8, day(3)),
        ]
        stored_df = warehouse.read(STRICT_DELIVERIES)
        assert collect_tuples(stored_df, "delivery_id", "tip_sum") == [
            ("d1", 7),
            ("d4", 1),
        ]

    def test_merge_rejects_duplicate_keys(self, spark, warehouse):
        duplicates_df = DELIVERIES.valid(
            pulls(spark, [(delivery(), day(1)), (delivery(), day(1))])
        )
        with pytest.raises(ConstraintError):
            merge_columns(warehouse, STRICT_DELIVERIES, duplicates_df, ["rate"])
        assert warehouse.snapshot(STRICT_DELIVERIES).version == 0


class TestDimensionalLayer:
    def test_calendar_ids_increase_by_run_then_timestamp(
        self, spark, warehouse, as_on_a_cluster
    ):
        days = [*range(90, 30, -1), *range(60, 0, -1)]
        rows = [("o", order(placed=day(n)), day(1), day(2)) for n in days]
        for feed_rows in (rows[:60], rows):
            dimensions.load_calendar(warehouse, feed(spark, feed_rows))
        timestamps = [
            ts for _, ts in collect_tuples(warehouse.read(tables.CALENDAR), "id", "ts")
        ]
        assert timestamps == [day(n) for n in [*range(31, 91), *range(1, 31)]]

    @pytest.mark.parametrize(
        "keep", [1, 2], ids=["linked_versions_expired", "all_kept"]
    )
    def test_unchanged_orders_are_relinked_after_late_user_and_rename(
        self, spark, warehouse, keep
    ):
        orders_df = feed(
            spark,
            [("o1", order(), day(5), day(6)), ("o2", order(user=None), day(8), day(9))],
        )
        name_history = [
            ("r1", {"name": "Old"}, day(1), day(1)),
            ("r1", {"name": "New"}, day(7), day(20)),
        ]
        dimensions.load_calendar(warehouse, orders_df)
        histories.load_restaurants(warehouse, feed(spark, name_history[:1]))
        dimensions.load_orders(warehouse, orders_df)
        surrogate_keys = collect_tuples(
            warehouse.read(tables.ORDERS), "order_key", "id"
        )

        dimensions.load_users(
            warehouse, feed(spark, [("u1", {"name": "U"}, day(1), day(20))])
        )
        histories.load_restaurants(warehouse, feed(spark, name_history))
        warehouse.expire(tables.RESTAURANTS, keep)
        dimensions.load_orders(warehouse, orders_df)
        version_ids = dict(
            collect_tuples(warehouse.read(tables.RESTAURANTS), "restaurant_name", "id")
        )
        [(user_id,)] = collect_tuples(warehouse.read(tables.USERS), "id")
        stored_df = warehouse.read(tables.ORDERS)
        assert collect_tuples(stored_df, "order_key", "id") == surrogate_keys
        assert collect_tuples(stored_df, "order_key", "user_id", "restaurant_id") == [
            ("o1", user_id, version_ids["Old"]),
            ("o2", None, version_ids["New"]),
        ]

    def test_products_are_deferred_until_restaurant_history_is_loaded(
        self, spark, warehouse
    ):
        menu = [{"_id": "p1", "name": "Soup", "price": 100}]
        feed_df = feed(spark, [("r1", {"name": "Un", "menu": menu}, day(1), day(1))])
        histories.load_products(warehouse, feed_df)
        histories.load_restaurants(warehouse, feed_df)
        histories.load_products(warehouse, feed_df)
        [(restaurant_id,)] = collect_tuples(warehouse.read(tables.RESTAURANTS), "id")
        products_df = warehouse.read(tables.PRODUCTS)
        assert collect_tuples(products_df, "restaurant_id", "product_key") == [
            (restaurant_id, "p1")
        ]

    def test_delivery_is_linked_when_its_order_arrives(self, spark, warehouse):
        load_typed(warehouse, DELIVERIES, pulls(spark, [(delivery(), day(6))]))
        facts.load_deliveries(warehouse)
        [(surrogate_key, initial_order_id)] = collect_tuples(
            warehouse.read(tables.DELIVERIES), "id", "order_id"
        )
        assert initial_order_id is None

        dimensions.load_orders(
            warehouse, feed(spark, [("o1", order(), day(5), day(9))])
        )
        facts.load_deliveries(warehouse)
        [(order_id,)] = collect_tuples(warehouse.read(tables.ORDERS), "id")
        stored_df = warehouse.read(tables.DELIVERIES)
        assert collect_tuples(stored_df, "id", "order_id") == [
            (surrogate_key, order_id)
        ]

    def test_repair_updates_only_order_id_and_leaves_unmatched_open(
        self, spark, warehouse
    ):
        pulls_df = pulls(
            spark, [(delivery("d1"), day(6)), (delivery("d2", order_id="o2"), day(6))]
        )
        load_typed(warehouse, DELIVERIES, pulls_df)
        facts.load_deliveries(warehouse)
        initial_rows = collect_tuples(
            warehouse.read(tables.DELIVERIES).drop("order_id")
        )

        rows = [("o1", order(), day(5), day(7)), ("o2", order(), day(5), day(8))]
        for order_count, expected_state in ((1, "open"), (2, "repaired")):
            dimensions.load_orders(warehouse, feed(spark, rows[:order_count]))
            facts.load_deliveries(warehouse)
            early_df = late_orders.find_early_arriving_deliveries(
                warehouse, pulls_df, feed(spark, rows[:order_count])
            )
            assert collect_tuples(early_df, "delivery_id", "state") == [
                ("d1", "repaired"),
                ("d2", expected_state),
            ]
        assert (
            collect_tuples(warehouse.read(tables.DELIVERIES).drop("order_id"))
            == initial_rows
        )

    @pytest.mark.parametrize("limit", [1, 100], ids=["piled_up", "ordinary"])
    def test_bonus_join_returns_one_row_per_line_and_keeps_unmatched_items(
        self, spark, limit
    ):
        key_schema = "order_key string, product_key string"
        items_df = create_df(
            spark, key_schema, [("o", "many"), ("o", "one"), ("o", "none"), ("o", None)]
        )
        bonus_rows = [
            ("o", "many", 1, 0),
            ("o", "many", 2, 0),
            ("o", "one", 3, 0),
            ("o", None, 4, 0),
        ]
        bonus_df = create_df(
            spark, f"{key_schema}, bonus_payment int, bonus_grant int", bonus_rows
        )
        sales_df = facts.with_bonus_lines(items_df, bonus_df, limit)
        assert collect_tuples(sales_df, "product_key", "bonus_payment") == [
            (None, 0),
            ("many", 1),
            ("many", 2),
            ("none", 0),
            ("one", 3),
        ]


class TestMarts:
    @staticmethod
    def report(spark, orders, events=()):
        return settlement.build_report_from_sources(
            sources(
                spark,
                ordersystem_orders=feed(
                    spark, [(k, doc, day(50), day(50)) for k, doc in orders.items()]
                ),
                bonussystem_events=create_df(spark, EVENT_COLUMNS, events),
            )
        )

    @staticmethod
    def publish_ledger(spark, warehouse, deliveries, **options):
        source_tables = sources(
            spark,
            deliverysystem_deliveries=pulls(
                spark, [(document, day(6)) for document in deliveries]
            ),
            deliverysystem_couriers=pulls(spark, [(make_courier("A"), day(6))]),
            ordersystem_orders=feed(spark, [("o1", order(), day(5), day(6))]),
        )
        totals_df = ledger.compute_ledger_totals(
            ledger.read_ledger_deliveries_from_sources(source_tables)
        )
        return ledger.publish_ledger(
            warehouse, totals_df, ledger.get_current_couriers(source_tables), **options
        )

    def test_settlement_amounts_with_duplicate_bonus_line(self, spark):
        order_doc = order(items=[("p1", "100.01", 2), ("p2", 50, 1)])
        report_df = self.report(
            spark,
            {"o1": order_doc},
            [
                make_transaction_event(1),
                make_transaction_event(1),
                make_transaction_event(2),
            ],
        )
        amounts = map(Decimal, ["450.04", "20", "2", "112.51", "317.53"])
        assert collect_tuples(report_df) == [
            (None, None, None, date(2023, 1, 5), 5, *amounts)
        ]

    def test_ledger_amounts_at_tier_boundary(self, spark, warehouse):
        deliveries = [
            delivery("d1", rate=4, sum=100, tip_sum=0.1),
            delivery("d2", sum=3000.07),
        ]
        assert self.publish_ledger(spark, warehouse, deliveries, strict=True)
        total, *amounts = map(
            Decimal, ["3100.07", "775.02", "415.01", "0.10", "415.11"]
        )
        assert collect_tuples(warehouse.read(tables.COURIER_LEDGER)) == [
            ("c1", "A", 2023, 1, 1, total, 4.5, *amounts)
        ]

    def test_violation_leaves_published_ledger_unchanged(self, spark, warehouse):
        self.publish_ledger(spark, warehouse, [delivery()], strict=True)
        assert not self.publish_ledger(
            spark, warehouse, [delivery(rate=55)], strict=True
        )
        assert collect_tuples(warehouse.read(tables.COURIER_LEDGER), "rate_avg") == [
            (5.0,)
        ]
        assert collect_tuples(warehouse.read(tables.LEDGER_VIOLATIONS)) == [
            ("c1", 2023, 1, "rate_avg", 55.0)
        ]

        published_df = warehouse.read(tables.COURIER_LEDGER)
        empty_couriers_df = create_df(spark, "courier_key string", [])
        violations_df = ledger.find_ledger_violations(
            published_df.union(published_df), empty_couriers_df
        )
        assert set(collect_tuples(violations_df, "column_name")) == {
            ("unique_key",),
            ("courier_key",),
        }

    def test_overflow_violation_is_recorded_before_publish_fails(
        self, spark, warehouse
    ):
        with pytest.raises(ConstraintError, match="overflow"):
            self.publish_ledger(spark, warehouse, [delivery(sum=10**12)])
        assert warehouse.snapshot(tables.COURIER_LEDGER).version == 0
        assert collect_tuples(warehouse.read(tables.LEDGER_VIOLATIONS)) == [
            ("c1", 2023, 1, "order_total_sum", 1e12)
        ]

    def test_ledger_upsert_keeps_groups_missing_from_source(self, spark, warehouse):
        for document in (
            delivery(),
            delivery(order_id="unknown"),
            delivery(order_id="unknown"),
        ):
            self.publish_ledger(spark, warehouse, [document], upsert=True)
        assert collect_tuples(
            warehouse.read(tables.COURIER_LEDGER), "settlement_month"
        ) == [(None,), (1,)]

    def test_upsert_is_idempotent_for_null_keys(self, spark, warehouse):
        for _ in range(2):
            settlement.upsert_report(warehouse, self.report(spark, {"o1": order()}))
        assert collect_tuples(
            warehouse.read(tables.SETTLEMENT_REPORT), "restaurant_key"
        ) == [(None,)]

    def test_backfill_drops_stale_days_and_overwrites_only_target_month(
        self, spark, warehouse
    ):
        table = tables.SETTLEMENT_REPORT
        initial_df = self.report(
            spark, {"o1": order(placed=day(5)), "o2": order(placed=day(40))}
        )
        settlement.replace_report(warehouse, initial_df)
        february_files = {
            file for file in warehouse.read(table).inputFiles() if "=2023-02/" in file
        }

        updated_df = self.report(
            spark, {"o1": order(placed=day(6)), "o2": order(placed=day(41))}
        )
        settlement.backfill_month(warehouse, updated_df, date(2023, 1, 1))
        stored_df = warehouse.read(table)
        assert collect_tuples(stored_df, "settlement_date") == [
            (day(6).date(),),
            (day(40).date(),),
        ]
        assert february_files and february_files < set(stored_df.inputFiles())
