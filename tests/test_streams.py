"""Streams give the same tables however rows are batched, and survive a crash at any point."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.comparison import assert_matches_specification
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
from tiffin.layers import tables
from tiffin.sources.catalog import EVENT_COLUMNS, FEED_COLUMNS, Sources
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import bonuses, marts, orders
from tiffin.streaming.runner import MissingBatches

ORDER_INDEPENDENT_STREAMS = {
    "stream_bonus_lines_ingest": lambda fixed: bonuses.BONUS_LINES_STREAM,
    "stream_bonus_window_totals": lambda fixed: bonuses.WINDOW_TOTALS_STREAM,
    "stream_order_bonus_match": lambda fixed: bonuses.MATCHES_STREAM,
    "stream_order_upsert": lambda fixed: orders.CURRENT_ORDERS_STREAM,
    "stream_stuck_orders": lambda fixed: orders.STUCK_ORDERS_STREAM,
    "stream_courier_ledger": marts.ledger_stream,
    "stream_settlement_report": marts.settlement_stream,
}


class CrashingWarehouse(Warehouse):
    def __init__(self, warehouse, after_publishing):
        super().__init__(warehouse.spark, warehouse.folder.root)
        self.after_publishing = after_publishing

    def commit(self, table, snapshot):
        if self.after_publishing:
            super().commit(table, snapshot)
        raise RuntimeError("crash made up for the test")


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS)
def test_shuffled_and_overlapping_batches_give_the_specified_table(
    spark, warehouse, hostile_folder, name
):
    given = Sources.from_folder(spark, hostile_folder)
    stream = ORDER_INDEPENDENT_STREAMS[name](given)

    def portion(buckets, table):
        return given[table].where(pmod(F.hash("id"), lit(5)).isin(*buckets))

    for batch_id, buckets in enumerate([(3, 4), (0, 1, 4), (2, 3)]):
        stream.process(warehouse, Sources(partial(portion, buckets)), batch_id)
    result = warehouse.read(stream.table).drop("row_id")
    assert_matches_specification(name, result.toArrow(), hostile_folder)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_a_crashed_stream_resumes_with_no_row_lost_or_doubled(
    spark, warehouse, tmp_path, after_publishing
):
    landing = str(tmp_path / "landing")
    stream = bonuses.BONUS_LINES_STREAM

    def land(*events):
        create_df(spark, EVENT_COLUMNS, events).write.parquet(
            f"{landing}/bonussystem_events", mode="append"
        )

    # Event 3 is cut off on purpose.
    land(
        make_transaction_event(1),
        make_transaction_event(2, at=None),
        (3, day(5), "bonus_transaction", '{"order'),
    )
    with pytest.raises(StreamingQueryException):
        stream.start(
            CrashingWarehouse(warehouse, after_publishing), landing
        ).awaitTermination()
    land(
        make_transaction_event(1), make_transaction_event(4), make_transaction_event(-1)
    )
    stream.start(warehouse, landing).awaitTermination()

    assert collect_tuples(warehouse.read(bonuses.BONUS_LINES), "event_id") == [
        (1,),
        (4,),
    ]
    rejects = warehouse.read(bonuses.BONUS_LINE_REJECTS)
    assert collect_tuples(rejects.selectExpr("id", "inline(problems)")) == [
        (-1, "id", "negative"),
        (2, "event_ts", "missing"),
        (3, "event_value", "not_json"),
    ]


def test_a_stuck_order_leaves_the_list_and_an_older_row_does_not_bring_it_back(
    spark, warehouse
):
    batches = [
        (
            [
                ("o1", order(status="OPEN"), day(1), day(1)),
                ("o2", order(), day(2), day(2)),
            ],
            [("o1", 1440)],
        ),
        ([("o1", order(), day(1.5), day(3))], []),
        ([("o1", order(status="COOKING"), day(1.2), day(4))], []),
    ]
    for batch_id, (rows, stuck) in enumerate(batches):
        batch = sources(spark, ordersystem_orders=feed(spark, rows))
        orders.STUCK_ORDERS_STREAM.process(warehouse, batch, batch_id)
        assert (
            collect_tuples(
                warehouse.read(orders.STUCK_ORDERS), "order_key", "quiet_minutes"
            )
            == stuck
        )


def test_a_correction_reprices_the_month_and_an_emptied_group_disappears(
    spark, warehouse
):
    stream = marts.ledger_stream(
        sources(
            spark,
            deliverysystem_couriers=pulls(
                spark, [({"_id": "c1", "name": "A"}, day(1))]
            ),
            ordersystem_orders=feed(spark, [("o1", order(), day(5), day(5))]),
        )
    )
    batches = [
        (
            [delivery("d1"), delivery("d2", courier_id="unknown")],
            [(None, 0), ("c1", 200)],
        ),
        ([delivery("d2", rate=1)], [("c1", 200)]),
        ([delivery("d2", rate=4)], [("c1", 350)]),
    ]
    for batch_id, (documents, expected) in enumerate(batches):
        rows = pulls(spark, [(document, day(6 + batch_id)) for document in documents])
        stream.process(
            warehouse, sources(spark, deliverysystem_deliveries=rows), batch_id
        )
        assert (
            collect_tuples(
                warehouse.read(stream.table), "courier_key", "courier_order_sum"
            )
            == expected
        )


def create_restaurant_feed(spark, *numbers):
    """Feed rows that each open the restaurant of their number, and arrive on that day."""
    rows = [(n, f"r{n}", '{"name": "Made up"}', day(n), day(n)) for n in numbers]
    return create_df(spark, FEED_COLUMNS, rows)


def test_after_a_rollback_the_stream_fails_and_a_new_checkpoint_catches_up(
    spark, warehouse, tmp_path
):
    landing = str(tmp_path / "landing")
    stream = orders.NAME_HISTORY_STREAM

    def land_and_run(number):
        create_restaurant_feed(spark, number).write.parquet(
            f"{landing}/{stream.inputs[0]}", mode="append"
        )
        stream.start(warehouse, landing).awaitTermination()

    land_and_run(1)
    land_and_run(2)
    warehouse.roll_back(stream.table, 1)
    with pytest.raises(StreamingQueryException, match=MissingBatches.__name__):
        land_and_run(3)
    stream.start(warehouse, landing, checkpoint="again").awaitTermination()
    assert collect_tuples(warehouse.read(stream.table), "restaurant_key") == [
        ("r1",),
        ("r2",),
        ("r3",),
    ]
    assert warehouse.read(tables.RESTAURANT_REJECTS).isEmpty()


def test_a_row_that_lands_behind_the_cursor_is_quarantined_once(spark, warehouse):
    for batch_id, numbers in enumerate([(1, 3), (1, 2, 4), (2,)]):
        batch = sources(
            spark, ordersystem_restaurants=create_restaurant_feed(spark, *numbers)
        )
        orders.NAME_HISTORY_STREAM.process(warehouse, batch, batch_id)
    applied = collect_tuples(warehouse.read(tables.RESTAURANTS), "restaurant_key")
    assert applied == [("r1",), ("r3",), ("r4",)]
    rejects = warehouse.read(tables.RESTAURANT_REJECTS)
    assert collect_tuples(rejects.selectExpr("id", "inline(problems)")) == [
        (2, "load_ts", "out_of_order")
    ]
