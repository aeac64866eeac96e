"""The command line: ``python -m tiffin <command>``, or the same under ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.audits.accounting import reconcile_rows
from tiffin.audits.extraction import check_pagination_completeness
from tiffin.audits.integrity import check_integrity
from tiffin.functions.pay import register_pay_function
from tiffin.layers import ledger, settlement
from tiffin.layers.load_settings import WORKFLOWS, record_settings, set_settings
from tiffin.layers.order_summary import rebuild_order_summary
from tiffin.layers.tables import ALL_TABLES, LOST_ROWS
from tiffin.plans import schedule
from tiffin.plans.control_totals import compute_control_totals
from tiffin.session import build_session, materialize
from tiffin.sources.catalog import Sources
from tiffin.sources.pages import read_responses
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import bonuses, marts, orders
from tiffin.streaming.runner import DEFAULT_CHECKPOINT

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

_MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "bonus-lines": bonuses.BONUS_LINES_STREAM,
    "bonus-windows": bonuses.WINDOW_TOTALS_STREAM,
    "order-bonus-matches": bonuses.MATCHES_STREAM,
    "orders": orders.CURRENT_ORDERS_STREAM,
    "stuck-orders": orders.STUCK_ORDERS_STREAM,
    "restaurant-history": orders.NAME_HISTORY_STREAM,
}
_STREAM_FACTORIES = {
    "ledger": marts.ledger_stream,
    "settlement": marts.settlement_stream,
}

_LIVE_TABLES = (*bonuses.LIVE_TABLES, *orders.LIVE_TABLES, *marts.LIVE_TABLES)
_TABLES = ALL_TABLES | {table.name: table for table in _LIVE_TABLES}


def run(spark: SparkSession, options: Options) -> None:
    """Bring all four layers up to date with the sources."""
    sources = Sources.from_folder(spark, options.sources)
    schedule.run_warehouse(
        _open_warehouse(spark, options), sources, options.upsert_marts
    )


def stage(spark: SparkSession, options: Options) -> None:
    """Run the staging layer alone."""
    schedule.run_staging(
        _open_warehouse(spark, options), Sources.from_folder(spark, options.sources)
    )


def layer(spark: SparkSession, options: Options) -> None:
    """Run one later layer alone, on what the earlier ones have published."""
    warehouse = _open_warehouse(spark, options)
    if options.name == "ods":
        schedule.run_operational(warehouse)
    elif options.name == "dds":
        schedule.run_dimensional(warehouse)
    else:
        schedule.run_marts(warehouse, options.upsert_marts)


def pages(spark: SparkSession, options: Options) -> int:
    """Carry a landed full pull of the delivery API to the courier ledger."""
    if options.only_complete:
        walks = check_pagination_completeness(read_responses(spark, options.landing))
        incomplete = walks.where("NOT is_complete")
        if not incomplete.isEmpty():
            _write_or_show(incomplete)
            return 1
    schedule.run_page_pull(_open_warehouse(spark, options), options.landing)
    return 0


def gate(spark: SparkSession, options: Options) -> int:
    """Rebuild the courier ledger, but publish it only if it breaks no constraint."""
    return (
        0 if ledger.rebuild_ledger(_open_warehouse(spark, options), strict=True) else 1
    )


def backfill(spark: SparkSession, options: Options) -> None:
    """Recompute one month of the settlement report."""
    warehouse = _open_warehouse(spark, options)
    settlement.backfill_month(
        warehouse, settlement.build_report_from_warehouse(warehouse), options.month
    )


def summary(spark: SparkSession, options: Options) -> None:
    """Rebuild the order summary from the published dimensions and facts."""
    rebuild_order_summary(_open_warehouse(spark, options))


def stream(spark: SparkSession, options: Options) -> None:
    """Keep one live table current from arriving files."""
    if options.name in _STREAMS:
        chosen = _STREAMS[options.name]
    else:
        chosen = _STREAM_FACTORIES[options.name](
            Sources.from_folder(spark, options.sources)
        )
    warehouse = _open_warehouse(spark, options)
    chosen.start(
        warehouse, options.landing, options.every, options.checkpoint
    ).awaitTermination()
    record_settings(warehouse, "dds")


def status(spark: SparkSession, options: Options) -> None:
    """Show each table's version and load state, and the control totals."""
    warehouse = _open_warehouse(spark, options)
    for name in _list_top_level_tables():
        snapshot = warehouse.snapshot(_TABLES[name])
        print(f"{name}: version {snapshot.version} {snapshot.state or ''}")
    _write_or_show(compute_control_totals(warehouse).orderBy("job"))


def check(spark: SparkSession, options: Options) -> int:
    """Check keys, required columns and links of the published tables."""
    findings = materialize(check_integrity(_open_warehouse(spark, options)))
    _write_or_show(findings)
    return 0 if findings.where("violations > 0").isEmpty() else 1


def account(spark: SparkSession, options: Options) -> int:
    """Account for every source row in audit_row_account, and show the lost ones."""
    warehouse = _open_warehouse(spark, options)
    if reconcile_rows(warehouse, Sources.from_folder(spark, options.sources)):
        return 0
    _write_or_show(warehouse.read(LOST_ROWS))
    return 1


def state(spark: SparkSession, options: Options) -> None:
    """Set or delete the cursor that one load resumes from."""
    set_settings(_open_warehouse(spark, options), options.key, options.set)


def rollback(spark: SparkSession, options: Options) -> None:
    """Return a table and its load state to an earlier version."""
    warehouse = _open_warehouse(spark, options)
    warehouse.roll_back(_TABLES[options.table], options.version)
    record_settings(warehouse)


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite a table as large files; with --keep, expire old versions and list unused folders."""
    warehouse = _open_warehouse(spark, options)
    table = _TABLES[options.table]
    warehouse.compact(
        table, *[owned for owned in _TABLES.values() if owned.owner == table]
    )
    if options.keep is not None:
        for unused in warehouse.expire(table, options.keep):
            print(unused)


def sql(spark: SparkSession, options: Options) -> None:
    """Run Spark SQL over the published tables, such as cdm_courier_ledger."""
    _open_warehouse(spark, options).create_views(_TABLES.values())
    register_pay_function(spark)
    _write_or_show(spark.sql(options.statement), options.output)


def report(spark: SparkSession, options: Options) -> None:
    """Run a report, audit, model or trial run on a folder of source tables."""
    _write_or_show(
        pkgutil.resolve_name(f"tiffin.{options.name}")(spark, options.sources),
        options.output,
    )


def month(text: str) -> date:
    """The first day of a month written ``YYYY-MM``."""
    return date.fromisoformat(f"{text}-01")


def parse_arguments(arguments: Sequence[str] | None = None) -> Options:
    """The chosen ``command`` and its options."""
    parser = argparse.ArgumentParser(
        prog="tiffin", description="A food-delivery warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return sub

    running = add(run, "warehouse", "sources")
    one_layer = add(layer, "warehouse")
    one_layer.add_argument("name", choices=["ods", "dds", "cdm"])
    for sub in (running, one_layer):
        sub.add_argument(
            "--upsert-marts",
            action="store_true",
            help="keep mart groups that have vanished",
        )
    for command in (stage, account):
        add(command, "warehouse", "sources")
    for command in (gate, summary, status, check):
        add(command, "warehouse")
    add(pages, "warehouse", "landing").add_argument(
        "--only-complete",
        action="store_true",
        help="refuse a pull in which a page is missing",
    )
    add(backfill, "warehouse").add_argument("month", type=month, help="YYYY-MM")

    sub = add(compact, "warehouse")
    sub.add_argument("table", choices=_list_top_level_tables(), metavar="table")
    sub.add_argument(
        "--keep", type=int, metavar="N", help="expire all but the newest N versions"
    )

    sub = add(state, "warehouse")
    sub.add_argument("key", choices=WORKFLOWS, metavar="workflow_key")
    change = sub.add_mutually_exclusive_group(required=True)
    change.add_argument(
        "--set", type=json.loads, metavar="JSON", help="the new settings"
    )
    change.add_argument(
        "--delete", action="store_true", help="load from the start again"
    )

    sub = add(rollback, "warehouse")
    sub.add_argument("table", choices=_list_top_level_tables(), metavar="table")
    sub.add_argument("version", type=int)

    sub = add(stream, "warehouse", "landing")
    sub.add_argument("name", choices=[*_STREAMS, *_STREAM_FACTORIES])
    sub.add_argument(
        "--sources", metavar="FOLDER", help="the tables that do not stream"
    )
    sub.add_argument("--every", help='keep running, say every "15 minutes"')
    sub.add_argument(
        "--checkpoint",
        default=DEFAULT_CHECKPOINT,
        help="a new name reads all landed files again",
    )

    querying = add(sql, "warehouse")
    reporting = add(report, "sources")
    querying.add_argument("statement")
    reporting.add_argument("name", help="such as reports.revenue.revenue_rollup")
    for sub in (querying, reporting):
        sub.add_argument(
            "--output", metavar="FOLDER", help="write all rows here as Parquet"
        )

    options = parser.parse_args(arguments)
    if (
        options.command is stream
        and options.name in _STREAM_FACTORIES
        and not options.sources
    ):
        parser.error(f"the {options.name} stream needs --sources")
    return options


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 1 if a gate or a check found violations."""
    options = parse_arguments(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    return options.command(build_session(), options) or 0


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _list_top_level_tables() -> list[str]:
    return [name for name, table in _TABLES.items() if table.owner is None]


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)
