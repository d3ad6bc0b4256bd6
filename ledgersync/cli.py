"""The command line: ``python -m ledgersync COMMAND --help``."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgersync.audits import queries as audit_queries
from ledgersync.audits.delivery import control_totals
from ledgersync.functions.columns import matches_filters
from ledgersync.functions.dates import date_to_key, month_label
from ledgersync.functions.positions import Position
from ledgersync.jobs import queries as job_queries
from ledgersync.jobs import sheets
from ledgersync.jobs.backfill import BACKFILL, merge_backfill, repair
from ledgersync.jobs.compaction import compact
from ledgersync.jobs.delivery import (
    ADDED,
    Sheet,
    diff_feed_rows,
    export_corrections,
    sync_to_sheet,
)
from ledgersync.jobs.run import Mode, run
from ledgersync.jobs.scope_change import change_scope
from ledgersync.jobs.stores import sync_stores
from ledgersync.jobs.sync import rewind, run_report, sync
from ledgersync.models import queries as model_queries
from ledgersync.plans import queries as feed_queries
from ledgersync.plans import steps
from ledgersync.plans.facts import (
    build_facts,
    read_facts,
    refresh_facts,
    restate_facts,
    save_facts,
)
from ledgersync.plans.feeds import FEEDS
from ledgersync.plans.scope import HOME_STORE, Scope, between_days
from ledgersync.reports import clients, products, sales
from ledgersync.reports import queries as report_queries
from ledgersync.session import build_session
from ledgersync.sources import queries as source_queries
from ledgersync.sources.cursors import read_cursor_file
from ledgersync.sources.database import (
    POINT_OF_SALE_LAYOUT,
    Database,
    from_database,
    read_layout,
)
from ledgersync.sources.quarantine import quarantine
from ledgersync.sources.revisions import revised, get_revised_transactions
from ledgersync.sources.snapshot import read_snapshot, take_snapshot
from ledgersync.sources.tables import Sources, from_parquet
from ledgersync.storage.ledger import BATCHES, CURSORS, MONTHS, Ledger
from ledgersync.storage.tables import TableSet
from ledgersync.streaming import headers, invoices, stores, visits
from ledgersync.streaming.ledger import COMPACTION_THRESHOLD, stream_feed
from ledgersync.streaming.runner import (
    StreamOptions,
    await_queries,
    read_parquet_stream,
)

log = logging.getLogger(__name__)

# JDBC options and the environment variables that hold them, out of sight of the process list.
_CREDENTIALS = {"user": "LEDGERSYNC_DB_USER", "password": "LEDGERSYNC_DB_PASSWORD"}

_FEEDS = {feed.name: feed for feed in FEEDS}
_QUERY_MODULES = (
    feed_queries,
    steps,
    source_queries,
    job_queries,
    audit_queries,
    report_queries,
    model_queries,
)
_FACT_REPORTS = {
    "order_totals": sales.order_totals,
    "daily_net_sales": sales.daily_net_sales,
    "category_rollup": sales.category_rollup,
    "audit_sample": sales.audit_sample,
    "top_products": products.top_products,
    "product_return_rates": products.return_rates,
    "rolling_product_sales": products.rolling_sales,
    "monthly_quantity_pivot": products.monthly_quantities,
    "client_statement": clients.statements,
    "client_abc": clients.abc_classes,
    "client_rfm": lambda facts: clients.compute_rfm_scores(facts, date.today()),
    "client_cohorts": clients.cohorts,
}
# Each table that a stream can keep current: its job, and the tables that the job reads.
_TRACKERS = {
    "distinct-headers": (headers.stream_distinct_headers, ["sale_header"]),
    "store-cursors": (stores.stream_store_cursors, ["sale_header"]),
    "store-traffic": (stores.stream_store_traffic, ["sale_header"]),
    "daily-movements": (stores.stream_daily_movements, ["movement"]),
    "visits": (visits.stream_visits, ["sale_header"]),
    "return-matches": (invoices.stream_return_matches, ["movement", "return_invoice"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgersync").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show(50, truncate=False)


def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the new sales and returns to the ledger and move the cursors."""
    sources, scope = _load_sources_and_scope(spark, args)
    if args.quarantine:
        sources = quarantine(sources, TableSet(spark, args.quarantine))
    ledger = Ledger(spark, args.ledger)
    sheet = Sheet(spark, args.sheet) if args.sheet else None
    if args.all_stores:
        saved = sync_stores(sources, scope, ledger, args.until)
        if sheet:
            sheet.deliver(ledger)
        return saved
    job = partial(sync_to_sheet, sheet=sheet) if sheet else sync
    return run_report(spark, job(sources, scope, ledger, until=args.until))


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Bring a sheet up to date with the ledger, for example after a repair or beside a stream."""
    Sheet(spark, args.sheet).deliver(Ledger(spark, args.ledger))


def _rewind(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set one feed's cursor back and withdraw its rows from there on, for the next sync to take."""
    ledger = Ledger(spark, args.ledger)
    if not rewind(
        ledger, _FEEDS[args.feed], Position(args.day, args.time, args.invoice)
    ):
        log.info("the cursor has not passed that position")
    return ledger.current_cursors().orderBy("feed")


def _change_scope(spark: SparkSession, args: Namespace) -> None:
    """Move the ledger to other products: withdraw those that leave, and load those that join."""
    if not change_scope(
        *_load_sources_and_scope(spark, args), Ledger(spark, args.ledger)
    ):
        log.info("the ledger has this selection already")


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract a range of days to a folder of its own, without the cursors."""
    sources, scope = _load_sources_and_scope(spark, args)
    report = run(spark, sources, scope, args.out, Mode.BACKFILL, *args.days)
    if args.sheet:
        sheets.export_sheet(TableSet(spark, args.out).read(BACKFILL), args.sheet)
    return report


def _repair(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Bring the ledger in line with the source, on the given days or wherever they differ."""
    sources, scope = _load_sources_and_scope(spark, args)
    ledger = Ledger(spark, args.ledger)
    log.info("repairing version %d", ledger.tables.version)
    if args.days:
        return merge_backfill(sources, scope, ledger, between_days(*args.days))
    return repair(sources, scope, ledger).orderBy("feed", "date_key")


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold the ledger's batches into months and show the control totals."""
    ledger = Ledger(spark, args.ledger)
    compact(ledger)
    return control_totals(ledger.rows()).orderBy("feed", "month")


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the ledger's cursors, and log its version and the folders that it no longer uses."""
    ledger = Ledger(spark, args.ledger)
    log.info("version %d", ledger.tables.version)
    for table in (BATCHES, MONTHS, CURSORS):
        for folder in ledger.tables.unused_folders(table):
            log.info("unused: %s", folder)
    return ledger.current_cursors().orderBy("feed", "store_id")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write ledger rows as spreadsheet-ready CSV files."""
    ledger = Ledger(spark, args.ledger)
    if args.after_version is None:
        rows = ledger.rows(args.feed, args.month)
    else:
        rows = diff_feed_rows(ledger.as_of(args.after_version), ledger)
        wanted = matches_filters(change=ADDED, feed=args.feed, month=args.month)
        rows = rows.withColumn("month", month_label("col_date")).filter(wanted)
    written = sheets.export_sheet(rows, args.out, args.rows_per_file)
    log.info(
        "%s up to version %d",
        "exported" if written else "nothing",
        ledger.tables.version,
    )


def _corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the rows added and withdrawn between two versions of the ledger as CSV files."""
    ledger = Ledger(spark, args.ledger, args.to_version)
    written = export_corrections(
        ledger, args.after_version, ledger.tables.version, args.out
    )
    return written.groupBy("feed", "change").count()


def _import_sheet(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load exported CSV files into a typed table and a quarantine."""
    cells = sheets.read_cells(spark, args.sheet)
    return (
        sheets.import_sheet(cells, TableSet(spark, args.out))
        .groupBy("accepted")
        .count()
    )


def _adopt_cursors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start a new ledger at the positions in a JSON cursor file."""
    ledger = Ledger(spark, args.ledger)
    ledger.adopt_cursors(read_cursor_file(spark, args.file))
    return ledger.current_cursors()


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Store a copy of the source tables for later runs to work from."""
    take_snapshot(_sources(spark, args), TableSet(spark, args.out))


def _facts(spark: SparkSession, args: Namespace) -> None:
    """Store the chain-wide facts: all of them, the recent months or the revised transactions."""
    sources = _sources(spark, args)
    tables = TableSet(spark, args.out)
    if args.since:
        refresh_facts(sources, tables, args.since)
    elif args.restate:
        current = sources if args.revised else revised(sources)
        restate_facts(current, tables, get_revised_transactions(sources))
    else:
        save_facts(build_facts(sources), tables)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write a report from stored facts, which spares it the joins of the source tables."""
    facts = read_facts(TableSet(spark, args.facts), month=args.month)
    _FACT_REPORTS[args.name](facts).write.parquet(args.out)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a ledger current from headers and movements that arrive as files."""
    _, scope = _load_sources_and_scope(spark, args)
    ledger = Ledger(spark, args.ledger)
    options = StreamOptions(args.interval)
    open_sources = partial(_sources, spark, args)
    started = []
    for feed in FEEDS:
        events = _read_input_stream(spark, args, feed.event_table)
        started.append(
            stream_feed(
                feed, events, open_sources, scope, ledger, options, args.compact_after
            )
        )
    await_queries(*started)


def _track(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the streaming tables current from arriving files."""
    job, tables = _TRACKERS[args.table]
    streams = (_read_input_stream(spark, args, table) for table in tables)
    await_queries(
        job(*streams, TableSet(spark, args.out), StreamOptions(args.interval))
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made feed, audit, report or model, and show it or write it as Parquet."""
    result = discover_queries()[args.name](spark, args.source)
    if args.out is None:
        return result
    result.write.parquet(args.out)
    return None


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_input_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return read_parquet_stream(
        spark, table, f"{args.inbox}/{table}", args.files_per_batch
    )


def _sources(spark: SparkSession, args: Namespace) -> Sources:
    tables = _read_source_tables(spark, args)
    return revised(tables) if args.revised else tables


def _read_source_tables(spark: SparkSession, args: Namespace) -> Sources:
    if args.snapshot:
        return read_snapshot(TableSet(spark, args.snapshot))
    if args.source:
        return from_parquet(spark, args.source, verify=True)
    secrets = {
        key: os.environ[name]
        for key, name in _CREDENTIALS.items()
        if name in os.environ
    }
    layout = (
        read_layout(args.layout.read_text("utf-8"))
        if args.layout
        else POINT_OF_SALE_LAYOUT
    )
    return from_database(
        spark, Database(args.jdbc_url, secrets, layout, args.connections)
    )


def _load_sources_and_scope(
    spark: SparkSession, args: Namespace
) -> tuple[Sources, Scope]:
    listed = (
        spark.read.parquet(args.product_table) if args.product_table else args.products
    )
    store = None if args.all_stores else args.store
    return _sources(spark, args), Scope(store, listed, args.categories)


def _day(text: str) -> int:
    return date_to_key(date.fromisoformat(text))


def _build_parser() -> ArgumentParser:
    source, scope, ledger, out, inbox = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--source", help="folder with one <table>.parquet per source table"
    )
    origin.add_argument("--snapshot", help="folder that the snapshot command wrote")
    origin.add_argument(
        "--jdbc-url", help=f"needs {' and '.join(_CREDENTIALS.values())}"
    )
    source.add_argument(
        "--connections", type=int, default=8, help="per table of the database"
    )
    source.add_argument(
        "--layout", type=Path, help="JSON file with the names in the database"
    )
    source.add_argument(
        "--revised", action="store_true", help="apply the revision tables"
    )
    which_stores = scope.add_mutually_exclusive_group()
    which_stores.add_argument("--store", type=int, default=HOME_STORE)
    which_stores.add_argument("--all-stores", action="store_true")
    which_products = scope.add_mutually_exclusive_group()
    which_products.add_argument(
        "--products", type=int, nargs="+", help="numbers; default: all"
    )
    which_products.add_argument(
        "--product-table", help="Parquet table with a product_no column"
    )
    scope.add_argument(
        "--categories", type=int, nargs="+", help="category ids; default: all"
    )
    ledger.add_argument("--ledger", required=True, help="the ledger's folder")
    out.add_argument("--out", required=True, help="folder to write to")
    inbox.add_argument(
        "--inbox", required=True, help="folder with a subfolder per arriving table"
    )
    inbox.add_argument(
        "--interval", help="such as '5 minutes'; default: stop when caught up"
    )
    inbox.add_argument(
        "--files-per-batch", type=int, default=1000, help="cuts up a backlog"
    )
    days = {"type": _day, "nargs": 2, "metavar": ("FIRST", "LAST")}

    parser = ArgumentParser(prog="ledgersync")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        purpose = handler.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(command=handler)
        return added

    nightly = command(_sync, source, scope, ledger)
    nightly.add_argument(
        "--until", type=_day, help="the last day to take, such as 2026-01-31"
    )
    nightly.add_argument(
        "--sheet", help="also keep this folder of CSV files up to date"
    )
    nightly.add_argument(
        "--quarantine", help="first set faulty rows aside in this folder"
    )
    command(_deliver, ledger).add_argument(
        "--sheet", required=True, help="the folder of CSV files"
    )
    set_back = command(_rewind, ledger)
    set_back.add_argument("--feed", required=True, choices=_FEEDS)
    set_back.add_argument("--day", required=True, type=_day, help="such as 2026-01-15")
    set_back.add_argument("--time", type=int, default=0, help="seconds since midnight")
    set_back.add_argument("--invoice", type=int, default=0)
    command(_change_scope, source, scope, ledger)
    backfill = command(_backfill, source, scope, out)
    backfill.add_argument("--days", required=True, **days)
    backfill.add_argument("--sheet", help="also write CSV files to this new folder")
    command(_repair, source, scope, ledger).add_argument("--days", **days)
    command(_compact, ledger)
    command(_status, ledger)
    export = command(_export, ledger, out)
    export.add_argument("--feed", choices=_FEEDS)
    export.add_argument("--month", help="such as 2026-01")
    export.add_argument(
        "--after-version", type=int, help="only what syncs and repairs added since"
    )
    export.add_argument("--rows-per-file", type=int, default=sheets.ROWS_PER_FILE)
    corrections = command(_corrections, ledger, out)
    corrections.add_argument("--after-version", type=int, required=True)
    corrections.add_argument("--to-version", type=int, help="default: the latest")
    command(_import_sheet, out).add_argument(
        "--sheet", required=True, help="CSV file or folder"
    )
    command(_adopt_cursors, ledger).add_argument("--file", required=True)
    command(_snapshot, source, out)
    facts = command(_facts, source, out).add_mutually_exclusive_group()
    facts.add_argument(
        "--restate", action="store_true", help="only the revised transactions"
    )
    facts.add_argument(
        "--since", type=date.fromisoformat, help="rebuild from this day's month on"
    )
    report = command(_report, out)
    report.add_argument("name", choices=_FACT_REPORTS)
    report.add_argument(
        "--facts", required=True, help="folder that the facts command wrote"
    )
    report.add_argument("--month", help="such as 2026-01; default: all")
    stream = command(_stream, source, scope, ledger, inbox)
    stream.add_argument(
        "--compact-after",
        type=int,
        default=COMPACTION_THRESHOLD,
        help="so many batches",
    )
    command(_track, inbox, out).add_argument("table", choices=_TRACKERS)
    query = command(_query)
    names = sorted(discover_queries())
    query.add_argument("name", choices=names, metavar="NAME", help=", ".join(names))
    query.add_argument("--source", required=True, help="folder of Parquet tables")
    query.add_argument(
        "--out", help="new folder for the result; default: show the first rows"
    )
    return parser
