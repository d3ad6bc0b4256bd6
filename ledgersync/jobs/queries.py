"""Sandboxed runs of the jobs against a folder of Parquet tables.

Each function runs the real job for the home store and the listed products, writes to a new scratch
location and returns the stored output. Live ledgers are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgersync.functions.positions import FEED_KEY, SOURCE_KEY, Position
from ledgersync.jobs import sheets, sync
from ledgersync.jobs.backfill import BACKFILL
from ledgersync.jobs.run import Mode, run
from ledgersync.plans.facts import build_facts, read_facts, restate_facts, save_facts
from ledgersync.plans.feeds import FEED_SCHEMA, FEEDS, RETURNS, union_all
from ledgersync.plans.queries import union_feeds
from ledgersync.plans.scope import BACKFILL_DAYS, listed_products_scope
from ledgersync.reports.sales import compare_fact_versions
from ledgersync.sources.revisions import revised, get_revised_transactions
from ledgersync.sources.tables import from_parquet
from ledgersync.storage.ledger import BATCHES, Cursor, Ledger, compute_high_water_marks
from ledgersync.storage.scratch import materialize, scratch_path
from ledgersync.storage.tables import TableSet

# Inclusive end date of each run in a staged load; None means no upper bound.
STAGE_CUTOFFS = (20251231, 20260131, None, None)


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync once from the cursors in ``sync_cursor`` and return the ledger rows."""
    sources = from_parquet(spark, folder)
    root = scratch_path(spark, "ledger")
    Ledger(spark, root).adopt_cursors(sources["sync_cursor"])
    run(spark, sources, listed_products_scope(sources), root)
    return Ledger(spark, root).rows().select("feed", "batch", *FEED_SCHEMA)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full history with no prior state and return the run report."""
    sources = from_parquet(spark, folder)
    return run(
        spark, sources, listed_products_scope(sources), scratch_path(spark, "ledger")
    ).drop("batch")


def staged_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Load in several runs, each resuming from persisted state only, and return their reports."""
    sources = from_parquet(spark, folder)
    root = scratch_path(spark, "ledger")
    scope = listed_products_scope(sources)
    reports = (run(spark, sources, scope, root, last_day=day) for day in STAGE_CUTOFFS)
    return union_all(
        report.select(lit(run_no).alias("run"), "*")
        for run_no, report in enumerate(reports, 1)
    )


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sync once from ``sync_cursor`` and return each feed's delivered row count and new cursor."""
    sources = from_parquet(spark, folder)
    root = scratch_path(spark, "ledger")
    Ledger(spark, root).adopt_cursors(sources["sync_cursor"])
    return run(spark, sources, listed_products_scope(sources), root)


def append_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared ledger with each feed appended in two batches split at the first cutoff."""
    sources = from_parquet(spark, folder)
    ledger = Ledger(spark, scratch_path(spark, "ledger"))
    scope = listed_products_scope(sources)
    for until in (STAGE_CUTOFFS[0], None):
        sync.sync(sources, scope, ledger, until)
    return ledger.rows().select("feed", "batch", *FEED_SCHEMA)


def skip_empty_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Sync both feeds twice and report the stored state after each run. The second is a no-op."""
    sources = from_parquet(spark, folder)
    ledger = Ledger(spark, scratch_path(spark, "ledger"))
    scope = listed_products_scope(sources)
    reports = []
    for run_no in (1, 2):
        runs = sync.sync(sources, scope, ledger)
        state_cols = {
            "run": lit(run_no),
            "stored_batches": lit(len(ledger.tables.folders(BATCHES))),
            "commits": lit(ledger.tables.version),
        }
        report = sync.run_report(spark, runs).select("feed", "rows_delivered")
        reports.append(report.withColumns(state_cols))
    return union_all(reports)


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return both feeds for the standard backfill month, with refunds as positive amounts."""
    sources = from_parquet(spark, folder)
    root = scratch_path(spark, "backfill")
    run(
        spark,
        sources,
        listed_products_scope(sources),
        root,
        Mode.BACKFILL,
        *BACKFILL_DAYS,
    )
    return TableSet(spark, root).read(BACKFILL)


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and maximum position of each non-empty feed."""
    return compute_high_water_marks(union_feeds(spark, folder), "feed")


def cursor_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's initial cursor and pending row count for a ledger with no state."""
    cursors = Ledger(spark, scratch_path(spark, "ledger")).feed_cursors()
    return _backlog(
        spark, folder, [cursors.get(feed.name, Cursor()).position for feed in FEEDS]
    )


def cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of ``sync_cursor`` with the returns cursor advanced to the end of its feed."""
    sources = from_parquet(spark, folder)
    ledger = Ledger(spark, scratch_path(spark, "ledger"))
    ledger.adopt_cursors(sources["sync_cursor"])
    sync.advance_cursor(RETURNS, sources, listed_products_scope(sources), ledger)
    current = ledger.current_cursors().select(
        "feed", col("batch").alias("current_batch")
    )
    is_current = (col("batch") == col("current_batch")).alias("is_current")
    history = ledger.cursor_history().join(current, "feed")
    return history.select("feed", "batch", *SOURCE_KEY, is_current)


def ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export both feeds to CSV and read them back."""
    return _round_trip_export(union_feeds(spark, folder), sheets.ROWS_PER_FILE)


def export_with_header(spark: SparkSession, folder: str) -> DataFrame:
    """Export both feeds to small CSV files, each with a header, and read them back."""
    return _round_trip_export(union_feeds(spark, folder), rows_per_file=10_000)


def export_chunked(spark: SparkSession, folder: str) -> DataFrame:
    """Run a chunked export and read back the position and chunk of every feed row."""
    rows = materialize(union_feeds(spark, folder), "feeds")
    chunks = sheets.export_chunks(rows, scratch_path(spark, "chunks"))
    return chunks.select("position", "feed", "chunk", *FEED_KEY)


def blank_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sheet columns as strings, with nulls replaced by empty strings."""
    return sheets.as_cells(union_feeds(spark, folder))


def facts_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's monthly metrics in the stored facts before and after the revisions."""
    sources = from_parquet(spark, folder)
    tables = TableSet(spark, scratch_path(spark, "facts"))
    save_facts(build_facts(sources), tables)
    before = read_facts(tables)
    restate_facts(revised(sources), tables, get_revised_transactions(sources))
    return compare_fact_versions(before, read_facts(tables))


def _backlog(spark: SparkSession, folder: str, positions: list[Position]) -> DataFrame:
    sources = from_parquet(spark, folder)
    return union_all(
        sync.pending_rows(feed, sources, listed_products_scope(sources), position).agg(
            lit(feed.name).alias("feed"),
            *(
                lit(value).cast(sync.REPORT_SCHEMA[name]).alias(name)
                for name, value in position._asdict().items()
            ),
            count("*").alias("pending_rows"),
        )
        for feed, position in zip(FEEDS, positions)
    )


def _round_trip_export(rows: DataFrame, rows_per_file: int) -> DataFrame:
    spark = rows.sparkSession
    path = scratch_path(spark, "sheet")
    written = sheets.export_sheet(materialize(rows, "feeds"), path, rows_per_file)
    return sheets.read_exported(spark, [path] if written else [])
