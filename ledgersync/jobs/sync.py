"""Incremental sync: append the rows after each feed's cursor, then advance the cursor.

A feed's rows are written first. The new cursor is then computed from the written files, never from
the source, which may have changed in the meantime. Rows and cursor are committed atomically, so a
run that fails at any point is safe to retry.

Late-arriving rows at or before the cursor are never delivered. `audits.delivery` detects them, and
`jobs.backfill` or a `rewind` recovers them.
"""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgersync.functions.columns import Schema
from ledgersync.functions.positions import FEED_KEY, ORIGIN, Position, is_after
from ledgersync.plans.feeds import FEEDS, SALES, Feed, prune_sources_to_window
from ledgersync.plans.scope import Scope
from ledgersync.sources.tables import Sources
from ledgersync.storage.frames import create_literal_df
from ledgersync.storage.ledger import (
    Cursor,
    Ledger,
    TrackingMode,
    compute_high_water_marks,
)

log = logging.getLogger(__name__)

REPORT_SCHEMA: Schema = {
    "feed": "string",
    "rows_delivered": "bigint",
    "batch": "bigint",
    "date_key": "int",
    "time_s": "int",
    "invoice_no": "bigint",
}


class FeedRun(NamedTuple):
    """Result of syncing one feed: the delivered row count and the resulting batch and cursor."""

    feed: str
    rows_delivered: int
    batch: int
    cursor: Position


def sync(
    sources: Sources,
    scope: Scope,
    ledger: Ledger,
    until: int | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> list[FeedRun]:
    """Load the new rows of each feed sequentially. A feed with no cursor gets a full load.

    ``until`` is the inclusive upper bound on the date key. Setting it to a closed business day
    prevents rows that are still being posted, or are mistakenly future-dated, from advancing the
    cursor. An error aborts the run, but feeds that already finished stay committed.
    """
    ledger.expect(TrackingMode.FEED_CURSORS, scope)
    resolved_scope = scope.resolve(sources)
    cursors = ledger.feed_cursors()
    runs = []
    for feed in feeds:
        cursor = cursors.get(feed.name, Cursor())
        rows = pending_rows(feed, sources, resolved_scope, cursor.position, until)
        written = ledger.write_batch(
            rows.withColumn("batch", lit(cursor.batch + 1)), "sync"
        )
        if written:
            runs.append(
                _commit(
                    ledger, feed, scope, cursor, ledger.read_batch(written), written
                )
            )
        else:
            runs.append(FeedRun(feed.name, 0, *cursor))
        log.info("%s: %d rows delivered, at batch %d and %s", *runs[-1])
    return runs


def pending_rows(
    feed: Feed,
    sources: Sources,
    scope: Scope,
    cursor: Position,
    until: int | None = None,
) -> DataFrame:
    """Return the rows that a sync from ``cursor`` would deliver."""
    window_filter = with_end_date(is_after(cursor), until)
    if feed is SALES and cursor != ORIGIN:
        sources = prune_sources_to_window(sources, scope, window_filter)
    return feed.extract(sources, scope, window_filter)


def advance_cursor(
    feed: Feed, sources: Sources, scope: Scope, ledger: Ledger
) -> FeedRun:
    """Advance a feed's cursor past its pending rows. Use when they were delivered out of band."""
    ledger.expect(TrackingMode.FEED_CURSORS, scope)
    cursor = ledger.feed_cursors().get(feed.name, Cursor())
    rows = pending_rows(feed, sources, scope, cursor.position)
    return _commit(ledger, feed, scope, cursor, rows, written=[])


def rewind(ledger: Ledger, feed: Feed, position: Position) -> bool:
    """Rewind a feed's cursor so that the next sync reloads everything after ``position``.

    The feed's rows after that position are withdrawn in the same commit to prevent duplicates.
    Previous cursors remain in the history. Returns False and changes nothing unless ``position``
    is before the current cursor, since moving a cursor forward would skip rows.
    """
    ledger.expect(TrackingMode.FEED_CURSORS)
    cursor = ledger.feed_cursors().get(feed.name, Cursor())
    if position >= cursor.position:
        return False
    should_remove = feed.owns_row() & is_after(position, FEED_KEY)
    rewound_cursor = _cursor_row(
        ledger, FeedRun(feed.name, 0, cursor.batch + 1, position)
    )
    ledger.replace_rows(
        lambda df: df.withColumn("goes", should_remove), cursors=rewound_cursor
    )
    return True


def run_report(spark: SparkSession, runs: Iterable[FeedRun]) -> DataFrame:
    rows = ((run.feed, run.rows_delivered, run.batch, *run.cursor) for run in runs)
    return create_literal_df(spark, rows, REPORT_SCHEMA)


def with_end_date(window_filter: Column, until: int | None) -> Column:
    return (
        window_filter if until is None else window_filter & (col("date_key") <= until)
    )


def _commit(
    ledger: Ledger,
    feed: Feed,
    scope: Scope,
    previous: Cursor,
    rows: DataFrame,
    written: list[str],
) -> FeedRun:
    row_count, *high_water_mark = compute_high_water_marks(rows).first()
    if row_count == 0:
        return FeedRun(feed.name, 0, *previous)
    run = FeedRun(feed.name, row_count, previous.batch + 1, Position(*high_water_mark))
    ledger.commit_batch(
        written, TrackingMode.FEED_CURSORS, _cursor_row(ledger, run), scope=scope
    )
    return run


def _cursor_row(ledger: Ledger, run: FeedRun) -> DataFrame:
    return run_report(ledger.spark, [run]).withColumn("store_id", lit(None))
