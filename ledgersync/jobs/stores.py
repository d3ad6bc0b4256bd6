"""Multi-store sync in a single pass over the sources, with one cursor per store and feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ledgersync.functions.positions import is_after, unpack_position
from ledgersync.jobs.sync import with_end_date
from ledgersync.plans.feeds import FEEDS, SALES, Feed, prune_sources_to_window
from ledgersync.plans.scope import Scope
from ledgersync.sources.tables import Sources
from ledgersync.storage.ledger import (
    CURSORS,
    Ledger,
    TrackingMode,
    compute_high_water_marks,
)

# Maximum number of store IDs in the pushdown filter. Above this, filtering relies on the join.
MAX_STORES_IN_FILTER = 1000


def sync_stores(
    sources: Sources, scope: Scope, ledger: Ledger, until: int | None = None
) -> DataFrame:
    """Load each store's new rows and return the newly committed cursors with their row counts.

    A store with no cursor gets a full load, and a store with no new rows keeps its cursor.
    Commits and ``until`` behave as in `jobs.sync.sync`.
    """
    ledger.expect(TrackingMode.STORE_CURSORS, scope)
    resolved_scope = scope.resolve(sources)
    prior_folders = set(ledger.tables.folders(CURSORS))
    for feed in FEEDS:
        cursors = ledger.current_cursors().filter(feed.owns_row()).drop("feed")
        rows = _pending_rows(feed, sources, resolved_scope, cursors, until)
        if written := ledger.write_batch(rows, "sync"):
            new_cursors = compute_high_water_marks(
                ledger.read_batch(written), "feed", "store_id", "batch"
            )
            ledger.commit_batch(
                written, TrackingMode.STORE_CURSORS, new_cursors, scope=scope
            )
    return ledger.tables.read(
        CURSORS, sorted(set(ledger.tables.folders(CURSORS)) - prior_folders)
    )


def _pending_rows(
    feed: Feed, sources: Sources, scope: Scope, cursors: DataFrame, until: int | None
) -> DataFrame:
    """Return the feed rows after each store's cursor.

    Events are joined to the cursors first so that only new events reach the feed's joins.
    """
    cursor_days = cursors.select("store_id", "cursor.date_key").take(
        MAX_STORES_IN_FILTER + 1
    )
    events = sources[feed.event_table].filter(
        _cursor_pushdown_filter(dict(cursor_days))
    )
    events = events.join(cursors.drop("batch"), "store_id", "left")
    sources = sources.replace(**{feed.event_table: events})
    window_filter = with_end_date(is_after(unpack_position(col("cursor"))), until)
    if feed is SALES and cursor_days:
        sources = prune_sources_to_window(sources, scope, window_filter)
    rows = feed.extract(sources, scope, window_filter).join(
        cursors.drop("cursor"), "store_id", "left"
    )
    return rows.withColumn("batch", coalesce("batch", lit(0)) + 1)


def _cursor_pushdown_filter(cursor_days: dict[int, int]) -> Column:
    """Build a literal predicate so scans skip dates before the oldest cursor for tracked stores."""
    if not 0 < len(cursor_days) <= MAX_STORES_IN_FILTER:
        return lit(True)
    has_cursor = col("store_id").isin(list(cursor_days))
    return (col("date_key") >= min(cursor_days.values())) | ~has_cursor
