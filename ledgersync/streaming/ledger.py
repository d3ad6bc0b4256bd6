"""Streaming file ingestion into the ledger. No cursor is applied, so late rows are included."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ledgersync.jobs.compaction import compact
from ledgersync.plans.feeds import SALES, Feed, prune_sources_to_window
from ledgersync.plans.scope import Scope
from ledgersync.sources.tables import Sources
from ledgersync.storage.ledger import Ledger, TrackingMode
from ledgersync.streaming.runner import RUN_ONCE, StreamOptions, start_stream

COMPACTION_THRESHOLD = 200


def stream_feed(
    feed: Feed,
    events: DataFrame,
    load_sources: Callable[[], Sources],
    scope: Scope,
    ledger: Ledger,
    options: StreamOptions = RUN_ONCE,
    compaction_threshold: int = COMPACTION_THRESHOLD,
) -> StreamingQuery:
    """Append the feed's rows for each batch of ``events``, a stream of its headers or movements.

    The other source tables are reloaded for every batch. Lines, prices, invoices and clients must
    land before the event that references them. Both feeds may write to one `Ledger` concurrently.
    After ``compaction_threshold`` batches, the stream compacts them into monthly partitions.
    """
    ledger.expect(TrackingMode.FILES)

    def process_batch(batch_df: DataFrame, batch_id: int, metadata: Mapping) -> None:
        sources = load_sources().replace(**{feed.event_table: batch_df})
        if feed is SALES:
            sources = prune_sources_to_window(sources, scope, lit(True))
        feed_df = feed.extract(sources, scope).withColumn("batch", lit(batch_id + 1))
        ledger.commit_batch(
            ledger.write_batch(feed_df, "stream"), TrackingMode.FILES, notes=metadata
        )
        compact(ledger, compaction_threshold)

    return start_stream(
        events.filter(scope.in_store()),
        feed.name,
        ledger.tables,
        process_batch,
        options,
    )
