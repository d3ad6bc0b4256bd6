"""Compact the ledger's appended batches into one partition per feed and month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersync.audits.delivery import control_totals
from ledgersync.functions.dates import month_label
from ledgersync.functions.positions import FEED_KEY
from ledgersync.storage.ledger import BATCHES, CURSORS, MONTHS, Ledger
from ledgersync.storage.tables import repartition_for_write


def compact(ledger: Ledger, min_batches: int = 1) -> None:
    """Rewrite batches into monthly partitions and commit if the control totals match.

    Only affected months are rewritten. Files are sorted by store and position to enable data
    skipping. The cursor history is consolidated into one folder with its contents unchanged.
    This is a no-op with fewer than ``min_batches`` batches. Streams may append to ``ledger``
    concurrently.
    """
    with ledger.rewriting:
        if len(batch_folders := ledger.tables.folders(BATCHES)) >= max(min_batches, 1):
            _compact_batches(ledger, batch_folders)


def _compact_batches(ledger: Ledger, batch_folders: list[str]) -> None:
    tables = ledger.tables
    batch_df = tables.read(BATCHES, batch_folders).withColumn(
        "month", month_label("col_date")
    )
    affected_folders = tables.folders_sharing_partitions(MONTHS, batch_df)
    df = batch_df.unionByName(tables.read(MONTHS, affected_folders))
    sort_cols = [*MONTHS.partition_by, "store_id", *FEED_KEY]
    new_folders = tables.write(
        MONTHS, repartition_for_write(MONTHS, df).sortWithinPartitions(*sort_cols)
    )
    _check_totals(df, tables.read(MONTHS, new_folders))

    to_add = new_folders
    to_drop = batch_folders + affected_folders
    if len(cursor_folders := tables.folders(CURSORS)) > 1:
        to_add += tables.write(
            CURSORS, repartition_for_write(CURSORS, ledger.cursor_history())
        )
        to_drop += cursor_folders
    tables.commit(to_add, to_drop)


def _check_totals(before: DataFrame, after: DataFrame) -> None:
    totals = control_totals(before).unionByName(control_totals(after))
    mismatches = totals.groupBy(*totals.columns).count().filter(col("count") == 1)
    if mismatch := mismatches.first():
        raise RuntimeError(
            f"compaction would change the {mismatch.feed} of {mismatch.month}"
        )
