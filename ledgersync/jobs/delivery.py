"""Keep a folder of CSV files in sync with the ledger, and export the changes made by a repair.

Both use only the diff between two ledger versions and depend on no in-memory job state, so an
interrupted delivery is always completed by the next one.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, when

from ledgersync.jobs import sheets
from ledgersync.jobs.sync import FeedRun, sync
from ledgersync.plans.feeds import FEED_SCHEMA, FEEDS, SHEET_SCHEMA, Feed, union_all
from ledgersync.plans.scope import Scope
from ledgersync.sources.tables import Sources
from ledgersync.storage.files import Folder
from ledgersync.storage.ledger import Ledger
from ledgersync.storage.scratch import materialize
from ledgersync.storage.tables import TableSet

ADDED, WITHDRAWN = "added", "withdrawn"
CORRECTION_COLUMNS = ("feed", "change")


def diff_feed_rows(
    old: Ledger, new: Ledger, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return changed feed rows, duplicates included, with ``change`` set to `ADDED` or `WITHDRAWN`.

    Rows are compared as they appear in the sheet, so rows that a repair or compaction rewrote
    unchanged cancel out. Only folders present in just one of the versions are read, and the
    comparison is skipped entirely for append-only changes.
    """
    feed_filter = col("feed").isin([feed.name for feed in feeds])
    removed, added = old.rows_stored_apart_from(new), new.rows_stored_apart_from(old)
    added = new.read_batch([]) if added is None else added
    if removed is None:
        return added.filter(feed_filter).select(
            "feed", lit(ADDED).alias("change"), *FEED_SCHEMA
        )
    signed = union_all(
        df.withColumn("sign", lit(s)) for df, s in ((removed, -1), (added, 1))
    )
    net_counts = (
        signed.filter(feed_filter)
        .fillna("")
        .groupBy("feed", *SHEET_SCHEMA)
        .agg(
            F.min("date_key").alias("date_key"),
            F.sum("sign").cast("int").alias("balance"),
        )
    )
    change_type = when(col("balance") > 0, ADDED).otherwise(WITHDRAWN)
    change_col = explode(array_repeat(change_type, F.abs("balance"))).alias("change")
    return materialize(net_counts.select("feed", change_col, *FEED_SCHEMA), "changes")


def export_corrections(
    ledger: Ledger, from_version: int, to_version: int, path: str
) -> DataFrame:
    """Export the diff between two versions to a folder under ``path`` and return its records.

    The ``feed`` and ``change`` columns precede the sheet columns. The folder is named after the
    versions and created atomically, so reruns are idempotent. An empty diff creates no folder.
    """
    target = Folder(ledger.spark, path)
    name = f"{from_version:010d}-{to_version:010d}"
    if not target.glob(name):
        changes = diff_feed_rows(ledger.as_of(from_version), ledger.as_of(to_version))
        export = partial(sheets.export_sheet, changes, leading=CORRECTION_COLUMNS)
        target.create_folder(name, export)
    output_paths = [f"{target.path}/{folder}" for folder in target.glob(name)]
    return sheets.read_exported(ledger.spark, output_paths, CORRECTION_COLUMNS)


class Sheet:
    """The deliveries of one ledger under ``path``. Each is immutable once published::

        path/<feed>-<from version>-<to version>/added/part-*.csv
        path/<feed>-<from version>-<to version>/withdrawn/part-*.csv

    Rows are only withdrawn by a repair, a rewind or a scope change. The added records minus the
    withdrawn records equal the ledger's rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = sheets.ROWS_PER_FILE
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rows_per_file = rows_per_file
        self._progress = TableSet(spark, f"{path}/_progress")

    def deliveries(self) -> list[str]:
        return [name for feed in FEEDS for name in self._folder.glob(f"{feed.name}-*")]

    def records(
        self, change: str = ADDED, deliveries: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the added or withdrawn records of the given deliveries (default: all)."""
        names = self.deliveries() if deliveries is None else deliveries
        folders = (
            folder for name in names for folder in self._folder.glob(f"{name}/{change}")
        )
        return sheets.read_exported(
            self._spark, [f"{self._folder.path}/{f}" for f in folders]
        )

    def deliver(self, ledger: Ledger) -> None:
        """Write each feed's pending changes, checkpointing progress only after the write."""
        version = ledger.tables.version
        for feed in FEEDS:
            checkpoint = delivered_version = self._progress.notes.get(feed.name, 0)
            # A previous run may have stopped after publishing a delivery but before checkpointing.
            while unrecorded := self._folder.glob(
                f"{feed.name}-{delivered_version:010d}-*"
            ):
                delivered_version = int(unrecorded[0].rpartition("-")[2])
            if delivered_version > version:
                raise ValueError("the sheet is ahead of this ledger")
            if delivered_version < version:
                changes = diff_feed_rows(
                    ledger.as_of(delivered_version), ledger, [feed]
                )
                name = f"{feed.name}-{delivered_version:010d}-{version:010d}"
                self._folder.create_folder(name, partial(self.write_changes, changes))
            if checkpoint < version:
                self.save_progress(feed, version)

    def write_changes(self, changes: DataFrame, path: str) -> None:
        for change in (ADDED, WITHDRAWN):
            rows = changes.filter(col("change") == change)
            sheets.export_sheet(rows, f"{path}/{change}", self._rows_per_file)

    def save_progress(self, feed: Feed, version: int) -> None:
        self._progress.commit(notes={feed.name: version})


def sync_to_sheet(
    sources: Sources,
    scope: Scope,
    ledger: Ledger,
    sheet: Sheet,
    until: int | None = None,
) -> list[FeedRun]:
    """Run the nightly job: `sync` both feeds, then deliver all pending changes to the sheet."""
    runs = sync(sources, scope, ledger, until)
    sheet.deliver(ledger)
    return runs
