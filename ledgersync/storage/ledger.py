"""The ledger: delivered feed rows and the cursors that track each feed's progress."""

from collections.abc import Callable, Mapping, Sequence
from enum import StrEnum
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from ledgersync.functions.columns import Schema, matches_filters
from ledgersync.functions.dates import month_label
from ledgersync.functions.positions import (
    FEED_KEY,
    ORIGIN,
    Position,
    position,
    unpack_position,
)
from ledgersync.plans.feeds import FEED_SCHEMA, union_all
from ledgersync.plans.scope import Scope
from ledgersync.sources.schemas import CONTROL_SCHEMAS
from ledgersync.storage.tables import Table, TableSet

# ``origin`` is the type of job that wrote the row; ``batch`` is null for backfilled rows.
ROW_SCHEMA: Schema = {
    "feed": "string",
    "batch": "bigint",
    **FEED_SCHEMA,
    "store_id": "bigint",
    "origin": "string",
}
BATCHES = Table("batches", ROW_SCHEMA, partition_by=("feed", "store_id"))
MONTHS = Table(
    "months", {**ROW_SCHEMA, "month": "string"}, partition_by=("feed", "month")
)
_ROW_TABLES = (BATCHES, MONTHS)
# One row per commit. ``store_id`` is null for feed-level cursors.
CURSORS = Table(
    "cursors",
    {
        **CONTROL_SCHEMAS["sync_cursor"],
        "store_id": "bigint",
        "rows_delivered": "bigint",
    },
)
# The product list of the ledger's scope, if it has one.
PRODUCTS = Table("products", CONTROL_SCHEMAS["listed_product"])


class TrackingMode(StrEnum):
    """How a ledger tracks ingestion progress. Mixing modes would deliver duplicate rows."""

    FEED_CURSORS = "one cursor per feed"
    STORE_CURSORS = "one cursor per store and feed"
    FILES = "stream checkpoints"


class Cursor(NamedTuple):
    batch: int = 0
    position: Position = ORIGIN


class Ledger:
    """The ledger under ``root``, optionally at an earlier version. Its first commit creates it."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.tables = TableSet(spark, root, version)
        # Held while committed rows are rewritten. Appends do not need the lock.
        self.rewriting = Lock()

    def as_of(self, version: int) -> "Ledger":
        return Ledger(self.spark, self.tables.root, version)

    @property
    def tracking(self) -> TrackingMode | None:
        saved_mode = self.tables.notes.get("tracking")
        return TrackingMode(saved_mode) if saved_mode else None

    def expect(self, tracking: TrackingMode, scope: Scope | None = None) -> None:
        """Raise on a tracking mode or scope mismatch, as the job would misread saved progress."""
        if self.tracking not in (None, tracking):
            raise ValueError(
                f"this ledger is kept with {self.tracking}, not with {tracking}"
            )
        if scope is not None:
            self.expect_store(scope.store)
            if self.tables.notes.get("selection", scope.selection) != scope.selection:
                raise ValueError(
                    "this ledger holds other products; change its scope first"
                )

    def expect_store(self, store: int | None) -> None:
        """Raise if the feed cursors belong to another store, as reusing them would skip history."""
        if (owner := self.tables.notes.get("store", store)) != store:
            raise ValueError(
                f"this ledger's cursors belong to store {owner}, not to store {store}"
            )

    def scope(self) -> Scope | None:
        """Return the scope saved with the ledger, or None if nothing has been synced."""
        if (selection := self.tables.notes.get("selection")) is None:
            return None
        products = None if selection["products"] is None else self.tables.read(PRODUCTS)
        return Scope(self.tables.notes.get("store"), products, selection["categories"])

    def rows(
        self,
        feed: str | None = None,
        month: str | None = None,
        store: int | None = None,
    ) -> DataFrame:
        """Return the committed rows, optionally filtered by feed, ``yyyy-MM`` month or store."""
        batches_df = self.tables.read(BATCHES).withColumn(
            "month", month_label("col_date")
        )
        df = batches_df.unionByName(self.tables.read(MONTHS))
        return df.filter(matches_filters(feed=feed, month=month, store_id=store)).drop(
            "month"
        )

    def rows_stored_apart_from(self, other: "Ledger") -> DataFrame | None:
        """Read the folders in this version but not in ``other``; return None if there are none.

        Folders are immutable, so only these rows can be missing from the other version.
        """
        dfs = [
            self.tables.read(table, sorted(folders)).drop("month")
            for table in _ROW_TABLES
            if (
                folders := {*self.tables.folders(table)}
                - {*other.tables.folders(table)}
            )
        ]
        return union_all(dfs) if dfs else None

    def cursor_history(self) -> DataFrame:
        return self.tables.read(CURSORS)

    def current_cursors(self) -> DataFrame:
        """Return each cursor's latest batch and ``cursor`` position, which may be rewound."""
        return (
            self.cursor_history()
            .groupBy("feed", "store_id")
            .agg(
                F.max("batch").alias("batch"),
                max_by(position(), "batch").alias("cursor"),
            )
        )

    def feed_cursors(self) -> dict[str, Cursor]:
        """Return the current feed-level cursors, keyed by feed."""
        if not self.tables.folders(CURSORS):
            return {}
        cursor_rows = self.current_cursors().filter(col("store_id").isNull()).collect()
        return {
            row.feed: Cursor(row.batch, Position(*row.cursor)) for row in cursor_rows
        }

    def adopt_cursors(self, cursors: DataFrame) -> None:
        """Initialize a new ledger from a copy of externally stored cursors."""
        if self.tables.version:
            raise ValueError("the ledger already has state of its own")
        null_columns = {"store_id": lit(None), "rows_delivered": lit(None)}
        self.commit_batch(
            [], TrackingMode.FEED_CURSORS, cursors.withColumns(null_columns)
        )

    def write_batch(self, df: DataFrame, origin: str) -> list[str]:
        """Stage feed rows with a ``batch`` column. Readers see them only after `commit_batch`."""
        return self.tables.write(BATCHES, df.withColumn("origin", lit(origin)))

    def read_batch(self, staged_folders: Sequence[str]) -> DataFrame:
        return self.tables.read(BATCHES, staged_folders)

    def commit_batch(
        self,
        staged_folders: Sequence[str],
        tracking: TrackingMode,
        cursors: DataFrame | None = None,
        notes: Mapping | None = None,
        scope: Scope | None = None,
    ) -> None:
        """Atomically commit staged rows together with any cursors, notes and scope."""
        self._commit(
            staged_folders, [], cursors, scope, {"tracking": tracking, **(notes or {})}
        )

    def replace_rows(
        self,
        flag_deletes: Callable[[DataFrame], DataFrame],
        replacement_df: DataFrame | None = None,
        origin: str = "backfill",
        cursors: DataFrame | None = None,
        scope: Scope | None = None,
    ) -> None:
        """Delete the flagged rows and insert ``replacement_df`` in a single commit.

        ``flag_deletes`` must add a boolean ``goes`` column that is true for the rows to delete.
        Only folders containing such rows are rewritten (after compaction, the affected months).
        New ``cursors`` or a new ``scope`` take effect in the same commit.
        """
        add, drop = [], []
        if replacement_df is not None:
            add += self.write_batch(
                replacement_df.withColumn("batch", lit(None)), origin
            )
        with self.rewriting:
            for table in _ROW_TABLES:
                if affected_folders := self.tables.folders_with(
                    table, lambda df: flag_deletes(df).filter("goes")
                ):
                    flagged_df = flag_deletes(self.tables.read(table, affected_folders))
                    add += self.tables.write(
                        table, flagged_df.filter("goes IS NOT TRUE")
                    )
                    drop += affected_folders
            self._commit(add, drop, cursors, scope, {})

    def _commit(
        self,
        add: Sequence[str],
        drop: Sequence[str],
        cursors: DataFrame | None,
        scope: Scope | None,
        notes: Mapping,
    ) -> None:
        if cursors is not None:
            add = [*add, *self.tables.write(CURSORS, cursors)]
        if scope is not None and scope.selection != self.tables.notes.get("selection"):
            if scope.products is not None:
                add = [
                    *add,
                    *self.tables.write(PRODUCTS, scope.product_table(self.spark)),
                ]
            drop = [*drop, *self.tables.folders(PRODUCTS)]
            notes = {**notes, "selection": scope.selection}
        if (
            scope is not None
            and notes.get("tracking", self.tracking) is TrackingMode.FEED_CURSORS
        ):
            notes = {**notes, "store": scope.store}
        self.tables.commit(add, drop, notes)


def compute_high_water_marks(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row count and maximum position for each group of feed rows."""
    high_water_marks = df.groupBy(*group_cols).agg(
        count("*").alias("rows_delivered"), F.max(position(FEED_KEY)).alias("mark")
    )
    return high_water_marks.select(
        *group_cols, "rows_delivered", *unpack_position(col("mark"))
    )
