"""Extract by date instead of by cursor to capture late-arriving rows missed by a sync."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from ledgersync.audits.delivery import find_mismatched_days
from ledgersync.functions.money import negate
from ledgersync.functions.positions import FEED_KEY, is_not_after, unpack_position
from ledgersync.operators.ranges import build_range_predicate
from ledgersync.plans.feeds import (
    FEED_SCHEMA,
    RETURNS,
    build_combined_feed,
    prune_sources_to_window,
)
from ledgersync.plans.scope import Scope, between_days
from ledgersync.sources.tables import Sources
from ledgersync.storage.ledger import Ledger, TrackingMode
from ledgersync.storage.scratch import materialize
from ledgersync.storage.tables import Table, TableSet

BACKFILL = Table("backfill", {"feed": "string", **FEED_SCHEMA}, partition_by=("feed",))


def backfill(
    sources: Sources,
    scope: Scope,
    target: TableSet,
    first_day: int,
    last_day: int,
    refunds_positive: bool = True,
) -> DataFrame:
    """Overwrite ``target`` with both feeds for the date range and return the written rows.

    Cursors are neither read nor updated. Returns are reported as positive refund amounts by
    default; pass ``refunds_positive=False`` to keep the negative sign used in the live ledger.
    """
    if "tracking" in target.notes:
        raise ValueError(
            "a backfill needs a folder of its own; merge_backfill repairs a ledger"
        )
    df = _extract(sources, scope, between_days(first_day, last_day))
    if refunds_positive:
        value = when(RETURNS.owns_row(), negate("total_value")).otherwise(
            col("total_value")
        )
        df = df.withColumn("total_value", value)
    target.replace(BACKFILL, df)
    return target.read(BACKFILL)


def merge_backfill(
    sources: Sources, scope: Scope, ledger: Ledger, date_filter: Column
) -> None:
    """Re-extract and replace ledger rows matching ``date_filter``, a predicate on ``date_key``.

    Rows have no unique key, so entire days are overwritten rather than upserted. Cursors are
    unchanged, and rows after them are excluded so that the next sync does not duplicate them.
    The scope must match the ledger's, although with per-store cursors it may be narrowed to a
    single store.
    """
    _validate_scope(scope, ledger)
    extracted = filter_up_to_cursors(_extract(sources, scope, date_filter), ledger)
    should_replace = date_filter & scope.in_store()
    ledger.replace_rows(
        lambda df: df.withColumn("goes", should_replace), extracted, scope=scope
    )


def repair(sources: Sources, scope: Scope, ledger: Ledger) -> DataFrame:
    """Reload each (``feed``, ``date_key``) that differs from the source and return those keys.

    Rows are replaced as in `merge_backfill`. This handles late-arriving rows, deletes, and updates
    to any column. Rows with a null date key are grouped under day 0.
    """
    _validate_scope(scope, ledger)
    scope = scope.resolve(sources)
    expected = filter_up_to_cursors(build_combined_feed(sources, scope), ledger)
    days = materialize(
        find_mismatched_days(expected, ledger.rows().filter(scope.in_store())), "days"
    )
    mismatches = days.select(
        "feed", col("date_key").alias("day"), lit(True).alias("differs")
    )

    def flag_mismatches(df: DataFrame) -> DataFrame:
        df = df.withColumn("day", zeroifnull("date_key"))
        joined = df.join(mismatches, ["feed", "day"], "left")
        return joined.withColumn("goes", col("differs") & scope.in_store())

    if not days.isEmpty():
        date_filter = build_range_predicate(days, "date_key") | col("date_key").isNull()
        extracted = filter_up_to_cursors(_extract(sources, scope, date_filter), ledger)
        ledger.replace_rows(
            flag_mismatches, flag_mismatches(extracted).filter("goes"), scope=scope
        )
    return days


def filter_up_to_cursors(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Keep feed rows at or before the ledger's cursors, which future syncs will not load."""
    join_keys = (
        ["feed", "store_id"]
        if ledger.tracking is TrackingMode.STORE_CURSORS
        else ["feed"]
    )
    df = df.join(
        ledger.current_cursors().select(*join_keys, "cursor"), join_keys, "left"
    )
    return df.filter(is_not_after(unpack_position(col("cursor")), FEED_KEY)).drop(
        "cursor"
    )


def get_recorded_scope(ledger: Ledger) -> Scope | None:
    """Validate that the ledger supports row replacement and return its recorded scope.

    The result can be None only if the ledger is empty.
    """
    if ledger.tracking is TrackingMode.FILES:
        raise ValueError(
            "a streamed ledger has no cursor that could have passed rows over"
        )
    if (scope := ledger.scope()) is None and not ledger.rows().isEmpty():
        raise ValueError(
            "this ledger records no scope yet; its next delivery will record it"
        )
    return scope


def _validate_scope(scope: Scope, ledger: Ledger) -> None:
    get_recorded_scope(ledger)
    ledger.expect(ledger.tracking, scope)


def _extract(sources: Sources, scope: Scope, date_filter: Column) -> DataFrame:
    return build_combined_feed(
        prune_sources_to_window(sources, scope, date_filter), scope, date_filter
    )
