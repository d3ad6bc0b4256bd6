"""Scheduler entry point that loads the feeds incrementally by cursor or backfills a date range."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from ledgersync.jobs.backfill import backfill
from ledgersync.jobs.sync import run_report, sync
from ledgersync.plans.feeds import FEEDS
from ledgersync.plans.scope import Scope
from ledgersync.sources.tables import Sources
from ledgersync.storage.frames import create_literal_df
from ledgersync.storage.ledger import Ledger
from ledgersync.storage.tables import TableSet


class Mode(StrEnum):
    INCREMENTAL = "incremental"
    BACKFILL = "backfill"


def run(
    spark: SparkSession,
    sources: Sources,
    scope: Scope,
    root: str,
    mode: Mode = Mode.INCREMENTAL,
    first_day: int | None = None,
    last_day: int | None = None,
) -> DataFrame:
    """Load sales and returns into ``root`` and report ``rows_delivered`` for each feed.

    An incremental run starts at the cursors and stops at ``last_day``, if given. A backfill
    requires both ``first_day`` and ``last_day``.
    """
    if Mode(mode) is Mode.INCREMENTAL:
        if first_day is not None:
            raise ValueError(
                "an incremental run starts at its cursors and takes no first day"
            )
        return run_report(
            spark, sync(sources, scope, Ledger(spark, root), until=last_day)
        )
    if first_day is None or last_day is None:
        raise ValueError("a backfill needs a first and a last day")
    rows = backfill(sources, scope, TableSet(spark, root), first_day, last_day)
    counts = rows.groupBy("feed").count().withColumnRenamed("count", "rows_delivered")
    feeds = create_literal_df(
        spark, ([feed.name] for feed in FEEDS), {"feed": "string"}
    )
    return feeds.join(counts, "feed", "left").fillna(0)
