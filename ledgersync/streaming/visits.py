"""Streaming sessionization of sale headers into visits per client and store.

Spark's session windows either drop late rows or rewrite the full result on every batch. Here the
stored table serves as the state: visits are split at month boundaries, and each batch is merged
into the affected monthly partitions. `read_visits` merges the few visits that span a boundary.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, month
from pyspark.sql.streaming import StreamingQuery

from ledgersync.functions.dates import month_label, seconds_between
from ledgersync.plans.events import with_valid_timestamp
from ledgersync.storage.scratch import cached
from ledgersync.storage.tables import Table, TableSet
from ledgersync.streaming.runner import RUN_ONCE, StreamOptions, start_stream

# Session gap: a purchase within this time of the previous one belongs to the same visit.
GAP_SECONDS = 1800

PARTIAL_VISITS = Table(
    "visit_pieces",
    {
        "client_id": "bigint",
        "store_id": "bigint",
        "visit_start": "timestamp_ntz",
        "visit_end": "timestamp_ntz",
        "sale_count": "bigint",
        "month": "string",
    },
    partition_by=("month",),
)
_VISITOR_KEY = ["client_id", "store_id"]


def stream_visits(
    headers: DataFrame, target: TableSet, options: StreamOptions = RUN_ONCE
) -> StreamingQuery:
    """Merge incoming headers into stored visits; a late header can extend a visit or merge two."""
    sales = with_valid_timestamp(headers, *_VISITOR_KEY).select(
        *_VISITOR_KEY, "day", "time_s", "happened_at"
    )

    def merge_visits(existing_df: DataFrame, buckets: DataFrame) -> DataFrame:
        return _merge_intervals(
            existing_df.unionByName(buckets), [*_VISITOR_KEY, "month"]
        )

    def process_batch(batch_df: DataFrame, batch_id: int, metadata: Mapping) -> None:
        with cached(_slots(batch_df)) as buckets:
            target.merge(PARTIAL_VISITS, buckets, merge_visits, metadata)

    return start_stream(sales, PARTIAL_VISITS.name, target, process_batch, options)


def read_visits(target: TableSet) -> DataFrame:
    """Return one row per visit, with its first and last sale timestamps and its sale count."""
    partial_visits = target.read(PARTIAL_VISITS).drop("month")
    gap = lit(GAP_SECONDS).cast("interval second")
    near_month_boundary = month(col("visit_start") - gap) != month(
        col("visit_end") + gap
    )
    merged_visits = _merge_intervals(
        partial_visits.filter(near_month_boundary), _VISITOR_KEY
    )
    return partial_visits.filter(~near_month_boundary).unionByName(merged_visits)


def _slots(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales into time buckets one session gap wide, so none spans two visits.

    This bounds the rows the window sorts per month, even for a hot key like the walk-in account.
    """
    bucket = floor(col("time_s") / GAP_SECONDS).alias("slot")
    buckets = sales.groupBy(*_VISITOR_KEY, "day", bucket).agg(
        F.min("happened_at").alias("visit_start"),
        F.max("happened_at").alias("visit_end"),
        count("*").alias("sale_count"),
    )
    return buckets.withColumn("month", month_label("day")).select(
        *PARTIAL_VISITS.schema
    )


def _merge_intervals(intervals: DataFrame, key_columns: list[str]) -> DataFrame:
    """Merge each key's intervals that overlap or fall within the session gap of each other."""
    window = Window.partitionBy(*key_columns).orderBy("visit_start")
    prev_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = seconds_between(prev_max_end, "visit_start") > GAP_SECONDS
    return (
        intervals.withColumn("opens_visit", is_new_visit)
        .withColumn("visit_no", count_if("opens_visit").over(window))
        .groupBy(*key_columns, "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("sale_count").alias("sale_count"),
        )
        .drop("visit_no")
    )
