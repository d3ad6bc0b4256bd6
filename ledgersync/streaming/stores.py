"""Streaming per-store aggregations.

These jobs use no watermark: rows must be counted however late they arrive, and a mistyped future
date must not close any windows. State and table sizes are bounded by the number of stores and the
date range, not by the number of sales.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ledgersync.functions.columns import total
from ledgersync.functions.dates import month_label, to_date
from ledgersync.functions.money import millicents_to_currency, movement_millicents
from ledgersync.functions.positions import position, unpack_position
from ledgersync.plans.events import with_valid_date, with_valid_timestamp
from ledgersync.plans.scope import is_purchase, is_return
from ledgersync.storage.tables import Table, TableSet
from ledgersync.streaming.runner import RUN_ONCE, StreamOptions, start_upserts

STORE_CURSORS = Table(
    "store_cursors",
    {
        "store_id": "bigint",
        "row_count": "bigint",
        "unsound_count": "bigint",
        "date_key": "int",
        "time_s": "int",
        "invoice_no": "bigint",
    },
)
DAILY_MOVEMENTS = Table(
    "daily_movements",
    {
        "store_id": "bigint",
        "business_date": "date",
        "sold_rows": "bigint",
        "sold_milli": "bigint",
        "returned_rows": "bigint",
        "returned_milli": "bigint",
        "net_amount": "double",
        "month": "string",
    },
    partition_by=("month",),
)
STORE_TRAFFIC = Table(
    "store_traffic",
    {
        "store_id": "bigint",
        "window_start": "timestamp_ntz",
        "sale_count": "bigint",
        "late_count": "bigint",
        "month": "string",
    },
    partition_by=("month",),
)


def stream_store_cursors(
    headers: DataFrame, target: TableSet, options: StreamOptions = RUN_ONCE
) -> StreamingQuery:
    """Track each store's max position among headers with a valid date on or before posting."""
    is_valid = coalesce(
        to_date("date_key") <= col("posted_at").cast("date"), lit(False)
    )
    cursors = (
        headers.filter(col("store_id").isNotNull())
        .select("store_id", when(is_valid, position()).alias("position"))
        .groupBy("store_id")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("position")).alias("unsound_count"),
            *unpack_position(F.max("position")),
        )
    )
    return start_upserts(cursors, STORE_CURSORS, ["store_id"], target, options)


def stream_daily_movements(
    movements: DataFrame, target: TableSet, options: StreamOptions = RUN_ONCE
) -> StreamingQuery:
    """Aggregate sales and returns by store and day; late rows update their business date."""
    daily_totals = (
        with_valid_date(movements, "store_id")
        .filter(col("qty_milli") != 0)
        .groupBy("store_id", col("day").alias("business_date"))
        .agg(
            count_if(is_purchase()).alias("sold_rows"),
            total("qty_milli", is_purchase()).alias("sold_milli"),
            count_if(is_return()).alias("returned_rows"),
            total("qty_milli", is_return()).alias("returned_milli"),
            millicents_to_currency(total(movement_millicents())).alias("net_amount"),
        )
        .withColumn("month", month_label("business_date"))
    )
    return start_upserts(
        daily_totals, DAILY_MOVEMENTS, ["store_id", "business_date"], target, options
    )


def read_daily_movements(target: TableSet) -> DataFrame:
    return target.read(DAILY_MOVEMENTS).drop("month")


def stream_store_traffic(
    headers: DataFrame, target: TableSet, options: StreamOptions = RUN_ONCE
) -> StreamingQuery:
    """Count sales per store in one-hour windows that slide every 15 minutes.

    Sales posted more than an hour after their event time are also counted as late.
    """
    is_late = col("posted_at") > col("happened_at") + expr("INTERVAL 1 HOUR")
    window_counts = (
        with_valid_timestamp(headers, "store_id")
        .withColumn("is_late", is_late)
        .withColumn("window", window("happened_at", "1 hour", "15 minutes"))
        .groupBy("store_id", col("window.start").alias("window_start"))
        .agg(count("*").alias("sale_count"), count_if("is_late").alias("late_count"))
        .withColumn("month", month_label("window_start"))
    )
    return start_upserts(
        window_counts, STORE_TRAFFIC, ["store_id", "window_start"], target, options
    )


def read_store_traffic(target: TableSet) -> DataFrame:
    return target.read(STORE_TRAFFIC).drop("month")
