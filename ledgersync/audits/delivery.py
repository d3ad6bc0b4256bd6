"""Audit the incremental sync for delivered, pending and skipped rows."""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    greatest,
    isnull,
    lit,
    unix_date,
    when,
    xxhash64,
)

from ledgersync.functions.columns import total
from ledgersync.functions.dates import is_valid_date, month_label, to_date_key
from ledgersync.functions.money import to_cents, to_milli
from ledgersync.functions.positions import (
    FEED_KEY,
    ORIGIN,
    SOURCE_KEY,
    is_after,
    is_not_after,
    literal_position,
    position,
    unpack_position,
)
from ledgersync.operators.running import add_running_totals, running_min
from ledgersync.plans.feeds import FEED_SCHEMA, union_all
from ledgersync.storage.scratch import materialize

# Columns needed to trace a feed row back to the source and report its value.
TRACE_COLUMNS = (
    *FEED_KEY,
    "client_internal_code",
    "order_code",
    "sku",
    "quantity",
    "total_value",
)


def find_late_rows(feed_rows: DataFrame) -> DataFrame:
    """Return late-arriving rows that a nightly sync skips, each with the cursor at arrival.

    That cursor is the maximum position among rows posted on earlier days. Rows are aggregated
    to one position per day first, so the running maximum only processes one row per day.
    """
    arrival_date = F.col("posted_at").cast("date").alias("arrival_date")
    arrivals = materialize(
        feed_rows.select("feed", arrival_date, *TRACE_COLUMNS), "arrivals"
    )
    day_key = ["feed", "arrival_date"]
    cursor_at_arrival = greatest(
        F.max("mark").over(_prior_arrivals_window("feed")), literal_position(ORIGIN)
    )
    daily_watermarks = arrivals.groupBy(*day_key).agg(
        F.max(position(FEED_KEY)).alias("mark")
    )
    cursors = materialize(
        daily_watermarks.select(
            *day_key, *unpack_position(cursor_at_arrival, "cursor_")
        ),
        "cursors",
    )
    cursor_cols = [F.col(f"cursor_{name}") for name in SOURCE_KEY]
    late_rows = arrivals.join(cursors, day_key).filter(
        is_not_after(cursor_cols, FEED_KEY)
    )
    return late_rows.select(*day_key, *cursor_cols, *TRACE_COLUMNS)


def summarize_arrival_delays(feed_rows: DataFrame) -> DataFrame:
    """Count arriving and outstanding rows per feed and arrival delay in days.

    A sync that stops ``wait_days`` before the latest posting date skips at most the outstanding
    rows. Rows without a valid date are excluded, since no delay would recover them.
    """
    delay_days = greatest(datediff(F.col("posted_at").cast("date"), "col_date"), lit(0))
    delay_counts = (
        feed_rows.filter(F.col("col_date").isNotNull())
        .groupBy("feed", delay_days.alias("wait_days"))
        .agg(count("*").alias("rows_arriving"))
    )
    feed_window = Window.partitionBy("feed")
    total_count = F.sum("rows_arriving").over(feed_window)
    arrived_count = F.sum("rows_arriving").over(feed_window.orderBy("wait_days"))
    return delay_counts.withColumns(
        {
            "rows_out": total_count - arrived_count,
            "share_in": arrived_count / total_count,
        }
    )


def summarize_future_dated_rows(feed_rows: DataFrame) -> DataFrame:
    """Count rows dated after their posting date, and the valid rows they block, per feed and store.

    A future-dated row advances its store's cursor into the future unless the sync stops at a
    closed day. A row is blocked if it has a valid date, is skipped by that cursor, and would have
    been delivered had the cursor ignored future-dated rows.
    """
    store_key = ["feed", "store_id"]
    arrival_date = F.col("posted_at").cast("date")
    day_key = [*store_key, "arrival_date"]
    is_future = F.col("is_future")
    arrivals = feed_rows.select(
        *store_key,
        *FEED_KEY,
        arrival_date.alias("arrival_date"),
        (F.col("date_key") > to_date_key(arrival_date))
        .eqNullSafe(True)
        .alias("is_future"),
    )
    arrivals = materialize(arrivals, "arrivals")
    daily_watermarks = arrivals.groupBy(*day_key).agg(
        F.max(position(FEED_KEY)).alias("pulled"),
        F.max(when(~is_future, position(FEED_KEY))).alias("ordinary"),
    )
    cursors_at_arrival = {
        name: F.max(name).over(_prior_arrivals_window(*store_key))
        for name in ("pulled", "ordinary")
    }
    is_deliverable = is_valid_date() & is_after(
        unpack_position(F.col("ordinary")), FEED_KEY
    )
    is_blocked = (
        ~is_future
        & is_deliverable
        & is_not_after(unpack_position(F.col("pulled")), FEED_KEY)
    )
    return (
        arrivals.join(
            materialize(daily_watermarks.withColumns(cursors_at_arrival), "cursors"),
            day_key,
        )
        .groupBy(*store_key)
        .agg(
            count_if(is_future).alias("future_rows"),
            F.min(when(is_future, F.col("arrival_date"))).alias("first_arrival"),
            F.max(when(is_future, F.col("date_key"))).alias("furthest_date_key"),
            count_if(is_blocked).alias("blocked_rows"),
        )
        .filter(F.col("future_rows") > 0)
    )


def _prior_arrivals_window(*partition_cols: str) -> WindowSpec:
    day_window = Window.partitionBy(*partition_cols).orderBy(unix_date("arrival_date"))
    return day_window.rangeBetween(Window.unboundedPreceding, -1)


def reconcile(source_rows: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Find days where ledger and source differ in count, quantity or value; null dates map to 0."""
    sign = F.col("sign")
    daily_diffs = _union_and_group_by_day(source_rows, ledger_rows).agg(
        count_if(sign > 0).alias("source_rows"),
        count_if(sign < 0).alias("ledger_rows"),
        total(sign * to_milli("quantity")).alias("missing_qty_milli"),
        total(sign * to_cents("total_value")).alias("missing_value_cents"),
    )
    return daily_diffs.filter(
        "source_rows != ledger_rows OR missing_qty_milli != 0 OR missing_value_cents != 0"
    )


def find_mismatched_days(source_rows: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Return each ``feed`` and ``date_key`` where ledger and source differ; null dates map to 0.

    Comparing sums of row hashes also detects changes that control totals miss, such as an edited
    name or identifier, or edits that cancel out. Only one row per day and task is shuffled.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = (
        col for name in (*FEED_SCHEMA, "store_id") for col in (name, isnull(name))
    )
    signed_hash = F.col("sign") * xxhash64(*hash_inputs).cast("decimal(19)")
    daily_diffs = _union_and_group_by_day(source_rows, ledger_rows).agg(
        F.sum("sign").alias("rows"), F.sum(signed_hash).alias("hashes")
    )
    return daily_diffs.filter("rows != 0 OR hashes != 0").select("feed", "date_key")


def _union_and_group_by_day(
    source_rows: DataFrame, ledger_rows: DataFrame
) -> GroupedData:
    signed_rows = union_all(
        df.select("feed", "store_id", *FEED_SCHEMA, lit(sign).alias("sign"))
        for df, sign in ((source_rows, 1), (ledger_rows, -1))
    )
    return signed_rows.groupBy("feed", coalesce("date_key", lit(0)).alias("date_key"))


def control_totals(ledger_rows: DataFrame) -> DataFrame:
    """Return row count, quantity and value per feed and month, as integers for exact comparison."""
    return ledger_rows.groupBy("feed", month_label("col_date").alias("month")).agg(
        count("*").alias("row_count"),
        total(to_milli("quantity")).alias("qty_milli"),
        total(to_cents("total_value")).alias("value_cents"),
    )


def attribute_rows_to_batches(
    feed_rows: DataFrame, cursor_history: DataFrame
) -> DataFrame:
    """Count feed rows by the first commit whose cursor covers them, marking the rest as pending.

    Cursors can be rewound, so a row belongs to the lowest batch among all cursors at or after it.
    This is computed as a running minimum over the union of rows and cursors in descending order.
    """
    commits = cursor_history.select("feed", "batch", *SOURCE_KEY).toDF(
        "feed", "commit", *FEED_KEY
    )
    # Time and invoice only matter on days with a cursor; aggregate other days to a single row.
    day_key = ["feed", "date_key"]
    cursor_days = materialize(
        commits.select(*day_key, lit(True).alias("is_cut")).distinct(), "days"
    )
    position_counts = (
        feed_rows.join(cursor_days, day_key, "left")
        .groupBy(
            *day_key, *(when(F.col("is_cut"), F.col(c)).alias(c) for c in FEED_KEY[1:])
        )
        .count()
    )
    descending_order = [*map(desc_nulls_last, FEED_KEY), F.col("commit").isNull()]
    timeline = position_counts.unionByName(commits, allowMissingColumns=True)
    attributed = add_running_totals(
        timeline, ["feed"], descending_order, covered_by=running_min("commit")
    )
    latest_commits = commits.groupBy("feed").agg(F.max("commit").alias("latest"))
    batch = coalesce("covered_by", F.col("latest") + 1, lit(1))
    return (
        attributed.filter(F.col("commit").isNull())
        .groupBy("feed", "covered_by")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
        )
        .join(latest_commits, "feed", "left")
        .select(
            "feed",
            batch.alias("batch"),
            F.col("covered_by").isNull().alias("pending"),
            "row_count",
            "first_date_key",
            "last_date_key",
        )
    )
