"""Approximate aggregations using fixed-size sketches, where exact results need a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from ledgersync.functions.codes import sku
from ledgersync.functions.dates import month_start, seconds_between
from ledgersync.plans.events import with_valid_date, with_valid_timestamp
from ledgersync.plans.feeds import union_all
from ledgersync.plans.scope import is_purchase
from ledgersync.sources.tables import Sources
from ledgersync.storage.tables import Table, TableSet

# A theta sketch of 2^13 hashes is exact up to that many clients and has a 1.1% standard error
# above it. Unlike HyperLogLog, its estimate does not depend on row order.
_SKETCH_BITS = 13
BUYER_SKETCHES = Table(
    "buyer_sketches",
    {"sku": "string", "month": "date", "row_count": "bigint", "clients": "binary"},
)

_DELAY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 5000

# Counters per heavy-hitter candidate; keeps the frequency error below min_share / 9.
_COUNTERS_PER_PLACE = 23
_MAX_COUNTERS = 1_000_000
# Number of tasks that merge the per-partition sketches before the final merge.
_MERGE_TASKS = 256


def add_buyer_sketches(movements: DataFrame, batch_id: int, target: TableSet) -> bool:
    """Append a batch's buyer sketches per SKU and month; return False if already processed."""
    processed_batches = target.notes.get("sketched_batches", [])
    if batch_id in processed_batches:
        return False
    sketches = (
        with_valid_date(movements, "client_id", "product_code")
        .filter(is_purchase())
        .groupBy(sku().alias("sku"), month_start("day").alias("month"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg("client_id", _SKETCH_BITS).alias("clients"),
        )
    )
    staged_folders = target.write(BUYER_SKETCHES, sketches)
    target.commit(
        staged_folders, notes={"sketched_batches": [*processed_batches, batch_id]}
    )
    return True


def estimate_active_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per SKU and month, per SKU, per month and overall."""
    level = get(lit(["sku_month", "sku", "month", "total"]), grouping_id().cast("int"))
    estimate = theta_sketch_estimate(theta_union_agg("clients", _SKETCH_BITS))
    cube_df = sketches.cube("sku", "month").agg(
        level.alias("level"),
        F.sum("row_count").alias("row_count"),
        estimate.alias("client_estimate"),
    )
    return cube_df.select("level", "sku", "month", "row_count", "client_estimate")


def estimate_posting_delays(sources: Sources) -> DataFrame:
    """Return approximate quantiles and the max of posting delay in seconds, per table and store."""
    delay = seconds_between("happened_at", "posted_at").alias("delay")
    delays = union_all(
        with_valid_timestamp(sources[name], "store_id").select(
            lit(name).alias("source"), "store_id", delay
        )
        for name in ("sale_header", "movement")
    )
    quantiles = percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return delays.groupBy("source", "store_id").agg(
        count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)),
        F.max("delay").alias("max_delay_s"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float = 0.0045
) -> DataFrame:
    """Return each column's values with an estimated frequency of at least ``min_share``.

    Runs in a single pass and shuffles only frequent-item sketches. With the default threshold,
    every value in at least 0.5% of the rows is reported, and none in less than 0.4%.
    """
    # Upper bound on how many values can reach the threshold; null may take one of the slots.
    top_k = int(1 / min_share) + 2
    if (num_counters := _COUNTERS_PER_PLACE * top_k) > _MAX_COUNTERS:
        raise ValueError(
            f"Spark's summaries cannot tell a share of {min_share}; count exactly"
        )
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot([], columns, "column_name", "value")
    sketches = (
        unpivoted_df.withColumn("task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("column_name", "task")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {num_counters})").alias("summary"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary"),
        )
    )
    top_k_df = sketches.select(
        "*", expr(f"inline(approx_top_k_estimate(summary, {top_k}))")
    )
    is_frequent = col("item").isNotNull() & (
        col("count") >= min_share * col("total_rows")
    )
    return top_k_df.filter(is_frequent).selectExpr(
        "column_name", "item AS key_value", "count AS row_estimate", "total_rows"
    )
