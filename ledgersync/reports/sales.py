"""Sales reports that aggregate facts by order, day and category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    expr,
    flatten,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from ledgersync.functions.columns import total
from ledgersync.functions.dates import month_number, month_start
from ledgersync.plans.feeds import RETURNS, SALES
from ledgersync.storage.sizes import estimate_num_partitions

ORDER_KEY = ["feed", "store_id", "txn_id"]
# IDs are shuffled as one set per contiguous ID block, capping each set at 2 ** _BLOCK_BITS IDs.
_BLOCK_BITS = 12
# Sorting and aggregating lines by order needs tens of times their on-disk size in memory.
_BYTES_PER_TASK = 8 << 20
# Salt range: lines with the same product, day and order are spread over at most this many tasks.
_NUM_SLICES = 64


def order_totals(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per sale or return, with its top SKU by absolute amount.

    Lines are pre-aggregated by product and day, so the rows a task receives for an order are
    bounded by the number of products and days, regardless of order size. The remaining steps
    share a single shuffle.

    Nearly every line forms its own group, so task memory grows with line count. Lines are
    therefore repartitioned before aggregation, with a partition count that scales with input size.
    """
    num_partitions = estimate_num_partitions(facts, _BYTES_PER_TASK)
    item_key = [*ORDER_KEY, "sku", "category_id", "col_date", "slice"]
    salt = pmod(xxhash64("client_id", "qty_milli", "amount_cents"), lit(_NUM_SLICES))
    sum_exprs = [
        F.sum(name).alias(name) for name in ("line_count", "qty_milli", "amount_cents")
    ]
    item_totals = (
        facts.withColumns({"line_count": lit(1), "slice": salt})
        .repartition(num_partitions, *item_key)
        .groupBy(*item_key)
        .agg(*sum_exprs, F.min("client_id").alias("client_id"))
        .repartition(num_partitions, *ORDER_KEY)
    )
    rank_window = Window.partitionBy(*ORDER_KEY).orderBy("category_id")
    order_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_day_client = when(col("col_date") == col("order_date"), col("client_id"))
    sku_totals = (
        item_totals.withColumn("category_no", dense_rank().over(rank_window))
        .withColumn("order_date", F.min("col_date").over(order_window))
        .groupBy(*ORDER_KEY, "order_date", "sku")
        .agg(
            *sum_exprs,
            F.max("category_no").alias("category_no"),
            F.min(first_day_client).alias("client_id"),
        )
    )
    line_count, *measure_sums = sum_exprs
    return sku_totals.groupBy(*ORDER_KEY, "order_date").agg(
        F.min("client_id").alias("client_id"),
        line_count,
        count("*").alias("sku_count"),
        F.max("category_no").cast("bigint").alias("category_count"),
        *measure_sums,
        F.min(struct(-F.abs("amount_cents"), "sku"))["sku"].alias("top_sku"),
    )


def daily_net_sales(facts: DataFrame) -> DataFrame:
    """Compute daily sales, returns and net amount per store, with a month-to-date total.

    Lines are pre-aggregated into sets of order and client IDs before the shuffle. ID blocks are
    disjoint, so summing the set sizes gives exact distinct counts.
    """
    day_key = ["store_id", "col_date"]
    is_sale = SALES.owns_row()
    is_order = col("is_order")
    unpivot = "stack(2, true, txn_id, amount_cents, false, client_id, 0L) AS (is_order, id, cents)"
    block_totals = (
        facts.selectExpr(*day_key, "feed", unpivot)
        .filter(is_sale | is_order)
        .withColumn("id", when(is_sale, col("id")))
        .groupBy(*day_key, "feed", is_order, _block_id("id"))
        .agg(F.sum("cents").alias("cents"), collect_set("id").alias("ids"))
    )
    daily_totals = block_totals.groupBy(*day_key).agg(
        total("cents", is_sale).alias("sales_cents"),
        total("cents", RETURNS.owns_row()).alias("returns_cents"),
        total("cents").alias("net_cents"),
        total(size("ids"), is_order).alias("order_count"),
        total(size("ids"), ~is_order).alias("client_count"),
    )
    mtd_window = Window.partitionBy("store_id", month_start("col_date")).orderBy(
        "col_date"
    )
    return daily_totals.withColumn(
        "month_to_date_cents", F.sum("net_cents").over(mtd_window)
    )


def category_rollup(facts: DataFrame) -> DataFrame:
    """Roll up net metrics by month, category and SKU, with subtotals and prior-year amounts.

    Facts are pre-aggregated by SKU and client ID block, collecting each group's set of clients.
    Each block is rolled up independently, then the per-block distinct counts are summed.
    """
    group_keys = ["month", "category_id", "sku"]
    rollup_levels = expr("""stack(4,
            'sku', month, category_id, sku,
            'category', month, category_id, NULL,
            'month', month, NULL, NULL,
            'total', NULL, NULL, NULL
        ) AS (level, month, category_id, sku)""")
    sum_exprs = [F.sum(name).alias(name) for name in ("qty_milli", "net_cents")]
    client_count = size(array_distinct(flatten(collect_list("clients"))))
    rollup = (
        facts.withColumns(
            {"month": month_start("col_date"), "net_cents": col("amount_cents")}
        )
        .groupBy(*group_keys, _block_id("client_id").alias("block"))
        .agg(*sum_exprs, collect_set("client_id").alias("clients"))
        .repartition("block")
        .select("block", "qty_milli", "net_cents", "clients", rollup_levels)
        .groupBy("block", "level", *group_keys)
        .agg(*sum_exprs, client_count.alias("client_count"))
        .groupBy("level", *group_keys)
        .agg(*sum_exprs, F.sum("client_count").alias("client_count"))
    )
    prior_year_window = (
        Window.partitionBy("level", "category_id", "sku")
        .orderBy(month_number("month"))
        .rangeBetween(-12, -12)
    )
    prev_net = when(col("level") != "total", F.max("net_cents").over(prior_year_window))
    return rollup.select(
        "level", *rollup.drop("level").columns, prev_net.alias("year_before_cents")
    )


def compare_fact_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two fact versions on rows, quantity, amount and clients by feed, store and month."""
    join_keys = ["feed", "store_id", "month"]
    metrics = {
        "rows": count("*"),
        "milli": F.sum("qty_milli"),
        "cents": F.sum("amount_cents"),
        "clients": count_distinct("client_id"),
    }
    versions = {"before": before, "after": after}
    before_agg, after_agg = (
        facts.withColumn("month", month_start("col_date"))
        .groupBy(*join_keys)
        .agg(*(metric.alias(f"{name}_{version}") for name, metric in metrics.items()))
        for version, facts in versions.items()
    )
    columns = [f"{name}_{version}" for name in metrics for version in versions]
    return (
        before_agg.join(after_agg, join_keys, "full")
        .select(*join_keys, *columns)
        .fillna(0, columns)
    )


def audit_sample(
    facts: DataFrame, orders_per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample orders uniformly at random within each feed, store and month stratum.

    Orders are ranked by a hash of the seed and their key, so the sample is reproducible regardless
    of partitioning or row order. Spark keeps only each task's top-ranked rows before the shuffle.
    """
    stratum_key = ["feed", "store_id", "month"]
    orders = facts.withColumn("month", month_start("col_date"))
    orders = orders.select(*stratum_key, "txn_id").distinct()
    order_hash = xxhash64(lit(seed), *stratum_key, "txn_id")
    rank = row_number().over(
        Window.partitionBy(*stratum_key).orderBy(order_hash, "txn_id")
    )
    ranked = orders.select(*stratum_key, rank.alias("pick_no"), "txn_id")
    stratum_sizes = orders.groupBy(*stratum_key).agg(count("*").alias("stratum_size"))
    return ranked.filter(col("pick_no") <= orders_per_stratum).join(
        stratum_sizes, stratum_key
    )


def _block_id(ids: str) -> Column:
    return shiftright(ids, _BLOCK_BITS)
