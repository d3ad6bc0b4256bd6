"""Audit key constraints that the feeds assume but the source does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from ledgersync.functions.columns import all_not_null, total
from ledgersync.plans.feeds import union_all
from ledgersync.plans.joins import INVOICE_KEY, LINE_KEY
from ledgersync.plans.scope import is_purchase
from ledgersync.sources.tables import Sources

# Join key for each table, which the feeds assume is unique.
JOIN_KEYS = {
    "sale_header": ["txn_id"],
    "sale_price": LINE_KEY,
    "return_invoice": INVOICE_KEY,
    "client": ["client_id"],
    "product": ["product_code"],
    "category": ["category_id"],
}


def repeated_keys(sources: Sources) -> DataFrame:
    """Count duplicate join keys per table, and how many of them have conflicting rows."""
    return union_all(
        _key_stats(name, sources[name], key_cols)
        for name, key_cols in JOIN_KEYS.items()
    )


def _key_stats(table_name: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    value_cols = [
        column for column in df.columns if column not in (*key_cols, "posted_at")
    ]
    has_conflict = array_contains(array(*map(_has_multiple_values, value_cols)), True)
    key_counts = df.groupBy(*key_cols).agg(
        count("*").alias("rows"), has_conflict.alias("conflicting")
    )
    is_valid_key = all_not_null(key_cols)
    row_count = col("rows")
    return key_counts.agg(
        lit(table_name).alias("table_name"),
        total(row_count).alias("row_count"),
        total(row_count, ~is_valid_key).alias("null_key_rows"),
        count_if(is_valid_key).alias("key_count"),
        count_if(is_valid_key & (row_count > 1)).alias("repeated_keys"),
        count_if(is_valid_key & col("conflicting")).alias("conflicting_keys"),
        coalesce(F.max(when(is_valid_key, row_count)), lit(0)).alias(
            "max_rows_per_key"
        ),
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple values, including null, without a distinct count."""
    return expr(
        f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
    )


def price_fanout(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return line keys with multiple price rows and the number of extra feed rows each produces."""
    price_col = "unit_price_cents"
    duplicate_price_keys = (
        prices.groupBy(*LINE_KEY)
        .agg(
            count("*").alias("price_count"),
            count_distinct(price_col).alias("distinct_prices"),
            F.min(price_col).alias("low_price_cents"),
            F.max(price_col).alias("high_price_cents"),
        )
        .filter(col("price_count") > 1)
    )
    fanout_keys = (
        lines.groupBy(*LINE_KEY)
        .agg(count("*").alias("line_count"))
        .join(duplicate_price_keys, LINE_KEY)
    )
    return fanout_keys.select(
        *LINE_KEY,
        "line_count",
        "price_count",
        (col("line_count") * (col("price_count") - 1)).alias("surplus_rows"),
        "distinct_prices",
        "low_price_cents",
        "high_price_cents",
    )


def count_cross_store_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count lines that join to another store's headers, per pair of stores.

    Headers and lines are counted per transaction and store and the counts multiplied, which
    avoids materializing every header-line pair.
    """
    key_cols = ["txn_id", "store_id"]
    counts = (
        headers.select(*key_cols, lit(True).alias("is_header"))
        .unionByName(lines.select(*key_cols, "qty_milli"), allowMissingColumns=True)
        .filter(all_not_null(key_cols))
        .groupBy(*key_cols)
        .agg(
            count("is_header").alias("own_headers"),
            count_if(isnull("is_header")).alias("lines"),
            total("qty_milli").alias("qty_milli"),
        )
    )
    line_counts = counts.filter(col("lines") > 0).withColumnRenamed(
        "store_id", "line_store_id"
    )
    header_counts = headers.groupBy(
        "txn_id", col("store_id").alias("header_store_id")
    ).count()
    pair_count = col("count") * col("lines")
    return (
        line_counts.join(header_counts, "txn_id")
        .filter(col("header_store_id") != col("line_store_id"))
        .groupBy("header_store_id", "line_store_id")
        .agg(
            total(pair_count).alias("pair_count"),
            count("*").alias("txn_count"),
            total(col("count") * col("qty_milli")).alias("qty_milli"),
            total(pair_count, col("own_headers") > 0).alias("own_header_pairs"),
        )
    )


def find_movement_mismatches(lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Return line keys whose sold quantity differs between the sale lines and the movement log."""
    purchases = union_all(
        df.filter(is_purchase() & all_not_null(LINE_KEY)).select(
            *LINE_KEY, "qty_milli", lit(df is lines).alias("is_line")
        )
        for df in (lines, movements)
    )
    totals = purchases.groupBy(*LINE_KEY).agg(
        total("qty_milli", col("is_line")).alias("line_milli"),
        total("qty_milli", ~col("is_line")).alias("movement_milli"),
    )
    line_qty = col("line_milli")
    movement_qty = col("movement_milli")
    status = when(movement_qty == 0, "line_only").when(line_qty == 0, "movement_only")
    return totals.filter(line_qty != movement_qty).withColumn(
        "status", status.otherwise("differs")
    )
