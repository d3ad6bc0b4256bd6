"""Compute median prices, price outliers and price history per product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_multiply,
    when,
)

from ledgersync.functions.columns import all_not_null
from ledgersync.operators.running import add_running_totals, running_sum
from ledgersync.plans.events import with_valid_date
from ledgersync.plans.scope import is_purchase
from ledgersync.storage.scratch import materialize


def median_prices(prices: DataFrame) -> DataFrame:
    """Return the price count and exact lower median per product code, using a histogram."""
    bin_key = ["product_code", "unit_price_cents"]
    histogram = prices.filter(all_not_null(bin_key)).groupBy(*bin_key).count()
    cumulative_counts = add_running_totals(
        histogram, bin_key[:1], bin_key[1:], at_most=running_sum("count")
    )
    price_counts = prices.groupBy("product_code").agg(
        count("unit_price_cents").alias("price_count")
    )
    return (
        cumulative_counts.join(
            materialize(price_counts, "price-counts"), "product_code"
        )
        .filter(col("at_most") * 2 >= col("price_count"))
        .groupBy("product_code", "price_count")
        .agg(F.min("unit_price_cents").alias("median_cents"))
    )


def find_price_outliers(
    prices: DataFrame, factor: int = 3, min_prices: int = 20
) -> DataFrame:
    """Return price rows more than ``factor`` times above or below the product's median.

    Only products with at least ``min_prices`` prices and a positive median are checked.
    """
    price = col("unit_price_cents")
    median = col("median_cents")
    eligible_medians = median_prices(prices).filter(
        (col("price_count") >= min_prices) & (median > 0)
    )
    is_high = price > try_multiply(median, lit(factor))
    is_low = (price < 0) | (try_multiply(price, lit(factor)) < median)
    direction = when(is_high, "high").otherwise("low").alias("direction")
    outliers = prices.join(
        materialize(eligible_medians, "medians"), "product_code"
    ).filter(is_high | is_low)
    return outliers.select(*prices.columns, median, direction)


def price_history(movements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the most frequent daily selling price per store and product.

    ``valid_to`` is the start of the next period. Each window partition has one row per selling day.
    """
    store_product_key = ["store_id", "product_code"]
    daily_prices = (
        with_valid_date(movements, *store_product_key)
        .filter(is_purchase() & (col("price_cents") > 0))
        .groupBy(*store_product_key, "day", "price_cents")
        .count()
        .groupBy(*store_product_key, "day")
        .agg(F.max(struct("count", "price_cents"))["price_cents"].alias("price_cents"))
    )
    day_window = Window.partitionBy(*store_product_key).orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = daily_prices.withColumns(
        {
            "is_start": ~lag("price_cents")
            .over(day_window)
            .eqNullSafe(col("price_cents")),
            "days_left": count("*").over(unbounded_window)
            - row_number().over(day_window)
            + 1,
        }
    ).filter("is_start")
    return period_starts.select(
        *store_product_key,
        col("day").alias("valid_from"),
        lead("day").over(day_window).alias("valid_to"),
        "price_cents",
        (col("days_left") - lead("days_left", 1, 0).over(day_window)).alias(
            "selling_days"
        ),
    )
