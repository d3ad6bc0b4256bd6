"""Product-level reports.

All window functions run after an aggregation, so window partitions are bounded by the number of
products or dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lag,
    row_number,
    unix_date,
    when,
    year,
)

from ledgersync.functions.columns import total
from ledgersync.functions.dates import month_number, month_start
from ledgersync.plans.feeds import RETURNS, SALES


def top_products(facts: DataFrame, places: int = 10) -> DataFrame:
    """Return the top SKUs by net amount per store and month, with the previous month's rank."""
    monthly_totals = facts.groupBy(
        "store_id", month_start("col_date").alias("month"), "sku"
    ).agg(
        F.sum("amount_cents").alias("net_cents"), F.sum("qty_milli").alias("qty_milli")
    )
    rank_window = Window.partitionBy("store_id", "month").orderBy(
        desc("net_cents"), "sku"
    )
    prior_month_window = (
        Window.partitionBy("store_id", "sku")
        .orderBy(month_number("month"))
        .rangeBetween(-1, -1)
    )
    return (
        monthly_totals.withColumn("place", row_number().over(rank_window))
        .withColumn("previous_place", F.max("place").over(prior_month_window))
        .filter(col("place") <= places)
        .select(
            "store_id",
            "month",
            "place",
            "sku",
            "net_cents",
            "qty_milli",
            "previous_place",
        )
    )


def return_rates(facts: DataFrame) -> DataFrame:
    """Compute return rates per SKU; a rate is null unless the total sold is positive."""
    is_sale = SALES.owns_row()
    is_return = RETURNS.owns_row()
    sku_totals = facts.groupBy("sku").agg(
        total("qty_milli", is_sale).alias("sold_milli"),
        (-total("qty_milli", is_return)).alias("returned_milli"),
        total("amount_cents", is_sale).alias("sold_cents"),
        (-total("amount_cents", is_return)).alias("returned_cents"),
        count_distinct(when(is_return, col("client_id"))).alias("returning_clients"),
    )
    return sku_totals.selectExpr(
        "*",
        "if(sold_milli > 0, returned_milli / sold_milli, NULL) AS quantity_rate",
        "if(sold_cents > 0, returned_cents / sold_cents, NULL) AS amount_rate",
    )


def rolling_sales(facts: DataFrame) -> DataFrame:
    """Compute daily net quantity per store and SKU, with 7- and 28-day sums ending on that day."""
    daily = facts.groupBy("store_id", "sku", "col_date").agg(
        F.sum("qty_milli").alias("day_milli")
    )
    daily = daily.withColumn("day_no", unix_date("col_date"))
    day_window = Window.partitionBy("store_id", "sku").orderBy("day_no")
    rolling_sums = {
        f"last_{span}_milli": F.sum("day_milli").over(
            day_window.rangeBetween(1 - span, 0)
        )
        for span in (7, 28)
    }
    gap_days = col("day_no") - lag("day_no").over(day_window)
    return daily.withColumns({**rolling_sums, "days_since_previous": gap_days}).drop(
        "day_no"
    )


def monthly_quantities(facts: DataFrame) -> DataFrame:
    """Pivot net quantity by month for each store, SKU and year; months without rows are null."""
    month = col("month")
    quantity = col("qty_milli")
    month_cols = (
        F.sum(when(month == m, quantity)).alias(f"m{m:02d}") for m in range(1, 13)
    )
    return (
        facts.withColumn("month", F.month("col_date"))
        .groupBy("store_id", "sku", year("col_date").alias("year"))
        .agg(*month_cols, F.sum(quantity).alias("year_milli"))
    )
