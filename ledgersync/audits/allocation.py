"""Allocate returns to the client's earlier purchases of the product in FIFO order.

Daily purchases and the covered portions of daily returns are mapped to intervals on a shared
cumulative quantity axis. Each interval between adjacent endpoints belongs to one purchase and one
return, which avoids both a self-join on days and row-by-row queue processing.

All windows share one shuffle and process at most two rows per day, so partition size is bounded
by the date range, even for the heavily skewed walk-in client.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lag, lead, lit, when

from ledgersync.functions.columns import total
from ledgersync.plans.events import with_valid_date
from ledgersync.plans.scope import is_purchase, is_return

_CLIENT_PRODUCT_KEY = ["client_id", "product_code"]


def allocate_returns(movements: DataFrame) -> DataFrame:
    """Return the allocated quantity per client, product, return date and purchase date.

    Any quantity not covered by purchases to date gets a row with a null purchase date.
    """
    intervals = _with_intervals(
        _interval_endpoints(_with_uncovered_quantity(_daily_quantities(movements)))
    )
    allocations = intervals.selectExpr(
        *_CLIENT_PRODUCT_KEY,
        """stack(2,
            taker, giver, stretch,
            returned_on, NULL, uncovered
        ) AS (return_date, purchase_date, allocated_milli)""",
    )
    return allocations.filter("return_date IS NOT NULL AND allocated_milli > 0")


def _daily_quantities(movements: DataFrame) -> DataFrame:
    """Sum daily purchased and returned quantities for client-product pairs with any return."""
    keys_with_returns = (
        movements.filter(is_return()).select(*_CLIENT_PRODUCT_KEY).distinct()
    )
    return (
        with_valid_date(movements, *_CLIENT_PRODUCT_KEY)
        .groupBy(*_CLIENT_PRODUCT_KEY, "day")
        .agg(
            total("qty_milli", is_purchase()).alias("bought"),
            (-total("qty_milli", is_return())).alias("returned"),
        )
        .join(keys_with_returns, _CLIENT_PRODUCT_KEY, "semi")
    )


def _with_uncovered_quantity(daily_totals: DataFrame) -> DataFrame:
    """Add running totals and the ``uncovered`` portion of each day's returned quantity.

    Later purchases never offset it, so its cumulative sum is the running maximum of the shortfall.
    """
    day_window = Window.partitionBy(*_CLIENT_PRODUCT_KEY).orderBy("day")
    shortfall = greatest(col("all_returned") - col("all_bought"), lit(0))
    return (
        daily_totals.withColumns(
            {f"all_{c}": F.sum(c).over(day_window) for c in ("bought", "returned")}
        )
        .withColumn("all_uncovered", F.max(shortfall).over(day_window))
        .withColumn(
            "uncovered",
            col("all_uncovered") - lag("all_uncovered", 1, 0).over(day_window),
        )
    )


def _interval_endpoints(daily_totals: DataFrame) -> DataFrame:
    """Unpivot to one row per daily purchase or return, with its interval length and endpoint."""
    endpoints = daily_totals.selectExpr(
        *_CLIENT_PRODUCT_KEY,
        """stack(2,
            all_bought, bought, 0L, day, NULL,
            all_returned - all_uncovered, returned - uncovered, uncovered, NULL, day
        ) AS (end, length, uncovered, bought_on, returned_on)""",
    )
    return endpoints.filter("length > 0 OR uncovered > 0")


def _with_intervals(endpoints: DataFrame) -> DataFrame:
    """Add each interval's length and the earliest purchase and return ending at or after it."""
    descending_window = Window.partitionBy(*_CLIENT_PRODUCT_KEY).orderBy(
        desc("end"), "bought_on", "returned_on"
    )
    is_nonempty = col("length") > 0
    return endpoints.withColumns(
        {
            "stretch": col("end") - lead("end", 1, 0).over(descending_window),
            "giver": F.min(when(is_nonempty, col("bought_on"))).over(descending_window),
            "taker": F.min(when(is_nonempty, col("returned_on"))).over(
                descending_window
            ),
        }
    )
