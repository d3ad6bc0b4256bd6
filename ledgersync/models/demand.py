"""Demand forecasting and price elasticity estimation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    log,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from ledgersync.functions.columns import total
from ledgersync.functions.money import to_currency, to_units
from ledgersync.plans.events import with_valid_date
from ledgersync.plans.scope import is_purchase
from ledgersync.storage.scratch import materialize

# Lookback window for the chain-wide demand level, and decay half-life for the demand shares.
_LEVEL_WEEKS = 8
_HALF_LIFE_WEEKS = 8
# Weight of a series' own share versus the share implied by its store and product.
_SERIES_WEIGHT = 0.5


def forecast_weekly_demand(
    movements: DataFrame, first_week: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return forecast and actual demand per store, product and week, starting at ``first_week``.

    Most series have only a few sales a year and are too sparse to forecast individually. The
    forecast is therefore top-down: the chain's recent weekly quantity is allocated by a weighted
    average of each series' share of past demand and its store share times its product share.
    """
    week = col("week")
    decayed_qty = col("qty_milli") * F.pow(lit(2), week / _HALF_LIFE_WEEKS)
    series = (
        with_valid_date(movements, "store_id", "product_code")
        .filter(
            is_purchase() & (col("day") < first_week + timedelta(weeks=horizon_weeks))
        )
        .withColumn("week", floor(datediff("day", lit(first_week)) / 7))
        .groupBy("store_id", "product_code")
        .agg(
            F.sum(when(week < 0, decayed_qty)).alias("past"),
            total("qty_milli", week.between(-_LEVEL_WEEKS, -1)).alias("recent"),
            array(
                *(total("qty_milli", week == offset) for offset in range(horizon_weeks))
            ).alias("actual"),
        )
    )
    series = materialize(series.filter(col("past").isNotNull()), "series")
    total_past, total_recent = series.agg(F.sum("past"), total("recent")).first()
    series_share = col("past") / (total_past or 1.0)
    store_share, product_share = (
        F.sum(series_share).over(Window.partitionBy(c))
        for c in ("store_id", "product_code")
    )
    blended_share = (
        _SERIES_WEIGHT * series_share
        + (1 - _SERIES_WEIGHT) * store_share * product_share
    )
    forecasts = series.withColumn(
        "forecast_milli", blended_share * (total_recent / _LEVEL_WEEKS)
    )
    return forecasts.select(
        "*", posexplode("actual").alias("ahead", "actual_milli")
    ).select(
        "store_id",
        "product_code",
        date_add(lit(first_week), col("ahead") * 7).alias("week_start"),
        "actual_milli",
        "forecast_milli",
    )


def price_elasticity(movements: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price to each product's sale lines."""
    log_price = log(to_currency("price_cents"))
    log_qty = log(to_units("qty_milli"))
    has_variance = expr(
        "min(price_cents) < max(price_cents) AND min(qty_milli) < max(qty_milli)"
    )
    regression_stats = (
        movements.filter(is_purchase() & (col("price_cents") > 0))
        .filter(col("product_code").isNotNull())
        .withColumns({"x": log_price, "y": log_qty})
        .groupBy("product_code")
        .agg(
            count("*").alias("row_count"),
            regr_slope("y", "x").alias("elasticity"),
            regr_intercept("y", "x").alias("intercept"),
            regr_r2("y", "x").alias("r_squared"),
            has_variance.alias("varies"),
        )
    )
    return regression_stats.filter(col("varies") & (col("row_count") >= min_rows)).drop(
        "varies"
    )
