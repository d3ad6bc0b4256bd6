"""Audits that reconcile returns with their original sales and purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
)

from ledgersync.functions.codes import (
    normalize_order_code,
    return_order_code,
    sale_order_code,
)
from ledgersync.functions.columns import total
from ledgersync.functions.dates import to_date
from ledgersync.operators.lookup import (
    as_of_join,
    skew_aware_semi_join,
    skew_aware_join,
)
from ledgersync.plans.events import with_valid_date
from ledgersync.plans.joins import LINE_KEY
from ledgersync.plans.scope import is_purchase, is_return

ORDER_KEY = ["store_id", "order_code"]
_CLIENT_PRODUCT_KEY = ["client_id", "product_code"]


def get_return_rows(movements: DataFrame) -> DataFrame:
    """Filter to negative movements and add the order code parsed from ``doc``."""
    return movements.filter(is_return()).withColumn("order_code", return_order_code())


def with_order_code(headers: DataFrame) -> DataFrame:
    return headers.withColumn("order_code", sale_order_code())


def match_returns_to_sales(movements: DataFrame, headers: DataFrame) -> DataFrame:
    """Match each returned item to the earliest sale with the same store and order code."""
    sort_key = struct(isnull("date_key"), "date_key", isnull("txn_id"), "txn_id")
    sales = with_order_code(headers).groupBy(*ORDER_KEY)
    sales = sales.agg(count("*").alias("matches"), F.min(sort_key).alias("sale"))
    return skew_aware_join(get_return_rows(movements), sales, ORDER_KEY).select(
        *LINE_KEY,
        "qty_milli",
        "order_code",
        coalesce("matches", lit(0)).alias("match_count"),
        col("sale.txn_id").alias("sale_txn_id"),
        col("sale.date_key").alias("sale_date_key"),
        datediff(to_date("date_key"), to_date("sale.date_key")).alias("days_to_return"),
    )


def suggest_order_code_repairs(movements: DataFrame, headers: DataFrame) -> DataFrame:
    """Find documents whose normalized order code matches a sale but differs from the feed's code.

    The feed keeps extra spaces and leading zeros, and truncates the series to two characters. If
    the feed's code also matches a sale, ``names_other_sale`` flags the return as booked against
    the wrong order.
    """
    documents = (
        get_return_rows(movements)
        .groupBy(
            "store_id",
            "doc",
            "order_code",
            normalize_order_code().alias("suggested_code"),
        )
        .agg(count("*").alias("item_count"))
        .filter(col("suggested_code") != col("order_code"))
    )
    sales = with_order_code(headers).select(*ORDER_KEY).distinct()
    valid_codes = sales.withColumnRenamed("order_code", "suggested_code")
    repairs = skew_aware_join(documents, valid_codes, valid_codes.columns, "semi")
    return skew_aware_join(
        repairs, sales.withColumn("exists", lit(True)), ORDER_KEY
    ).select(*documents.columns, isnotnull("exists").alias("names_other_sale"))


def find_over_returns(
    movements: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find existing orders where a product's returned quantity exceeds the quantity sold."""
    item_key = [*ORDER_KEY, "product_code"]
    returns = get_return_rows(movements).filter(col("product_code").isNotNull())
    orders = with_order_code(headers).select(*ORDER_KEY, "txn_id")
    returned = skew_aware_semi_join(returns, orders, ORDER_KEY).select(
        *item_key, "qty_milli"
    )
    sold = (
        lines.filter(is_purchase())
        .join(
            skew_aware_semi_join(orders.distinct(), returns, ORDER_KEY),
            ["txn_id", "store_id"],
        )
        .select(*item_key, "qty_milli")
    )
    balances = returned.unionByName(sold).groupBy(*item_key)
    balances = balances.agg(
        (-total("qty_milli", is_return())).alias("returned_milli"),
        total("qty_milli", is_purchase()).alias("sold_milli"),
    )
    return balances.filter(col("returned_milli") > col("sold_milli"))


def compare_refund_prices(movements: DataFrame) -> DataFrame:
    """Compare each refund price with the client's most recent purchase price for the product.

    Ties on purchase time are broken by the lowest price.
    """
    time_cols = ["date_key", "time_s"]
    df = with_valid_date(movements, *_CLIENT_PRODUCT_KEY, "time_s", "price_cents")
    returns = df.filter(is_return()).select(
        "txn_id", *_CLIENT_PRODUCT_KEY, *time_cols, "price_cents"
    )
    purchases = df.filter(is_purchase()).select(
        *_CLIENT_PRODUCT_KEY, *time_cols, "price_cents"
    )
    tiebreaker = bitwise_not("price_cents")
    return as_of_join(
        returns, purchases, _CLIENT_PRODUCT_KEY, time_cols, "paid", prefer=tiebreaker
    ).select(
        "txn_id",
        *_CLIENT_PRODUCT_KEY,
        "date_key",
        "price_cents",
        col("paid.date_key").alias("paid_date_key"),
        col("paid.price_cents").alias("paid_cents"),
        (col("price_cents") - col("paid.price_cents")).alias("excess_cents"),
    )
