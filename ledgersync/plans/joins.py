"""Joins between the source tables.

All joins are inner equi-joins: a null or unmatched key drops the row, and a duplicate key causes
fan-out. The audits measure both effects. No join has a broadcast hint; Spark broadcasts a side
that is small enough and otherwise shuffles and splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest

from ledgersync.plans.scope import Scope, is_return
from ledgersync.sources.tables import Sources

LINE_KEY = ["txn_id", "store_id", "product_code"]
INVOICE_KEY = ["txn_id", "store_id"]


def join_line_price(
    lines: DataFrame, prices: DataFrame, store_col: str = "store_id"
) -> DataFrame:
    """Join lines to prices on transaction, product and the line's own store (``store_col``)."""
    prices = prices.withColumnRenamed("store_id", store_col)
    return lines.join(prices, ["txn_id", store_col, "product_code"])


def join_line_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join lines to headers on ``txn_id`` only, taking ``store_id`` from the header."""
    return lines.withColumnRenamed("store_id", "line_store_id").join(headers, "txn_id")


def join_client(df: DataFrame, clients: DataFrame) -> DataFrame:
    return df.join(clients, "client_id")


def join_product(df: DataFrame, products: DataFrame) -> DataFrame:
    return df.join(products, "product_code")


def join_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    return df.join(categories, "category_id")


def join_return_invoice(movements: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add the invoice number and set ``posted_at`` to the later of the two posting times."""
    joined = movements.join(
        invoices.withColumnRenamed("posted_at", "invoiced_at"), INVOICE_KEY
    )
    with_posted_at = joined.withColumn(
        "posted_at", greatest("posted_at", "invoiced_at")
    )
    return with_posted_at.drop("invoiced_at")


def sold_items(sources: Sources, scope: Scope, window: Column) -> DataFrame:
    """Join sale lines to their price, header, client, product and category.

    Spark does not reorder joins without table statistics, so the join order is set here. With a
    restricted scope, the header join filters the lines before the client join. With the full
    scope, clients are joined to headers, which have fewer rows than lines; the next shuffle then
    evens out the skew from the walk-in account. Product names are joined last in both cases.
    """
    headers = sources["sale_header"].filter(scope.in_store() & window)
    lines = scope.keep_products(sources["sale_line"], sources["product"])
    prices = scope.keep_products(sources["sale_price"], sources["product"])
    if scope.store is None and scope.takes_all_products:
        sales = join_client(headers, sources["client"])
        items = join_line_header(join_line_price(lines, prices), sales)
    else:
        priced_lines = join_line_price(
            join_line_header(lines, headers), prices, "line_store_id"
        )
        items = join_client(priced_lines, sources["client"])
    return _join_dimensions(items, sources, scope)


def returned_items(sources: Sources, scope: Scope, window: Column) -> DataFrame:
    """Join negative-quantity movements to their invoice, client, product and category.

    ``window`` may reference the invoice number, so it is applied after the invoice join. Spark
    still pushes its date and time predicates down to the movement scan.
    """
    returns = sources["movement"].filter(scope.in_store() & is_return())
    returns = scope.keep_products(returns, sources["product"])
    invoiced = join_return_invoice(returns, sources["return_invoice"]).filter(window)
    return _join_dimensions(join_client(invoiced, sources["client"]), sources, scope)


def _join_dimensions(items: DataFrame, sources: Sources, scope: Scope) -> DataFrame:
    with_product = join_product(items, scope.catalogue(sources["product"]))
    return join_category(with_product, sources["category"])
