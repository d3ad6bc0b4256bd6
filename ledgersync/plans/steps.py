"""Individual feed transformations over a folder of Parquet tables.

Use these to debug a missing or incorrect ledger row by inspecting the output of a single filter,
join or conversion. They call the same code as the feeds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgersync.functions import codes, contacts, dates, money
from ledgersync.functions.positions import (
    FEED_KEY,
    SOURCE_KEY,
    is_after,
    position,
    unpack_position,
)
from ledgersync.operators.running import add_row_number
from ledgersync.plans import joins
from ledgersync.plans.feeds import (
    FEED_SCHEMA,
    FEEDS,
    RETURNS,
    SALES,
    Feed,
    delivery_order,
    union_all,
)
from ledgersync.plans.queries import union_feeds
from ledgersync.plans.scope import (
    BACKFILL_DAYS,
    BOARDS_CATEGORY,
    HOME_STORE,
    Scope,
    between_days,
    is_return,
    listed_products_scope,
)
from ledgersync.sources.cursors import saved_position
from ledgersync.sources.tables import Sources, from_parquet
from ledgersync.storage.scratch import materialize

_AMOUNT_OPERANDS = ("txn_id", "qty_milli", "price_cents", "discount_cents")


def filter_store(spark: SparkSession, folder: str) -> DataFrame:
    """Filter sale headers to the home store."""
    return from_parquet(spark, folder)["sale_header"].filter(
        Scope(HOME_STORE).in_store()
    )


def filter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Filter sale lines to listed products that are in the catalogue."""
    sources = from_parquet(spark, folder)
    scope = listed_products_scope(sources).resolve(sources)
    return scope.keep_products(sources["sale_line"], sources["product"])


def filter_category(spark: SparkSession, folder: str) -> DataFrame:
    """Filter sale lines to the boards category."""
    sources = from_parquet(spark, folder)
    scope = Scope(categories=[BOARDS_CATEGORY])
    return scope.keep_products(sources["sale_line"], sources["product"])


def filter_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Filter movements to returns."""
    return from_parquet(spark, folder)["movement"].filter(is_return())


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Filter sale headers to the default backfill month."""
    return from_parquet(spark, folder)["sale_header"].filter(
        between_days(*BACKFILL_DAYS)
    )


def filter_after_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Filter sale headers from all stores to those after the saved sales cursor."""
    sources = from_parquet(spark, folder)
    cursor = saved_position(sources["sync_cursor"], SALES.name)
    return sources["sale_header"].filter(is_after(cursor))


def join_line_header(spark: SparkSession, folder: str) -> DataFrame:
    """Join sale lines to all headers with the same transaction ID, regardless of store."""
    sources = from_parquet(spark, folder)
    return joins.join_line_header(sources["sale_line"], sources["sale_header"])


def join_line_price(spark: SparkSession, folder: str) -> DataFrame:
    """Join sale lines to all matching price rows."""
    sources = from_parquet(spark, folder)
    return joins.join_line_price(sources["sale_line"], sources["sale_price"])


def join_client(spark: SparkSession, folder: str) -> DataFrame:
    """Join sale headers to all matching client rows."""
    sources = from_parquet(spark, folder)
    return joins.join_client(sources["sale_header"], sources["client"])


def join_product(spark: SparkSession, folder: str) -> DataFrame:
    """Join sale lines to the catalogue on the exact product code."""
    sources = from_parquet(spark, folder)
    return joins.join_product(sources["sale_line"], sources["product"])


def join_category(spark: SparkSession, folder: str) -> DataFrame:
    """Join sale lines to their product and its category."""
    return joins.join_category(
        join_product(spark, folder), from_parquet(spark, folder)["category"]
    )


def join_return_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Join returned items to all invoices with the same transaction ID and store."""
    invoices = from_parquet(spark, folder)["return_invoice"]
    return joins.join_return_invoice(filter_returns(spark, folder), invoices)


def project_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Project the sales feed in source encodings: date keys, thousandths and cents."""
    return _project_feed(SALES, from_parquet(spark, folder)).select(*FEED_SCHEMA)


def project_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Project the returns feed in source encodings: date keys, thousandths, unrounded amounts."""
    return _project_feed(RETURNS, from_parquet(spark, folder)).select(*FEED_SCHEMA)


def normalize_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed row's date, quantity and value before and after normalization."""
    sources = from_parquet(spark, folder)
    raw_cols = {
        "qty_milli": col("quantity"),
        "source_value": col("total_value").cast("double"),
    }
    df = union_all(
        f.normalize(_project_feed(f, sources).withColumns(raw_cols)) for f in FEEDS
    )
    normalized_cols = ("col_date", "payment_date", "quantity", "total_value")
    return df.select("feed", *FEED_KEY, *raw_cols, *normalized_cols)


def sort_by_cursor_key(spark: SparkSession, folder: str) -> DataFrame:
    """Number the rows of both feeds in cursor order, sales first.

    Ties on the cursor key are broken by the remaining columns, so positions are deterministic.
    """
    df = materialize(union_feeds(spark, folder), "feeds")
    return add_row_number(
        df, [*delivery_order(), *df.drop("feed", *FEED_KEY).columns], "position"
    )


def date_key_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each header's date key to a string."""
    return _select_header_dates(
        spark, folder, dates.date_key_text("date_key").alias("date_text")
    )


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each header's date key string as a date, or null if it is invalid."""
    parsed_date = dates.parse_date(dates.date_key_text("date_key"))
    return _select_header_dates(spark, folder, parsed_date.alias("col_date"))


def format_date(spark: SparkSession, folder: str) -> DataFrame:
    """Format each header's date as the ISO string used in the sheet."""
    return _select_header_dates(
        spark, folder, dates.iso_date(dates.to_date("date_key")).alias("iso_date")
    )


def encode_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each header's cursor position and its parsed date re-encoded as a date key."""
    return from_parquet(spark, folder)["sale_header"].select(
        *SOURCE_KEY,
        *unpack_position(position(), prefix="cursor_"),
        dates.to_date_key(dates.to_date("date_key")).alias("valid_date_key"),
    )


def format_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Format each client's phone number as it appears in the feeds."""
    clients = from_parquet(spark, folder)["client"].select(
        "client_id", "area_code", "phone"
    )
    return clients.withColumn("number", contacts.format_phone())


def sale_order_code(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each header's order code."""
    code = codes.sale_order_code().alias("order_code")
    headers = from_parquet(spark, folder)["sale_header"]
    return headers.select("txn_id", "invoice_no", "invoice_series", code)


def return_order_code(spark: SparkSession, folder: str) -> DataFrame:
    """Select each return's document and the order code derived from it."""
    code = codes.return_order_code().alias("order_code")
    return filter_returns(spark, folder).select("txn_id", "doc", code)


def trim_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each sale line's SKU from its product code."""
    lines = from_parquet(spark, folder)["sale_line"]
    return lines.select("txn_id", "product_code", codes.sku().alias("sku"))


def scale_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each sale line's quantity from thousandths to units."""
    lines = from_parquet(spark, folder)["sale_line"]
    return lines.select(
        "txn_id", "qty_milli", money.to_units("qty_milli").alias("quantity")
    )


def scale_price(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each unit price from cents to currency units."""
    prices = from_parquet(spark, folder)["sale_price"].select(
        "txn_id", "unit_price_cents"
    )
    return prices.withColumn("unit_price", money.to_currency("unit_price_cents"))


def return_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each return's unrounded amount, negative as in the live ledger."""
    return _select_return_amounts(spark, folder, money.movement_value())


def return_value_negated(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each return's unrounded amount, positive as in a backfill."""
    return _select_return_amounts(spark, folder, money.negate(money.movement_value()))


def round_half_even(spark: SparkSession, folder: str) -> DataFrame:
    """Round each return's amount to cents using half-even rounding."""
    return _select_return_amounts(
        spark, folder, money.round_half_even(money.movement_value(), 2)
    )


def _project_feed(feed: Feed, sources: Sources) -> DataFrame:
    return feed.project(
        feed.items(sources, listed_products_scope(sources).resolve(sources), lit(True))
    )


def _select_header_dates(
    spark: SparkSession, folder: str, derived_col: Column
) -> DataFrame:
    return from_parquet(spark, folder)["sale_header"].select(
        "txn_id", "date_key", derived_col
    )


def _select_return_amounts(
    spark: SparkSession, folder: str, amount: Column
) -> DataFrame:
    return filter_returns(spark, folder).select(
        *_AMOUNT_OPERANDS, amount.alias("amount")
    )
