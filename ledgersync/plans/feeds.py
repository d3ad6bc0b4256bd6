"""The two ledger feeds: one row per sale line and one row per returned item.

Both share a schema, but ``total_value`` is the unit price for a sale and the full line amount for
a return. Its sum is a control total, not revenue; see `plans.facts` for additive amounts.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ledgersync.functions import codes, money
from ledgersync.functions.columns import ColumnOrName, Schema
from ledgersync.functions.contacts import format_phone
from ledgersync.functions.dates import to_date
from ledgersync.functions.positions import FEED_KEY
from ledgersync.operators.ranges import build_range_predicate
from ledgersync.plans.joins import returned_items, sold_items
from ledgersync.plans.scope import Scope
from ledgersync.sources.tables import Sources

# The columns of the output sheet, in order.
SHEET_SCHEMA: Schema = {
    "col_time": "int",
    "col_nfno": "bigint",
    "col_date": "date",
    "document": "string",
    "client_internal_code": "bigint",
    "client_name": "string",
    "number": "string",
    "email": "string",
    "order_code": "string",
    "payment_date": "date",
    "sku": "string",
    "product_description": "string",
    "category": "string",
    "quantity": "double",
    "total_value": "double",
}
# Keep the raw date key, because cursors must also advance past rows with invalid dates.
FEED_SCHEMA: Schema = {**SHEET_SCHEMA, "date_key": "int"}


@dataclass(frozen=True)
class Feed:
    """A feed definition: its event table, joins, and order code and value expressions."""

    name: str
    event_table: str
    items: Callable[[Sources, Scope, Column], DataFrame]
    order_code: Callable[[], Column]
    source_value: Callable[[], Column]
    ledger_value: Callable[[ColumnOrName], Column]

    def extract(
        self, sources: Sources, scope: Scope, window: Column | None = None
    ) -> DataFrame:
        """Return the feed's rows in ledger units, with ``feed``, ``store_id`` and ``posted_at``.

        ``window`` is a predicate on ``date_key``, ``time_s`` and ``invoice_no``.
        """
        window = lit(True) if window is None else window
        return self.normalize(
            self.project(self.items(sources, scope.resolve(sources), window))
        )

    def project(self, items: DataFrame) -> DataFrame:
        """Project joined items onto the feed's columns, keeping the source encodings."""
        projected = items.withColumnsRenamed(
            {
                "time_s": "col_time",
                "tax_id": "document",
                "client_id": "client_internal_code",
                "product_name": "product_description",
                "category_name": "category",
            }
        ).withColumns(
            {
                "feed": lit(self.name),
                "col_nfno": col("invoice_no"),
                "col_date": col("date_key"),
                "number": format_phone(),
                "order_code": self.order_code(),
                "payment_date": col("date_key"),
                "sku": codes.sku(),
                "quantity": col("qty_milli"),
                "total_value": self.source_value(),
            }
        )
        return projected.selectExpr("feed", *FEED_SCHEMA, "store_id", "posted_at")

    def normalize(self, df: DataFrame) -> DataFrame:
        """Convert projected rows to dates, whole units and currency."""
        event_date = to_date("date_key")
        return df.withColumns(
            {
                "col_date": event_date,
                "payment_date": event_date,
                "quantity": money.to_units("quantity"),
                "total_value": self.ledger_value("total_value"),
            }
        )

    def owns_row(self) -> Column:
        return col("feed") == self.name


SALES = Feed(
    name="sales",
    event_table="sale_header",
    items=sold_items,
    order_code=codes.sale_order_code,
    source_value=lambda: col("unit_price_cents"),
    ledger_value=money.to_currency,
)
RETURNS = Feed(
    name="returns",
    event_table="movement",
    items=returned_items,
    order_code=codes.return_order_code,
    source_value=money.movement_value,
    ledger_value=lambda amount: money.round_half_even(amount, 2),
)
# In delivery order.
FEEDS = (SALES, RETURNS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def build_combined_feed(
    sources: Sources, scope: Scope, window: Column | None = None
) -> DataFrame:
    """Union the sales and returns feeds, keeping duplicates."""
    scope = scope.resolve(sources)
    return union_all(feed.extract(sources, scope, window) for feed in FEEDS)


def delivery_order() -> list[Column]:
    """Return the sort keys: sales before returns, then date, time and invoice, nulls first."""
    return [RETURNS.owns_row(), *map(col, FEED_KEY)]


def prune_sources_to_window(sources: Sources, scope: Scope, window: Column) -> Sources:
    """Filter lines and prices to the transaction ID ranges of the headers in the window.

    Neither table has a date column, so a nightly sync would otherwise scan and join their full
    history. The feed's output is unchanged. Eagerly runs a small Spark job over the headers.
    """
    headers = sources["sale_header"].filter(scope.in_store() & window)
    txn_predicate = build_range_predicate(headers, "txn_id")
    return sources.replace(
        sale_line=sources["sale_line"].filter(txn_predicate),
        sale_price=sources["sale_price"].filter(txn_predicate),
    )
