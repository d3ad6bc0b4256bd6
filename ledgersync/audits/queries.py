"""Run the audits on a folder of Parquet tables, for the home store and the listed products."""

from pyspark.sql import DataFrame, SparkSession

from ledgersync.audits import (
    allocation,
    catalogue,
    contacts,
    delivery,
    drops,
    invoices,
    keys,
    prices,
    returns,
    sheet,
)
from ledgersync.functions.positions import ORIGIN, is_after
from ledgersync.plans.feeds import build_combined_feed
from ledgersync.plans.scope import BOARDS_CATEGORY, HOME_STORE, listed_products_scope
from ledgersync.sources.tables import from_parquet


def sales_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize sale lines by the join or filter that drops them from the sales feed."""
    sources = from_parquet(spark, folder)
    return drops.sales_drop_reasons(sources, listed_products_scope(sources))


def returns_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize negative movements by the join or filter that drops them from the returns feed."""
    sources = from_parquet(spark, folder)
    return drops.returns_drop_reasons(sources, listed_products_scope(sources))


def price_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sale lines that fan out in the feed because they match multiple price rows."""
    sources = from_parquet(spark, folder)
    return keys.price_fanout(sources["sale_line"], sources["sale_price"])


def cross_store_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines that join to another store's sale header, per pair of stores."""
    sources = from_parquet(spark, folder)
    return keys.count_cross_store_lines(sources["sale_header"], sources["sale_line"])


def repeated_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate and conflicting join keys per table."""
    return keys.repeated_keys(from_parquet(spark, folder))


def invoice_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoice numbers missing from each store's series."""
    return invoices.find_invoice_gaps(from_parquet(spark, folder)["sale_header"])


def invoice_sequence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoice numbers reused by multiple sales or issued out of chronological order."""
    return invoices.find_irregular_invoices(from_parquet(spark, folder)["sale_header"])


def uninvoiced_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize uninvoiced refunds, which are excluded from the ledger, per store and month."""
    sources = from_parquet(spark, folder)
    return invoices.summarize_uninvoiced_returns(
        sources["movement"], sources["return_invoice"]
    )


def movement_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find quantity mismatches between the sale lines and the movement log."""
    sources = from_parquet(spark, folder)
    return keys.find_movement_mismatches(sources["sale_line"], sources["movement"])


def scope_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the product list and the boards category."""
    sources = from_parquet(spark, folder)
    return catalogue.find_scope_mismatches(
        sources, sources["listed_product"], BOARDS_CATEGORY, HOME_STORE
    )


def product_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find product codes missing from the catalogue and suggest corrections."""
    return catalogue.find_unknown_codes(from_parquet(spark, folder))


def late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving rows that a nightly sync skips as they sort at or before its cursor."""
    sources = from_parquet(spark, folder)
    return delivery.find_late_rows(
        build_combined_feed(sources, listed_products_scope(sources))
    )


def closing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's completeness by arrival delay in days."""
    sources = from_parquet(spark, folder)
    return delivery.summarize_arrival_delays(
        build_combined_feed(sources, listed_products_scope(sources))
    )


def cursor_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Count future-dated rows, and the rows they would make the cursor skip, for all stores."""
    sources = from_parquet(spark, folder)
    return delivery.summarize_future_dated_rows(
        build_combined_feed(sources, listed_products_scope(sources, store=None))
    )


def batch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed rows by the ``sync_cursor`` commit that covers them, plus the pending backlog."""
    sources = from_parquet(spark, folder)
    deliverable_rows = build_combined_feed(
        sources, listed_products_scope(sources), is_after(ORIGIN)
    )
    return delivery.attribute_rows_to_batches(deliverable_rows, sources["sync_cursor"])


def sheet_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize exported text cells that a spreadsheet would read as formulas, numbers or dates."""
    sources = from_parquet(spark, folder)
    return sheet.summarize_cell_risks(
        build_combined_feed(sources, listed_products_scope(sources))
    )


def client_contact_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each client's tax id, phone and email, and count the affected sales."""
    sources = from_parquet(spark, folder)
    return contacts.validate_contacts(sources["client"], sources["sale_header"])


def return_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Match each returned item to its original sale."""
    sources = from_parquet(spark, folder)
    return returns.match_returns_to_sales(sources["movement"], sources["sale_header"])


def order_code_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrected order codes for manually entered returns that do not match their sale."""
    sources = from_parquet(spark, folder)
    return returns.suggest_order_code_repairs(
        sources["movement"], sources["sale_header"]
    )


def over_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders where a product's returned quantity exceeds the quantity sold."""
    sources = from_parquet(spark, folder)
    return returns.find_over_returns(
        sources["movement"], sources["sale_header"], sources["sale_line"]
    )


def return_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each refund price with the price the client last paid."""
    return returns.compare_refund_prices(from_parquet(spark, folder)["movement"])


def return_fifo_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate returned quantities to the client's earlier purchases in FIFO order."""
    return allocation.allocate_returns(from_parquet(spark, folder)["movement"])


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find unit prices that are outliers relative to their product's median."""
    return prices.find_price_outliers(from_parquet(spark, folder)["sale_price"])


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return price validity periods per store and product."""
    return prices.price_history(from_parquet(spark, folder)["movement"])
