"""Report queries over a folder of Parquet tables.

Each query builds the facts it needs from the source. To run several, save the facts once with
`plans.facts.save_facts` and pass them to the report functions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersync.plans.facts import build_facts
from ledgersync.reports import baskets, clients, products, sales, sketches
from ledgersync.sources.tables import from_parquet
from ledgersync.storage.scratch import scratch_path
from ledgersync.storage.tables import TableSet

REPORT_DATE = date(2026, 7, 1)


def _load_facts(spark: SparkSession, folder: str) -> DataFrame:
    return build_facts(from_parquet(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the facts to one row per sale or return."""
    return sales.order_totals(_load_facts(spark, folder))


def daily_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's daily sales, returns and net amount."""
    return sales.daily_net_sales(_load_facts(spark, folder))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up net metrics by month, category and product, with subtotals."""
    return sales.category_rollup(_load_facts(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible sample of 20 orders per feed, store and month."""
    return sales.audit_sample(_load_facts(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products per store and month."""
    return products.top_products(_load_facts(spark, folder))


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return rates per product."""
    return products.return_rates(_load_facts(spark, folder))


def rolling_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net quantity per store and product over the trailing 7 and 28 days."""
    return products.rolling_sales(_load_facts(spark, folder))


def monthly_quantity_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot net quantities to one row per store, product and year, with a column per month."""
    return products.monthly_quantities(_load_facts(spark, folder))


def client_statement(spark: SparkSession, folder: str) -> DataFrame:
    """List each client's sales and returns with a running total."""
    return clients.statements(_load_facts(spark, folder))


def client_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Rank clients by net amount and assign ABC classes by cumulative share."""
    return clients.abc_classes(_load_facts(spark, folder))


def client_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's recency, frequency and monetary scores as of the report date."""
    return clients.compute_rfm_scores(_load_facts(spark, folder), REPORT_DATE)


def client_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and sales by first-purchase month."""
    return clients.cohorts(_load_facts(spark, folder))


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that are frequently bought together, with confidence and lift."""
    return baskets.find_frequent_pairs(from_parquet(spark, folder)["sale_line"])


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two or more products."""
    return baskets.frequent_sets(from_parquet(spark, folder)["sale_line"])


def approx_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers by product and month from sketches written to scratch storage."""
    tables = TableSet(spark, scratch_path(spark, "sketches"))
    sketches.add_buyer_sketches(from_parquet(spark, folder)["movement"], 1, tables)
    return sketches.estimate_active_clients(tables.read(sketches.BUYER_SKETCHES))


def approx_posting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate posting delay quantiles per store."""
    return sketches.estimate_posting_delays(from_parquet(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent products and clients (heavy hitters) in the movement log."""
    movements = from_parquet(spark, folder)["movement"]
    return sketches.find_heavy_hitters(movements, ["product_code", "client_id"])
