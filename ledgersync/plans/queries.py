"""Feed and fact table queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgersync.plans.facts import build_facts, read_facts, save_facts
from ledgersync.plans.feeds import FEED_SCHEMA, RETURNS, SALES, build_combined_feed
from ledgersync.plans.scope import (
    BOARDS_CATEGORY,
    HOME_STORE,
    Scope,
    listed_products_scope,
)
from ledgersync.sources.tables import from_parquet
from ledgersync.storage.scratch import scratch_path
from ledgersync.storage.tables import TableSet


def sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home store's sale lines for listed products, in ledger units."""
    sources = from_parquet(spark, folder)
    return SALES.extract(sources, listed_products_scope(sources)).select(*FEED_SCHEMA)


def returns_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home store's invoiced returns for listed products, in the shared feed schema."""
    sources = from_parquet(spark, folder)
    return RETURNS.extract(sources, listed_products_scope(sources)).select(*FEED_SCHEMA)


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Union both feeds for the home store and listed products, with a ``feed`` column."""
    sources = from_parquet(spark, folder)
    return build_combined_feed(sources, listed_products_scope(sources)).select(
        "feed", *FEED_SCHEMA
    )


def category_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Union both feeds for the home store and the boards category, including unlisted products."""
    scope = Scope(store=HOME_STORE, categories=[BOARDS_CATEGORY])
    return build_combined_feed(from_parquet(spark, folder), scope).select(
        "feed", *FEED_SCHEMA
    )


def ledger_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts for all stores to scratch storage by feed and month, and read them back."""
    tables = TableSet(spark, scratch_path(spark, "facts"))
    save_facts(build_facts(from_parquet(spark, folder)), tables)
    return read_facts(tables)
