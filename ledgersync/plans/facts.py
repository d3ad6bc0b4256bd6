"""The chain-wide reporting fact table, with additive measures for all stores and products."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ledgersync.functions import money
from ledgersync.functions.codes import sku
from ledgersync.functions.columns import Schema, all_not_null, matches_filters
from ledgersync.functions.dates import is_valid_date, date_to_key, month_label, to_date
from ledgersync.operators.ranges import build_range_predicate
from ledgersync.plans.feeds import RETURNS, SALES, prune_sources_to_window, union_all
from ledgersync.plans.scope import Scope
from ledgersync.sources.schemas import SOURCE_SCHEMAS
from ledgersync.sources.tables import Sources
from ledgersync.storage.scratch import materialize
from ledgersync.storage.tables import Table, TableSet, repartition_for_write

FACT_SCHEMA: Schema = {
    "feed": "string",
    "store_id": "bigint",
    "txn_id": "bigint",
    "col_date": "date",
    "client_id": "bigint",
    "sku": "string",
    "category_id": "bigint",
    "qty_milli": "bigint",
    "amount_cents": "bigint",
}
FACTS = Table(
    "facts", {**FACT_SCHEMA, "month": "string"}, partition_by=("feed", "month")
)


def build_facts(sources: Sources, date_filter: Column | None = None) -> DataFrame:
    """Build one row per sold or returned item that has a store, a valid date and an amount.

    ``date_filter`` is a predicate on ``date_key``; if omitted, the full history is included.
    """
    date_window = is_valid_date()
    if date_filter is not None:
        date_window &= date_filter
        sources = prune_sources_to_window(sources, Scope(), date_window)
    sale_columns = ["qty_milli", "unit_price_cents"]
    refund_columns = ["qty_milli", "price_cents", "discount_cents"]
    feed_amounts = [
        (SALES, sale_columns, money.sale_cents(*sale_columns)),
        (
            RETURNS,
            refund_columns,
            money.to_cents(money.movement_value(*refund_columns)),
        ),
    ]
    return union_all(
        feed.items(sources, Scope(), date_window)
        .filter(all_not_null(required_columns))
        .select(
            lit(feed.name).alias("feed"),
            "store_id",
            "txn_id",
            to_date().alias("col_date"),
            "client_id",
            sku().alias("sku"),
            "category_id",
            "qty_milli",
            amount.alias("amount_cents"),
        )
        for feed, required_columns, amount in feed_amounts
    )


def save_facts(facts: DataFrame, tables: TableSet) -> None:
    """Overwrite the fact table, partitioned by feed and month."""
    tables.replace(FACTS, _partition_by_month(facts))


def refresh_facts(sources: Sources, tables: TableSet, since: date) -> None:
    """Rebuild partitions from the month of ``since`` onward, leaving earlier months unchanged.

    If ``since`` is early enough to cover late-arriving rows, this keeps the facts current by
    reprocessing a few months instead of the full history.
    """
    new_facts = build_facts(
        sources, col("date_key") >= date_to_key(since.replace(day=1))
    )
    stale_folders = tables.folders_with(FACTS, col("month") >= f"{since:%Y-%m}")
    tables.commit(tables.write(FACTS, _partition_by_month(new_facts)), stale_folders)


def restate_facts(sources: Sources, tables: TableSet, transactions: DataFrame) -> None:
    """Recompute and replace the stored facts for each ``txn_id`` in ``transactions``.

    A transaction may be inserted, deleted, or moved to another store or month. Only its own source
    rows are joined, and only the affected months are rewritten, in a single commit.
    """
    txn_ids = materialize(transactions.select("txn_id").distinct(), "transactions")
    range_predicate = build_range_predicate(txn_ids, "txn_id")

    def filter_affected_rows(df: DataFrame) -> DataFrame:
        return df.filter(range_predicate).join(txn_ids, "txn_id", "semi")

    txn_table_names = (
        name for name, schema in SOURCE_SCHEMAS.items() if "txn_id" in schema
    )
    new_facts = build_facts(
        sources.replace(
            **{name: filter_affected_rows(sources[name]) for name in txn_table_names}
        )
    )
    stale_folders = tables.folders_with(FACTS, filter_affected_rows)
    unchanged_facts = tables.read(FACTS, stale_folders).join(txn_ids, "txn_id", "anti")
    tables.commit(
        tables.write_all(
            [(FACTS, unchanged_facts), (FACTS, _partition_by_month(new_facts))]
        ),
        stale_folders,
    )


def read_facts(
    tables: TableSet, feed: str | None = None, month: str | None = None
) -> DataFrame:
    """Read the fact table, pruning partitions by feed or ``yyyy-MM`` month if given."""
    return (
        tables.read(FACTS).filter(matches_filters(feed=feed, month=month)).drop("month")
    )


def _partition_by_month(facts: DataFrame) -> DataFrame:
    return repartition_for_write(
        FACTS, facts.withColumn("month", month_label("col_date"))
    )
