from collections import Counter
from datetime import date

import pytest

from ledgersync.functions.positions import Position, is_after
from ledgersync.jobs.sync import pending_rows
from ledgersync.plans.facts import (
    FACTS,
    build_facts,
    read_facts,
    refresh_facts,
    restate_facts,
    save_facts,
)
from ledgersync.plans.feeds import FEED_SCHEMA, RETURNS, SALES, build_combined_feed
from ledgersync.plans.scope import Scope, between_days, listed_products_scope
from ledgersync.reports.sales import compare_fact_versions
from ledgersync.storage.tables import TableSet
from tests.compare import to_multiset, get_physical_plan
from tests.made_up import SHOP_SCOPE, shop_with_edit, shop_with_sale

OUTPUT_COLUMNS = (
    "col_date",
    "col_nfno",
    "number",
    "order_code",
    "sku",
    "quantity",
    "total_value",
)
PHONE = "(11)987654321"


def test_sales_rows(shop):
    assert to_multiset(SALES.extract(shop, SHOP_SCOPE), *OUTPUT_COLUMNS) == Counter(
        [
            (date(2026, 1, 5), 500, PHONE, "500/1", "101", 2.5, 199.9),
            (date(2026, 1, 5), 501, None, "501/1", "102", 1.0, 5.5),
            (date(2026, 1, 5), 499, PHONE, "499/1", "101", 1.0, 180.0),
            (date(2026, 1, 31), 502, PHONE, "502/2", "101", 1.0, 100.0),
            (date(2026, 1, 31), 502, PHONE, "502/2", "101", 1.0, 110.0),
            (date(2026, 1, 31), 502, PHONE, "502/2", "101", 2.0, 100.0),
            (date(2026, 1, 31), 502, PHONE, "502/2", "101", 2.0, 110.0),
            (date(2026, 2, 1), 503, PHONE, None, "101", 1.0, 199.9),
        ]
    )


def test_returns_rows(shop):
    assert to_multiset(RETURNS.extract(shop, SHOP_SCOPE), *OUTPUT_COLUMNS) == Counter(
        [
            (date(2026, 1, 1), 900, PHONE, "500/12", "101", -2.0, -404.8),
            (date(2026, 1, 6), 901, None, "/12", "102", -0.5, -0.12),
            (date(2026, 1, 7), 902, PHONE, "7/1/", "101", -0.5, -1.01),
            (date(2026, 1, 8), 903, PHONE, None, "101", -1.0, None),
            (None, 906, PHONE, "8/1", "101", -1.0, -11.0),
        ]
    )


def test_both_feeds_match_declared_schema(shop):
    for feed in (SALES, RETURNS):
        df = feed.extract(shop, SHOP_SCOPE)
        assert df.select(*FEED_SCHEMA).dtypes == list(FEED_SCHEMA.items())


def test_cursor_filter_is_exclusive_and_date_range_is_inclusive(shop):
    def count_by_invoice(window=None):
        return to_multiset(build_combined_feed(shop, SHOP_SCOPE, window), "col_nfno")

    assert count_by_invoice() - count_by_invoice(is_after((20260105, 36000, 500))) == {
        (500,): 1,
        (900,): 1,
    }
    assert count_by_invoice() - count_by_invoice(between_days(20260101, 20260131)) == {
        (503,): 1,
        (906,): 1,
    }
    with pytest.raises(ValueError, match="after the last day"):
        between_days(20260201, 20260101)


def test_scope_filters_by_category_store_and_empty_product_list(shop):
    assert to_multiset(SALES.extract(shop, Scope(1, categories=[5])), "sku") == {
        ("101",): 7,
        ("104",): 1,
    }
    assert to_multiset(SALES.extract(shop, Scope(2)), "col_nfno") == {(504,): 1}
    assert SALES.extract(shop, Scope(1, products=[])).isEmpty()


def test_long_product_list_falls_back_to_join_with_same_result(shop, monkeypatch):
    filtered_df = build_combined_feed(shop, listed_products_scope(shop))
    monkeypatch.setattr("ledgersync.plans.scope.MAX_CODES_IN_FILTER", 2)
    joined_df = build_combined_feed(shop, listed_products_scope(shop))
    assert "In(product_code" in get_physical_plan(
        filtered_df
    ) and "In(product_code" not in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(filtered_df)


def test_incremental_filters_are_pushed_down_to_all_large_tables(shop):
    cursor = Position(20260131, 0, 0)
    sales_filters, returns_filters = (
        [
            line
            for line in get_physical_plan(df).splitlines()
            if line.startswith("PushedFilters")
        ]
        for df in (
            pending_rows(feed, shop, SHOP_SCOPE, cursor) for feed in (SALES, RETURNS)
        )
    )
    for filters in (sales_filters, returns_filters):
        (event_filter,) = (f for f in filters if "GreaterThan(date_key,20260131)" in f)
        assert "EqualTo(store_id,1)" in event_filter
    assert (
        sum(
            "GreaterThanOrEqual(txn_id,4)" in f and "product_code" in f
            for f in sales_filters
        )
        == 2
    )


def test_facts_store_line_amounts_and_support_partition_pruning(spark, shop, root):
    tables = TableSet(spark, root)
    save_facts(build_facts(shop), tables)
    february_df = read_facts(tables, "sales", "2026-02")
    assert to_multiset(february_df, "txn_id", "amount_cents") == {(5, 19990): 1}
    assert (
        "= 2026-02"
        in get_physical_plan(february_df).split("PartitionFilters")[1].splitlines()[0]
    )
    amounts = to_multiset(
        read_facts(tables).filter("txn_id IN (1, 21)"), "amount_cents"
    )
    assert amounts == {(49975,): 1, (-40480,): 1}


def test_refresh_rebuilds_only_recent_partitions(spark, sources_of, root):
    tables = TableSet(spark, root)
    save_facts(build_facts(sources_of(**shop_with_sale(20260301))), tables)
    january_partitions = {
        folder for folder in tables.folders(FACTS) if folder.endswith("2026-01")
    }
    updated_sources = sources_of(**shop_with_sale(20260203))
    refresh_facts(updated_sources, tables, since=date(2026, 2, 15))
    assert to_multiset(read_facts(tables)) == to_multiset(build_facts(updated_sources))
    assert january_partitions < set(tables.folders(FACTS))


def test_restatement_replaces_only_specified_transactions(spark, sources_of, root):
    tables = TableSet(spark, root)
    original_data = shop_with_sale(20260301)
    save_facts(build_facts(sources_of(**original_data)), tables)
    before_df = read_facts(tables)
    january_partitions = {f for f in tables.folders(FACTS) if f.endswith("-01")}
    restated_data = shop_with_edit(
        "sale_header", 50, original_data, date_key=20260203, client_id=2
    )
    sources_with_unrelated_edit = sources_of(
        **shop_with_edit("sale_line", 1, restated_data, qty_milli=1)
    )
    for _ in range(2):
        restate_facts(
            sources_with_unrelated_edit, tables, spark.range(50, 52).toDF("txn_id")
        )
        assert to_multiset(read_facts(tables)) == to_multiset(
            build_facts(sources_of(**restated_data))
        )
    assert january_partitions < set(tables.folders(FACTS))
    assert set(
        to_multiset(
            compare_fact_versions(before_df, read_facts(tables)).filter(
                "month > '2026-01-01'"
            )
        )
    ) == {
        ("sales", 1, date(2026, 2, 1), 1, 2, 1000, 2000, 19990, 20090, 1, 2),
        ("sales", 1, date(2026, 3, 1), 1, 0, 1000, 0, 100, 0, 1, 0),
    }
