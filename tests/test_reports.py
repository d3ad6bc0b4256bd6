"""Test each report on a small fact table against hand-calculated results."""

from datetime import date
from math import log

import pytest

from ledgersync.models.demand import price_elasticity
from ledgersync.plans.facts import FACT_SCHEMA
from ledgersync.reports import clients, products, sales
from ledgersync.storage.frames import create_literal_df
from tests.compare import assert_rows, to_multiset
from tests.made_up import make_row

LAST_YEAR = date(2025, 1, 1)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def january(day: int) -> date:
    return JANUARY.replace(day=day)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        # feed, store, transaction, day, client, sku, category, quantity, amount
        ("sales", 1, 1, "2025-01-01", 7, "a", 5, 1, 100),
        ("sales", 1, 2, "2026-01-05", 7, "a", 5, 2, 200),
        ("sales", 1, 2, "2026-01-05", 7, "a", 5, 2, 200),
        ("sales", 1, 2, "2026-01-05", 7, "b", 5, 4, 400),
        ("sales", 1, 3, "2026-01-05", 8, "c", 6, 1, 90),
        ("sales", 1, 3, "2026-01-11", 6, "a", 5, 1, 50),
        ("returns", 1, 4, "2026-01-12", 7, "a", 5, -1, -100),
        ("sales", 1, 6, "2026-02-01", 8, "a", 5, 1, 80),
        ("returns", 2, 5, "2026-02-01", 8, "d", 6, -1, -20),
    ]
    return create_literal_df(spark, rows, FACT_SCHEMA)


def test_order_totals(facts):
    assert_rows(
        sales.order_totals(facts).filter("txn_id IN (2, 3, 4)"),
        ("sales", 1, 2, january(5), 7, 3, 2, 1, 8, 800, "a"),
        ("sales", 1, 3, january(5), 8, 2, 2, 2, 2, 140, "c"),
        ("returns", 1, 4, january(12), 7, 1, 1, 1, -1, -100, "a"),
    )


def test_order_totals_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sales, "_BYTES_PER_TASK", 4096, raising=False)

    def get_max_partition_size(order_count: int) -> int:
        path = str(tmp_path / f"{order_count} orders, 100%")
        spark.range(order_count, numPartitions=1).selectExpr(
            "'sales'", "1L", "id", "DATE '2026-01-05'", "7L", "'a'", "5L", "1L", "100L"
        ).toDF(*FACT_SCHEMA).write.parquet(path)
        totals = sales.order_totals(spark.read.parquet(path))
        partition_sizes = to_multiset(totals.selectExpr("spark_partition_id()"))
        assert partition_sizes.total() == order_count
        return max(partition_sizes.values())

    base_count = 1000 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(5 * base_count) < 1.5 * get_max_partition_size(
        base_count
    )


def test_order_totals_merges_partial_aggregates_of_large_order(spark):
    lines = [("sales", 1, 1, "2026-01-05", 900 - n, "a", 5, 1, n) for n in range(200)]
    lines.append(("sales", 1, 1, "2026-01-06", 2, "b", 6, 1, 19_899))
    assert_rows(
        sales.order_totals(create_literal_df(spark, lines, FACT_SCHEMA)),
        ("sales", 1, 1, january(5), 701, 201, 2, 2, 201, 39_799, "a"),
    )


def test_daily_net_sales(facts):
    assert_rows(
        sales.daily_net_sales(facts),
        (1, LAST_YEAR, 100, 0, 100, 1, 1, 100),
        (1, january(5), 890, 0, 890, 2, 2, 890),
        (1, january(11), 50, 0, 50, 1, 1, 940),
        (1, january(12), 0, -100, -100, 0, 0, 840),
        (1, FEBRUARY, 80, 0, 80, 1, 1, 80),
        (2, FEBRUARY, 0, -20, -20, 0, 0, -20),
    )


def test_category_rollup(facts):
    assert_rows(
        sales.category_rollup(facts).filter("month IS NULL OR month = '2026-01-01'"),
        ("total", None, None, None, 10, 1000, 3, None),
        ("month", JANUARY, None, None, 9, 840, 3, 100),
        ("category", JANUARY, 5, None, 8, 750, 2, 100),
        ("category", JANUARY, 6, None, 1, 90, 1, None),
        ("sku", JANUARY, 5, "a", 4, 350, 2, 100),
        ("sku", JANUARY, 5, "b", 4, 400, 1, None),
        ("sku", JANUARY, 6, "c", 1, 90, 1, None),
    )


def test_top_products(facts):
    assert_rows(
        products.top_products(facts, places=1),
        (1, LAST_YEAR, 1, "a", 100, 1, None),
        (1, JANUARY, 1, "b", 400, 4, None),
        (1, FEBRUARY, 1, "a", 80, 1, 2),
        (2, FEBRUARY, 1, "d", -20, -1, None),
    )


def test_return_rates(facts):
    assert_rows(
        products.return_rates(facts).filter("sku != 'c'"),
        ("a", 7, 1, 630, 100, 1, 1 / 7, 100 / 630),
        ("b", 4, 0, 400, 0, 0, 0.0, 0.0),
        ("d", 0, 1, 0, 20, 1, None, None),
    )


def test_rolling_sales(facts):
    assert_rows(
        products.rolling_sales(facts).filter("sku = 'a'").drop("store_id", "sku"),
        (LAST_YEAR, 1, 1, 1, None),
        (january(5), 4, 4, 4, 369),
        (january(11), 1, 5, 5, 6),
        (january(12), -1, 0, 4, 1),
        (FEBRUARY, 1, 1, 5, 20),
    )


def test_monthly_quantities(facts):
    assert_rows(
        products.monthly_quantities(facts).filter("sku = 'a'"),
        (1, "a", 2025, 1, *[None] * 11, 1),
        (1, "a", 2026, 4, 1, *[None] * 10, 5),
    )


def test_statements(facts):
    assert_rows(
        clients.statements(facts).filter("client_id > 6"),
        (7, 1, LAST_YEAR, "sales", 1, 1, 100, 100),
        (7, 2, january(5), "sales", 1, 2, 800, 900),
        (7, 3, january(12), "returns", 1, 4, -100, 800),
        (8, 1, january(5), "sales", 1, 3, 90, 90),
        (8, 2, FEBRUARY, "sales", 1, 6, 80, 170),
        (8, 3, FEBRUARY, "returns", 2, 5, -20, 150),
    )


def test_abc_classes_at_exact_share_thresholds(facts):
    expected = [(7, 1, 800, 800, "A"), (8, 2, 150, 950, "B"), (6, 3, 50, 1000, "C")]
    assert_rows(clients.abc_classes(facts), *expected)


def test_rfm_scores(facts):
    assert_rows(
        clients.compute_rfm_scores(facts, report_date=FEBRUARY),
        (6, 21, 1, 50, 4, 1, 1),
        (7, 27, 2, 800, 1, 4, 4),
        (8, 27, 1, 90, 1, 1, 2),
    )


def test_cohorts(facts):
    assert_rows(
        clients.cohorts(facts),
        (LAST_YEAR, 0, 1, 1, 1.0, 100),
        (LAST_YEAR, 12, 1, 1, 1.0, 800),
        (JANUARY, 0, 2, 2, 1.0, 140),
        (JANUARY, 1, 1, 2, 0.5, 80),
    )


def test_price_elasticity_of_inverse_square_demand(sources_of):
    def make_sale(code, price_cents, qty_milli):
        return make_row(
            "movement", product_code=code, price_cents=price_cents, qty_milli=qty_milli
        )

    movements = [
        make_sale("a", 100, 8000),
        make_sale("a", 200, 2000),
        make_sale("a", 400, 500),
    ] * 10
    movements += [
        make_sale("a", 0, 1),
        make_sale("a", 100, -1),
        make_sale("rare", 1, 1),
        make_sale("rare", 2, 2),
    ]
    movements += [make_sale("one price", 100, n) for n in range(1, 31)]
    (fitted,) = price_elasticity(sources_of(movement=movements)["movement"]).collect()
    assert tuple(fitted) == pytest.approx(("a", 30, -2, log(8), 1))
