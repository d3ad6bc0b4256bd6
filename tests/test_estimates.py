"""Validate sketch estimates and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from ledgersync.plans.facts import build_facts
from ledgersync.reports import queries, sketches
from ledgersync.reports.sales import audit_sample
from ledgersync.sources.tables import from_parquet
from ledgersync.sql import load_statement
from ledgersync.storage.tables import TableSet
from tests.compare import to_multiset, connect_duckdb


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_client_counts_are_exact_within_sketch_capacity(spark, folder):
    expected = connect_duckdb(folder).sql(
        f"""SELECT ['sku_month', 'sku', 'month', 'total'][grouping(sku, month) + 1], sku, month,
                   count(*), count(DISTINCT client_id)
            FROM (SELECT *, trim(product_code, ' ') AS sku, date_trunc('month', day)::DATE AS month
                  FROM ({load_statement("decoded_movements")}))
            WHERE qty_milli > 0 AND client_id IS NOT NULL AND sku IS NOT NULL AND day IS NOT NULL
            GROUP BY CUBE (sku, month)"""
    )
    assert to_multiset(queries.approx_active_clients(spark, folder)) == Counter(
        expected.fetchall()
    )


def test_high_cardinality_estimates_are_accurate_and_unaffected_by_batching_or_duplicates(
    spark, tmp_path
):
    sales_df = spark.range(200_000).selectExpr(
        "id AS client_id",
        "string(id % 2) AS product_code",
        "20260105 AS date_key",
        "1 AS qty_milli",
    )
    single_batch, multi_batch = (
        TableSet(spark, str(tmp_path / name)) for name in ("whole", "parts")
    )
    sketches.add_buyer_sketches(sales_df, 1, single_batch)
    for batch, predicate in enumerate(("client_id >= 50000", "client_id < 150000")):
        sketches.add_buyer_sketches(
            sales_df.filter(predicate).repartition(3), batch, multi_batch
        )
    assert not sketches.add_buyer_sketches(sales_df, 1, multi_batch)
    single_batch_estimates, multi_batch_estimates = (
        to_multiset(
            sketches.estimate_active_clients(tables.read(sketches.BUYER_SKETCHES)),
            "sku",
            "client_estimate",
        )
        for tables in (single_batch, multi_batch)
    )
    assert single_batch_estimates == multi_batch_estimates
    for sku, estimate in single_batch_estimates:
        assert estimate == pytest.approx(100_000 if sku else 200_000, rel=0.05)


def test_delay_quantiles_are_within_rank_error_bound(spark, folder):
    delays = {}
    for source, statement_name in (
        ("sale_header", "decoded_headers"),
        ("movement", "decoded_movements"),
    ):
        store_delays = connect_duckdb(folder).sql(
            f"""SELECT store_id, list((epoch_us(posted_at) - epoch_us(happened_at)) // 1000000)
                FROM ({load_statement(statement_name)}) WHERE store_id IS NOT NULL AND happened_at IS NOT NULL
                GROUP BY store_id"""
        )
        delays |= {
            (source, store): sorted(values) for store, values in store_delays.fetchall()
        }
    actual_rows = queries.approx_posting_delay(spark, folder).collect()
    assert len(actual_rows) == len(delays)
    for row in actual_rows:
        values = delays[row.source, row.store_id]
        assert (row.row_count, row.max_delay_s) == (len(values), values[-1])
        for quantile, estimate in (
            (0.5, row.p50_s),
            (0.9, row.p90_s),
            (0.99, row.p99_s),
        ):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.001) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.001) * len(values) - 1
            )


def assert_heavy_hitters(actual_rows, df, columns):
    total_rows = df.count()
    assert {row.total_rows for row in actual_rows} == {total_rows}
    for column in columns:
        exact_counts = dict(
            df.groupBy(col(column).cast("string")).count().dropna().collect()
        )
        estimates = {
            row.key_value: row.row_estimate
            for row in actual_rows
            if row.column_name == column
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.005 * total_rows
        } <= estimates.keys()
        for key, estimate in estimates.items():
            assert exact_counts[key] >= 0.004 * total_rows
            assert abs(estimate - exact_counts[key]) <= 0.001 * total_rows


def test_finds_heavy_hitters_in_movements(spark, folder):
    actual_rows = queries.approx_heavy_keys(spark, folder).collect()
    assert_heavy_hitters(
        actual_rows,
        from_parquet(spark, folder)["movement"],
        ["product_code", "client_id"],
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 5, -1)
        .when(bucket < 8, -2)
        .when(bucket < 340, -3)
        .when(bucket > 400, col("id"))
    )
    df = spark.range(300_000, numPartitions=6).select(key.alias("key"))
    assert_heavy_hitters(
        sketches.find_heavy_hitters(df, ["key"]).collect(), df, ["key"]
    )


def test_sketch_capacity_grows_for_small_min_share(spark):
    df = spark.range(60_000).select((col("id") % 6000).alias("key"))
    assert sketches.find_heavy_hitters(df, ["key"], min_share=0.0001).count() == 6000
    with pytest.raises(ValueError, match="count exactly"):
        sketches.find_heavy_hitters(df, ["key"], min_share=1e-6)


def test_stratified_sample_is_complete_unbiased_and_deterministic(spark, folder):
    strata = connect_duckdb(folder).sql(
        f"""SELECT feed, store_id, date_trunc('month', col_date)::DATE, list(DISTINCT txn_id)
            FROM ({load_statement("ledger_facts")}) GROUP BY ALL"""
    )
    txns_by_stratum = {
        tuple(stratum): sorted(txn_ids) for *stratum, txn_ids in strata.fetchall()
    }
    sample = to_multiset(queries.audit_sample(spark, folder))
    sample_ranks = defaultdict(dict)
    percentile_ranks = []
    for *stratum, pick_no, txn_id, stratum_size in sample.elements():
        population = txns_by_stratum[tuple(stratum)]
        assert stratum_size == len(population)
        sample_ranks[tuple(stratum)][population.index(txn_id)] = pick_no
        if stratum_size > 20:
            percentile_ranks.append((population.index(txn_id) + 0.5) / stratum_size)
    for stratum, population in txns_by_stratum.items():
        assert sorted(sample_ranks[stratum].values()) == list(
            range(1, min(20, len(population)) + 1)
        )
    assert abs(fmean(percentile_ranks) - 0.5) < 1 / len(percentile_ranks) ** 0.5
    repartitioned_df = build_facts(from_parquet(spark, folder)).repartition(5)
    assert (
        to_multiset(audit_sample(repartitioned_df))
        == sample
        != to_multiset(audit_sample(repartitioned_df, seed=1))
    )
