from collections import Counter
from math import exp, lgamma, log

import pytest
from pyspark.sql.functions import lit, xxhash64

from ledgersync.llm.mixing import mix_sources, repetition_rates
from ledgersync.session import session_settings
from tests.compare import to_multiset
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_text


def poisson_quantile(probability: float, rate: float) -> int:
    count, cdf = 0, exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += exp(count * log(rate) - rate - lgamma(count + 1))
    return count


def create_corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_docs_df(
        spark, [(n, "nine byte", None, source) for n, source in enumerate(sources)]
    )


def test_copy_counts_match_poisson_quantiles_of_row_hashes(spark):
    rates = {"thin": 0.2, "even": 1.0, None: 3.5, "huge": 9000.0, "off": 0.0}
    docs = create_corpus(
        spark, {"thin": 200, "even": 200, None: 200, "huge": 2, "off": 9, "other": 9}
    )
    mixed_df = mix_sources(
        docs, spark.createDataFrame(rates.items(), "source string, rate double"), 7
    )
    hashed_rows = docs.select(
        "doc_id", "source", xxhash64(lit(7), "doc_id", "text")
    ).collect()
    assert to_multiset(mixed_df, "doc_id", "copy") == Counter(
        (doc_id, copy)
        for doc_id, source, row_hash in hashed_rows
        if rates.get(source)
        for copy in range(poisson_quantile(row_hash / 2**64 + 0.5, rates[source]))
    )


def test_mixture_matches_source_weights(spark):
    docs = create_corpus(spark, {"hot": 9000, "rare": 500, None: 400, "unwanted": 100})
    rates = repetition_rates(
        docs, {"hot": 2, "rare": 1, None: 1, "absent": 4}, epochs=2
    )
    expected = {"hot": 10 / 9, "rare": 10, None: 12.5, "unwanted": 0}
    assert dict(rates.select("source", "rate").collect()) == pytest.approx(expected)
    source_counts = dict(mix_sources(docs, rates).groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"hot": 10_000, "rare": 5000, None: 5000}, rel=0.05
    )


def test_temperature_upsamples_small_sources_by_byte_size(spark):
    docs = create_docs_df(
        spark, [(1, "x" * 899, None, "big"), (2, "x" * 99, None, "small")]
    )
    rates = {
        row.source: row[1:] for row in repetition_rates(docs, temperature=2).collect()
    }
    assert rates == {
        "big": pytest.approx((900, 0.75, 750 / 900)),
        "small": (100, 0.25, 2.5),
    }
    with pytest.raises(ValueError, match="negative"):
        repetition_rates(docs, {"big": -1})


def test_shuffle_order_is_global_and_depends_only_on_seed(spark):
    docs = create_corpus(spark, {"a": 300, "b": 300})
    rates = repetition_rates(docs)
    rows = mix_sources(docs, rates).collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert 30 < sum(row.source == "a" for row in rows[:100]) < 70
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert mix_sources(docs.repartition(5), rates).collect() == rows
    assert mix_sources(docs, rates, seed=1).first() != rows[0]


def test_edge_case_rows_are_repeated_unchanged(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "nameless"),
        (50, generate_text(1, 50_000)),
        (5, "one"),
    ]
    docs = corpora.with_conflicting_columns(create_docs_df(spark, rows))
    mixed_df = mix_sources(docs, repetition_rates(docs, epochs=15))
    assert set(to_multiset(mixed_df, "doc_id", "text")) == set(rows)
    assert set(to_multiset(mixed_df.filter("doc_id = 5"), "copy").values()) == {2}
    corpora.assert_columns_preserved(mixed_df, "copy")
