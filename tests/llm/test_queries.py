"""Test the built-in queries against their reference SQL and on empty tables."""

import pytest

from ledgersync.llm import queries
from ledgersync.sql import load_statement
from tests.compare import assert_tables_equal
from tests.llm.corpora import connect_duckdb, write_corpus

EXPECTED_SCHEMAS = {
    queries.line_dedup: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.jaccard_components: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.source_mix: "doc_id bigint, text string, lang string, source string, n_chars bigint",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int",
    queries.stored_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.packed_sequences: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint",
}


@pytest.fixture(params=["odd_corpus", "small_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", [queries.line_dedup, queries.jaccard_components])
def test_query_matches_reference_sql(spark, folder, query):
    assert_tables_equal(
        query(spark, folder), connect_duckdb(folder).sql(load_statement(query.__name__))
    )


def test_base_rules_match_reference_sql(spark, folder):
    base_rules_df = queries.quality_verdicts(spark, folder).drop("kept", "log_ratio")
    assert_tables_equal(
        base_rules_df, connect_duckdb(folder).sql(load_statement("base_quality_rules"))
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path, [], {}))
    assert ", ".join(map(" ".join, result.dtypes)).startswith(EXPECTED_SCHEMAS[query])
    assert result.collect() == []
