from collections import Counter

import pytest

import corpus_pipeline
from ledgersync.storage.scratch import materialize
from tests.compare import to_multiset
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    reference_token_ids,
    generate_text,
    write_corpus,
)

FOOTER = generate_text(500, 12)
ORIGINAL = generate_text(501, 300)
CLEAN_ROWS = [
    (n, generate_text(n, 60), "aa", ["big", "big", "big", "small", None][n % 5])
    for n in range(60)
]
FOOTER_ROWS = [(n, f"{generate_text(n, 40)}\n{FOOTER}") for n in range(100, 106)]
DUPLICATE_ROWS = [
    (200, ORIGINAL),
    (200, ORIGINAL),
    (201, ORIGINAL.upper()),
    (202, f"{ORIGINAL} and more"),
]
EDGE_CASE_ROWS = [(None, generate_text(502, 50)), (300, generate_text(503, 20_000))]
# Synthetic texts, deliberately corrupted with symbols.
LOW_QUALITY_ROWS = [
    (n, generate_text(n, 300).replace(" ", "$$$ ")) for n in range(400, 406)
]
ROWS = (
    CLEAN_ROWS
    + FOOTER_ROWS
    + DUPLICATE_ROWS
    + EDGE_CASE_ROWS
    + LOW_QUALITY_ROWS
    + list(enumerate(EDGE_CASE_TEXTS, 600))
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    labels = dict.fromkeys([*range(0, 60, 2), 300], 1) | {400: 0}
    folder = write_corpus(tmp_path_factory.mktemp("corpus"), ROWS, labels)
    docs = corpora.with_conflicting_columns(create_docs_df(spark, ROWS))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, folder))
    return stage_outputs


def count_id_text_pairs(rows) -> Counter:
    return Counter(row[:2] for row in rows)


def test_quality_rules_drop_only_low_quality_and_short_texts(results):
    expected = count_id_text_pairs(
        CLEAN_ROWS + FOOTER_ROWS + DUPLICATE_ROWS + EDGE_CASE_ROWS
    )
    assert to_multiset(results["quality_rules"], "doc_id", "text") == expected


def test_line_dedup_keeps_footer_only_in_highest_doc_id(results):
    rows_without_footer = [
        (doc_id, generate_text(doc_id, 40)) for doc_id, _ in FOOTER_ROWS[:-1]
    ]
    expected = count_id_text_pairs(
        CLEAN_ROWS
        + rows_without_footer
        + FOOTER_ROWS[-1:]
        + DUPLICATE_ROWS
        + EDGE_CASE_ROWS
    )
    assert to_multiset(results["line_dedup"], "doc_id", "text") == expected
    assert results["line_dedup"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_near_duplicate_removal_keeps_one_copy(results):
    dropped_ids = to_multiset(results["line_dedup"], "doc_id") - to_multiset(
        results["near_duplicates"], "doc_id"
    )
    assert dropped_ids == {(200,): 1, (201,): 1, (202,): 1}


def test_every_sampled_copy_is_packed(results):
    sample_counts = to_multiset(results["source_mix"], "doc_id", "text")
    assert (
        sample_counts.keys()
        <= to_multiset(results["near_duplicates"], "doc_id", "text").keys()
    )
    assert max(sample_counts.values()) > 1
    token_counts = {
        doc_id: n_copies * len(reference_token_ids(text, 1))
        for (doc_id, text), n_copies in sample_counts.items()
    }
    assert (
        dict(results["packing"].groupBy("doc_id").sum("length").collect())
        == token_counts
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(spark, results, name):
    assert (
        results[name].dtypes
        == corpora.with_conflicting_columns(create_docs_df(spark, [])).dtypes
    )
    corpora.assert_columns_preserved(results[name])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []
