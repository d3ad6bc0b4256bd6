from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import col

from ledgersync.llm import quality_rules
from ledgersync.llm.corpus import in_fold, read_documents, read_labels, read_trusted_ids
from ledgersync.llm.quality_rules import (
    LikelihoodRatio,
    evaluate_quality,
    filter_by_quality,
    ngram_buckets,
)
from tests.compare import to_multiset, get_physical_plan
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_text

NEUTRAL_MODEL = LikelihoodRatio((0.0,))
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "kept",
)


def distinct(start: int, count: int) -> str:
    return " ".join(f"{n:03d}" for n in range(start, start + count))


def test_base_rules_match_hand_computed_metrics(spark):
    duplicate_lines = f"{distinct(0, 9)}\n{distinct(0, 9)}"
    expected = {
        None: (0, 0, 0, 0, 0, False),
        "a#\n \na#\n \na# \n<\U0001fa9a>\na#": (5, 11, 6, 2, 0, False),
        distinct(0, 19): (19, 57, 0, 0, 0, False),
        distinct(0, 20): (20, 60, 0, 0, 0, True),
        f"{distinct(0, 7)} x {distinct(0, 7)} {distinct(50, 5)}": (
            20,
            58,
            0,
            0,
            0,
            True,
        ),
        f"{duplicate_lines}\n{distinct(50, 42)}": (60, 180, 0, 1, 18, True),
        f"{duplicate_lines}\n{distinct(50, 41)}": (59, 177, 0, 1, 18, False),
        "a " * 8 + distinct(0, 22): (30, 74, 0, 0, 0, True),
        "a " * 9 + distinct(0, 21): (30, 72, 0, 0, 9, True),
        "go on\n" * 100_000: (200_000, 400_000, 0, 99_999, 200_000, False),
    }
    evaluated_df = evaluate_quality(
        create_docs_df(spark, list(enumerate(expected))), NEUTRAL_MODEL, threshold=0.0
    )
    assert {
        row[0]: row[1:]
        for row in evaluated_df.select("text", *METRIC_COLUMNS).collect()
    } == expected


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_score_is_mean_log_ratio_of_two_multinomials(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(quality_rules, "_MAX_BROADCAST_IDS", broadcast_limit)
    rows = [(n, generate_text(n, 30 + n) + " !!" * (n % 3)) for n in range(12)]
    docs = create_docs_df(spark, [*rows, rows[0], (None, "a b")])
    corpus = docs.union(create_docs_df(spark, [(12, None), (13, ""), (15, " ")]))
    model = LikelihoodRatio.fit(
        corpus, corpus.where("doc_id % 3 = 0"), buckets=64, smoothing=2
    )
    text = col("text")
    scored_rows = docs.select(
        "doc_id", ngram_buckets(text, 64), model.score(text)
    ).collect()
    raw_counts = Counter(bucket for _, buckets, _ in scored_rows for bucket in buckets)
    target_counts = Counter(
        b for n, buckets, _ in scored_rows if n in (0, 3, 6, 9) for b in buckets
    )
    uniform_weight = 2 * 64 / (target_counts.total() + 2 * 64)

    def smoothed_prob(counts, bucket):
        return (1 - uniform_weight) * counts[
            bucket
        ] / counts.total() + uniform_weight / 64

    assert [len(buckets) for _, buckets, _ in scored_rows[:2]] == [30 + 29, 32 + 31]
    for _, buckets, score in scored_rows:
        log_ratio_sum = sum(
            log(
                smoothed_prob(target_counts, bucket) / smoothed_prob(raw_counts, bucket)
            )
            for bucket in buckets
        )
        assert score == pytest.approx(log_ratio_sum / len(buckets), abs=1e-4)


def test_classifies_held_out_documents_without_python_udfs(spark, sample_folder):
    docs = read_documents(spark, sample_folder)
    is_held_out = in_fold(0, 3)
    model = LikelihoodRatio.fit(
        docs, read_trusted_ids(spark, sample_folder).where(~is_held_out)
    )
    evaluated_df = evaluate_quality(docs.where(is_held_out), model).join(
        read_labels(spark, sample_folder), "doc_id"
    )
    confusion_matrix = to_multiset(
        evaluated_df.where("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 80 and confusion_matrix[0, False] > 4
    assert confusion_matrix[1, False] == confusion_matrix[0, True] == 0
    assert not any(
        operator in get_physical_plan(evaluated_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows_and_empty_trusted_set(spark):
    clean_text = generate_text(1, 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (50, clean_text),
        (50, clean_text),
    ]
    docs = corpora.with_conflicting_columns(create_docs_df(spark, rows))
    model = LikelihoodRatio.fit(docs, docs.limit(0))
    assert not any(model.log_ratios)
    filtered_df = filter_by_quality(docs, model)
    assert to_multiset(filtered_df, "doc_id") == {(None,): 1, (50,): 2}
    assert filtered_df.columns == docs.columns
    corpora.assert_columns_preserved(filtered_df)
    corpora.assert_columns_preserved(evaluate_quality(docs, model), "kept", "n_words")
