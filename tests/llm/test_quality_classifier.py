from itertools import combinations

import numpy as np
import pytest

from ledgersync.llm.arrays import sizes_to_offsets
from ledgersync.llm.corpus import read_labels
from ledgersync.llm.factorisation import FactorisationMachine, SparseRows
from ledgersync.llm.quality_classifier import fit_quality, score_quality
from ledgersync.llm.queries import quality_scores
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, features = np.nonzero(dense)
    return SparseRows(
        sizes_to_offsets((dense != 0).sum(axis=1)), features, dense[rows, features]
    )


def create_labels_df(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id bigint, quality int")


@pytest.fixture
def example():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(9, 6)) * (rng.random((9, 6)) < 0.6)
    dense[4] = 0
    shapes = (1, 6, (3, 6))
    return dense, FactorisationMachine(*(rng.normal(scale=0.5, size=s) for s in shapes))


def test_linear_time_score_matches_pairwise_sum(example):
    dense, model = example
    logits = model.bias + dense @ model.weights
    for i, j in combinations(range(6), 2):
        logits += model.factors[:, i] @ model.factors[:, j] * dense[:, i] * dense[:, j]
    assert np.allclose(
        model.probabilities(to_sparse_rows(dense)), 1 / (1 + np.exp(-logits))
    )


def test_gradients_match_finite_differences(example):
    dense, model = example
    rows = to_sparse_rows(dense)
    labels = np.arange(9) % 2

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(rows))).mean()

    parameters = (model.bias, model.weights, model.factors)
    base_loss = compute_loss()
    for values, gradient in zip(parameters, model.gradients(rows, labels)):
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-6


def test_learns_interaction_between_word_and_source(spark):
    def generate_document(n):
        return n, (
            "left " * 9 + generate_text(n, 9)
            if n % 2
            else "turn " * 9 + generate_text(n, 9)
        )

    rows = [
        (*generate_document(n), None, ["shop", None][n // 2 % 2]) for n in range(400)
    ]
    labels = [(n, (n + n // 2) % 2) for n in range(400)]
    docs = create_docs_df(spark, rows)
    model = fit_quality(
        docs, create_labels_df(spark, labels[:300]), ["source"], max_examples=250
    )
    scores = dict(score_quality(docs, model).collect())
    assert np.mean([(scores[n] >= 0.5) == label for n, label in labels[300:]]) >= 0.95


def test_predicts_held_out_labels(spark, sample_folder):
    scored_df = quality_scores(spark, sample_folder).join(
        read_labels(spark, sample_folder), "doc_id"
    )
    confusion_matrix = to_multiset(scored_df.filter("held_out"), "quality", "predicted")
    for label in (0, 1):
        assert confusion_matrix[label, label] >= max(
            5, 9 * confusion_matrix[label, 1 - label]
        )


def test_scores_are_independent_of_language_source_and_held_out_labels(
    spark, tmp_path_factory
):
    def compute_scores(labels, tag):
        rows = [
            (n, generate_text(n, 20 + n), tag * (n % 2), tag * (n % 3))
            for n in range(30)
        ]
        folder = write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
        return quality_scores(spark, folder).collect()

    baseline = compute_scores({n: n % 2 for n in range(30)}, "a")
    assert (
        compute_scores(
            {row.doc_id: (row.doc_id + row.held_out) % 2 for row in baseline}, "b"
        )
        == baseline
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (5, "one"),
        (50, generate_text(1, 200_000)),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    labels = create_labels_df(
        spark, [(0, 0), (5, 0), (5, 1), (6, None), (50, 1), (99, 1), (None, 1)]
    )
    scored_rows = score_quality(
        docs, fit_quality(docs, labels, ["lang", "label"])
    ).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    scores = [row.score for row in scored_rows]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.1 and scores[-1] > 0.9
    assert scores[5] == scores[-2] == scores[-3] == pytest.approx(0.5, abs=0.1)
    untrained_scores_df = score_quality(docs, fit_quality(docs, labels.limit(0)))
    assert to_multiset(untrained_scores_df, "score") == {(0.5,): len(rows)}
