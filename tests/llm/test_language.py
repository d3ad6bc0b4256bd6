import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from ledgersync.llm.arrays import sizes_to_offsets
from ledgersync.llm.corpus import read_documents
from ledgersync.llm.crf import Chains
from ledgersync.llm.language import fit_languages, identify_languages
from ledgersync.llm.queries import language_id
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

# Three synthetic languages that share the word "la".
SYLLABLES = {
    "aa": "la th er an st ing",
    "bb": "la sch ei un ü ge",
    "cc": "la ci ón ez que",
}


def generate_language_text(lang: str, n_words: int, seed: int = 999) -> str:
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_language_text(lang, 150, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    rows += [
        (None, None, "aa"),
        (50, "", "bb"),
        (51, generate_language_text("aa", 50), None),
        rows[0],
    ]
    return with_conflicting_columns(create_docs_df(spark, rows))


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = [3, 0, 5, 1, 5, 2]
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = sizes_to_offsets(lengths)
    codes = rng.integers(4, size=sum(lengths))
    marginals = np.zeros((len(codes), 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        path_scores = [
            scores[codes[start:end], p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = Chains(offsets, codes).expectations(scores, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    text = f"{generate_language_text('bb', 10)} la la {generate_language_text('bb', 8)} 42 {generate_language_text('aa', 45)} {generate_language_text('cc', 15)}"
    (prediction,) = identify_languages(
        create_docs_df(spark, [(1, text)]), model
    ).collect()
    assert [span.lang for span in prediction.spans] == ["bb", "aa", "cc"]
    assert [span.end for span in prediction.spans] == pytest.approx([20, 66, 81], abs=1)
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(45 / 80, abs=0.03),
    )
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()
    assert (model.weights[-3:].argmax(axis=1) == [0, 1, 2]).all()


def test_model_is_independent_of_partitioning(training, model):
    assert np.array_equal(fit_languages(training.repartition(3)).weights, model.weights)


def test_handles_edge_case_and_very_long_texts(spark, model):
    long_text = f"{generate_language_text('aa', 20_000)} {generate_language_text('cc', 30_000).upper()}"
    rows = [*enumerate([*EDGE_CASE_TEXTS, "12 ... ²"]), (None, long_text), (5, "one")]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    predictions = identify_languages(docs, model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for (_, text), row in zip(rows, predictions):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert row[1:] == ("und", 0, [])
    assert predictions[-2][1:3] == ("cc", pytest.approx(0.6, abs=0.01))
    assert predictions[-1] == predictions[5]


def test_predicts_undetermined_without_training_rows(spark):
    docs = create_docs_df(spark, [(1, "some words")])
    assert tuple(identify_languages(docs, fit_languages(docs)).first()) == (
        1,
        "und",
        0,
        [],
    )


def test_identifies_language_of_held_out_documents(spark, small_folder):
    predictions_df = language_id(spark, small_folder).join(
        read_documents(spark, small_folder), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert len(held_out) > 30
    assert np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.95


def test_language_present_only_in_held_out_set_is_not_learned(spark, tmp_path):
    held_out_ids = [n for n in range(40) if zlib.crc32(str(n).encode()) % 5 == 0]
    languages = {
        n: "cc" if n in held_out_ids else ["aa", "bb"][n % 2] for n in range(40)
    }
    rows = [
        (n, generate_language_text(lang, 40, n), lang) for n, lang in languages.items()
    ]
    predictions = language_id(spark, write_corpus(tmp_path, rows, {})).collect()
    assert [row.doc_id for row in predictions if row.held_out] == held_out_ids
    assert {row.lang_pred for row in predictions} == {"aa", "bb"}
