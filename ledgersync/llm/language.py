"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, character n-grams and per-language lexicon membership. Learned
transition weights model dependencies between adjacent words, and forward-backward computes each
word's language probabilities. Code-switched text is therefore labelled span by span.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from ledgersync.llm import arrays, text
from ledgersync.llm.adam import minimise
from ledgersync.llm.crf import Chains
from ledgersync.llm.spelling import NormalisedWords
from ledgersync.llm.tasks import BLOCK_BYTES, Columns, map_blocks, sanitize_text
from ledgersync.storage.scratch import materialize

UNDETERMINED = "und"

_FEATURE_BITS = 17
# Exclude rarer words from the lexicon to avoid overfitting the training text.
_LEXICON_MIN_COUNT = 5
# Segments per training sequence and words per segment. Each segment comes from one document.
_RUNS_PER_CHAIN = 4
_RUN_WORDS = range(4, 25)

Features = Iterable[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters and lexicon for language identification.

    ``lexicon`` contains sorted word hashes, and ``listed`` is their language membership mask.
    ``weights`` has one column per language, and one row per hashed or lexicon feature.
    """

    languages: list[str]
    lexicon: np.ndarray
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, words: NormalisedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield from words.features(_FEATURE_BITS)
        in_lexicon, lexicon_indices = arrays.lookup_sorted(
            self.lexicon, words.identities()
        )
        match_indices, language_ids = np.nonzero(self.listed[lexicon_indices])
        yield np.flatnonzero(in_lexicon)[match_indices], (
            1 << _FEATURE_BITS
        ) + language_ids


def fit_languages(
    docs: DataFrame,
    documents_per_language: int = 1000,
    max_segments: int = 16_000,
    lexicon_size: int = 20_000,
    steps: int = 40,
    reg_param: float = 5.0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with a null language.

    The lexicon is built from all labelled rows and contains the ``lexicon_size`` words with the
    highest relative frequency in their language. The CRF is fitted on at most ``max_segments``
    short text segments, sampled from about ``documents_per_language`` documents per language.
    Segments from different documents are concatenated into code-switched sequences, so word-level
    labels are not needed. Sampling is deterministic (based on text hashes), and segments are
    deduplicated.
    """
    labelled_docs = docs.filter(col("lang").isNotNull()).select("lang", sanitize_text())
    segments = _sample_runs(labelled_docs, documents_per_language, max_segments)
    top_words = _frequent_words(labelled_docs, lexicon_size)
    languages = sorted({*segments["lang"].to_pylist(), *top_words["lang"].to_pylist()})
    lexicon, lexicon_indices = np.unique(
        top_words["word"].to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(lexicon), len(languages)), bool)
    membership[lexicon_indices, _numbers(top_words["lang"], languages)] = True
    weights = np.zeros(((1 << _FEATURE_BITS) + len(languages), len(languages)))
    model = LanguageModel(
        languages, lexicon, membership, weights, np.zeros((len(languages),) * 2)
    )
    if segments.num_rows:
        _train(model, segments, steps, reg_param)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, dominant language ``lang_pred``, ``score`` and ``spans``.

    The score is the expected fraction of words in the dominant language; ties go to the language
    that sorts first. Each span has a ``lang`` and 0-based word offsets ``start`` (inclusive) and
    ``end`` (exclusive). Text that is null or has no letters is labelled `UNDETERMINED`, with score
    0 and no spans. The same applies to every text if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = "array<struct<start: int, end: int, lang: string>>"
    schema = f"doc_id bigint, lang_pred string, score double, spans {spans_type}"
    # Memory per word grows with the number of languages, so reduce the block size accordingly.
    block_bytes = BLOCK_BYTES // (1 + len(model.languages) // 6)
    texts = docs.select("doc_id", sanitize_text())
    return map_blocks(
        texts, partial(_label_block, broadcast_model), schema, block_bytes=block_bytes
    )


def _sample_runs(
    labelled_docs: DataFrame, documents_per_language: int, max_segments: int
) -> pa.Table:
    doc_counts = materialize(labelled_docs.groupBy("lang").count(), "languages")
    text_hash = xxhash64("text")
    sampled_docs = labelled_docs.join(doc_counts, "lang").filter(
        pmod(text_hash, "count") < documents_per_language
    )
    segment_length = _RUN_WORDS.start + pmod(F.hash("text"), len(_RUN_WORDS))

    def split_segments(words: Column, length: Column) -> Column:
        starts = when(size(words) > 0, sequence(lit(1), size(words), length))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, length), " ")
        )

    segments = text.bind(
        text.words(),
        lambda words: text.bind(segment_length, partial(split_segments, words)),
    )
    segments = sampled_docs.select("lang", explode(segments).alias("text")).distinct()
    return segments.orderBy(text_hash, "lang").limit(max_segments).toArrow()


def _frequent_words(labelled_docs: DataFrame, lexicon_size: int) -> pa.Table:
    counts = map_blocks(
        labelled_docs, _count_words, "lang string, word bigint, times bigint"
    )
    counts = counts.groupBy("lang", "word").agg(F.sum("times").alias("times"))
    counts = materialize(counts.filter(col("times") >= _LEXICON_MIN_COUNT), "words")
    totals = materialize(
        counts.groupBy("lang").agg(F.sum("times").alias("total")), "languages"
    )
    relative_freq = col("times") / col("total")
    return (
        counts.join(totals, "lang")
        .orderBy(relative_freq.desc(), "word", "lang")
        .limit(lexicon_size)
        .toArrow()
    )


def _count_words(block: pa.RecordBatch) -> Columns:
    words = NormalisedWords(block["text"])
    languages = block["lang"].dictionary_encode()
    labels = np.repeat(
        languages.indices.to_numpy().astype(np.int64), np.diff(words.offsets)
    )
    packed_keys, counts = np.unique(labels << 32 | words.codes, return_counts=True)
    word_codes = packed_keys & 0xFFFFFFFF
    return {
        "lang": languages.dictionary.take(packed_keys >> 32),
        "word": words.identities()[word_codes],
        "times": counts,
    }


def _train(
    model: LanguageModel, segments: pa.Table, steps: int, reg_param: float
) -> None:
    """Maximise the L2-regularised conditional log-likelihood of the concatenated segments."""
    words = NormalisedWords(segments["text"].combine_chunks())
    labels = np.repeat(
        _numbers(segments["lang"], model.languages), np.diff(words.offsets)
    )
    one_hot = np.eye(len(model.languages))[labels]
    chains = Chains(
        np.append(words.offsets[:-1:_RUNS_PER_CHAIN], len(labels)), words.codes
    )
    observed_transitions = one_hot[chains.followers - 1].T @ one_hot[chains.followers]
    features = list(model.features(words))
    token_indices = np.arange(len(labels))

    def compute_gradients() -> list[np.ndarray]:
        scores = _gather(features, model.weights, words.n_kinds)
        marginals, expected_transitions = chains.expectations(scores, model.transitions)
        errors = _gather(
            [(words.codes, token_indices)], marginals - one_hot, words.n_kinds
        )
        weight_grad = _gather(
            (pair[::-1] for pair in features), errors, len(model.weights)
        )
        return [
            weight_grad + reg_param * model.weights,
            expected_transitions - observed_transitions + model.transitions,
        ]

    minimise([model.weights, model.transitions], compute_gradients, steps, rate=0.2)


def _gather(index_pairs: Features, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add rows of ``values`` into ``n_rows`` output rows by (target, source) indices."""
    sums = np.zeros((values.shape[1], n_rows))
    columns = np.ascontiguousarray(values.T)
    for targets, sources in index_pairs:
        for total, column in zip(sums, columns):
            total += np.bincount(targets, column.take(sources), n_rows)
    return sums.T


def _numbers(names: pa.ChunkedArray, languages: list[str]) -> np.ndarray:
    language_to_id = {language: i for i, language in enumerate(languages)}
    return np.array([language_to_id[name] for name in names.to_pylist()], np.intp)


def _label_block(broadcast_model: Broadcast, block: pa.RecordBatch) -> Columns:
    model = broadcast_model.value
    n_rows = block.num_rows
    if not model.languages:
        defaults = {
            "lang_pred": [UNDETERMINED] * n_rows,
            "score": [0.0] * n_rows,
            "spans": [[]] * n_rows,
        }
        return {"doc_id": block["doc_id"], **defaults}
    words = NormalisedWords(block["text"])
    label_names = pa.array([*model.languages, UNDETERMINED])
    scores = _gather(model.features(words), model.weights, words.n_kinds)
    marginals = Chains(words.offsets, words.codes).marginals(scores, model.transitions)
    doc_lengths = np.diff(words.offsets)
    mean_probs = (
        arrays.list_sums(words.offsets, marginals) / np.maximum(doc_lengths, 1)[:, None]
    )
    # Round off floating-point noise, which depends on the other texts in the block.
    mean_probs = mean_probs.round(9)
    return {
        "doc_id": block["doc_id"],
        "lang_pred": label_names.take(
            np.where(doc_lengths > 0, mean_probs.argmax(axis=1), len(label_names) - 1)
        ),
        "score": mean_probs.max(axis=1),
        "spans": _spans(words, marginals.argmax(axis=1), label_names),
    }


def _spans(
    words: NormalisedWords, labels: np.ndarray, label_names: pa.StringArray
) -> pa.ListArray:
    span_offsets = arrays.run_offsets(
        arrays.parent_indices(words.offsets) * len(label_names) + labels
    )
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            words.positions[first],
            words.positions[last] + 1,
            label_names.take(labels[first]),
        ],
        ["start", "end", "lang"],
    )
    return arrays.to_lists(np.searchsorted(span_offsets, words.offsets), spans)
