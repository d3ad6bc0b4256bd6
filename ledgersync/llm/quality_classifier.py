"""Quality classifier using a factorisation machine over word, structure and metadata features.

Pairwise interactions let the effect of one feature depend on another: a low ratio of distinct
words is normal in a long text, but suggests low quality in a short one.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, pmod, xxhash64

from ledgersync.llm import arrays
from ledgersync.llm.factorisation import FactorisationMachine, SparseRows
from ledgersync.llm.tasks import Columns, map_blocks, sanitize_text
from ledgersync.operators.lookup import skew_aware_semi_join

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (string.ascii_uppercase, string.digits, ".,;:", "!?", "#*$%&|<>", "\n")
_N_STATISTICS = len(_BYTE_CLASSES) + 4
_WORD_BUCKETS = 1 << 14
_BUCKETS_PER_FIELD = 1 << 8


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. ``centre`` and ``spread`` standardise the structure statistics."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    machine: FactorisationMachine


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
) -> QualityModel:
    """Fit a model predicting ``labels.quality`` (0 or 1 per ``doc_id``) from text and ``metadata``.

    Metadata columns are categorical, with null as its own category. The model is trained on at most
    ``max_examples`` full documents, sampled by id hash. Null labels and labels with no matching
    document are ignored, and conflicting labels for a document are averaged.
    """
    valid_labels = skew_aware_semi_join(
        labels.filter(col("quality").isNotNull()), docs, ["doc_id"]
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = _inputs(docs, metadata).join(broadcast(sampled_labels), "doc_id")
    schema = (
        "doc_id bigint, label double, categories array<int>, "
        "buckets array<smallint>, shares array<float>, statistics array<double>"
    )
    # Documents may have duplicate ids, so apply the limit again after the join.
    features = map_blocks(texts, _extract_features, schema).orderBy(
        "doc_id", "statistics"
    )
    examples = features.limit(max_examples).toArrow()
    statistics = _to_matrix(examples["statistics"], _N_STATISTICS)
    if not len(statistics):
        statistics = np.zeros((1, _N_STATISTICS))
    # Clamp the std so features that are nearly constant in the sample don't dominate at inference.
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), 0.05)
    rows = _sparse_rows(examples, len(metadata), mean, std)
    n_features = _WORD_BUCKETS + _N_STATISTICS + _BUCKETS_PER_FIELD * len(metadata)
    classifier = FactorisationMachine.fit(
        rows, examples["label"].to_numpy(), n_features, rank
    )
    return QualityModel(tuple(metadata), mean, std, classifier)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

    Null or empty text is scored as having no words. Rows with identical text and metadata get the
    same score, and a model trained without labels always returns 0.5.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    inputs = _inputs(docs, model.metadata)
    return map_blocks(
        inputs, partial(_score_block, model_bc), "doc_id bigint, score double"
    )


def _inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def hash_category(field: str) -> Column:
        return pmod(F.hash(col(field).cast("string")), _BUCKETS_PER_FIELD)

    categories = array(*map(hash_category, metadata)).cast("array<int>")
    return docs.select("doc_id", sanitize_text(), categories.alias("categories"))


def _score_block(model_bc: Broadcast, block: pa.RecordBatch) -> Columns:
    model = model_bc.value
    rows = _sparse_rows(
        _extract_features(block), len(model.metadata), model.centre, model.spread
    )
    return {
        "doc_id": block["doc_id"],
        "score": model.machine.probabilities(rows).round(12),
    }


def _extract_features(block: pa.RecordBatch) -> Columns:
    """Return the block's columns plus each text's word buckets, term frequencies and statistics."""
    words = arrays.split_words(block["text"])
    n_words = np.diff(words.offsets)
    doc_indices = arrays.parent_indices(words.offsets)
    buckets = (arrays.hash_strings(words.vocabulary) % _WORD_BUCKETS).astype(np.int64)
    keys = doc_indices * _WORD_BUCKETS + buckets[words.codes]
    unique_keys, counts = np.unique(keys, return_counts=True)
    rows, buckets = np.divmod(unique_keys, _WORD_BUCKETS)
    offsets = np.searchsorted(rows, np.arange(block.num_rows + 1))
    adjacent_repeats = np.bincount(
        doc_indices[1:][keys[1:] == keys[:-1]], minlength=block.num_rows
    )
    word_ratios = np.stack([np.diff(offsets), adjacent_repeats]) / np.maximum(
        n_words, 1
    )
    statistics = np.column_stack(
        [*_byte_statistics(block["text"], n_words), *word_ratios]
    )
    return {
        **dict(zip(block.schema.names, block.columns)),
        "buckets": arrays.to_lists(offsets, buckets),
        "shares": arrays.to_lists(offsets, (counts / n_words[rows]).astype(np.float32)),
        "statistics": pa.FixedSizeListArray.from_arrays(
            statistics.ravel(), _N_STATISTICS
        ),
    }


def _byte_statistics(texts: pa.StringArray, n_words: np.ndarray) -> list[np.ndarray]:
    """Return each byte class's fraction, then log1p of the word count and of bytes per word."""
    offsets, data = arrays.utf8_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, start=1):
        class_lookup[list(chars.encode())] = class_id
    classes = class_lookup[data]
    sizes = np.diff(offsets)
    positions = (np.flatnonzero(classes == i + 1) for i in range(len(_BYTE_CLASSES)))
    fractions = [
        np.diff(np.searchsorted(pos, offsets)) / np.maximum(sizes, 1)
        for pos in positions
    ]
    return [*fractions, np.log1p(n_words), np.log1p(sizes / np.maximum(n_words, 1))]


def _sparse_rows(
    features: Columns | pa.Table, n_fields: int, mean: np.ndarray, std: np.ndarray
) -> SparseRows:
    """Concatenate L2-normalised word features, standardised statistics and one-hot categories."""
    statistics = (_to_matrix(features["statistics"], _N_STATISTICS) - mean) / std
    categories = _to_matrix(features["categories"], n_fields)
    field_offsets = _N_STATISTICS + _BUCKETS_PER_FIELD * np.arange(n_fields)
    indices = (
        np.hstack([np.indices(statistics.shape)[1], field_offsets + categories])
        + _WORD_BUCKETS
    )
    values = np.hstack([statistics, np.ones(categories.shape)])
    offsets = arrays.list_offsets(features["buckets"])
    width = _N_STATISTICS + n_fields
    row_ends = np.repeat(offsets[1:], width)
    buckets = arrays.list_values(features["buckets"]).astype(np.intp)
    return SparseRows(
        offsets + width * np.arange(len(offsets)),
        np.insert(buckets, row_ends, indices.ravel()),
        np.insert(
            np.sqrt(arrays.list_values(features["shares"])), row_ends, values.ravel()
        ),
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return arrays.list_values(lists).reshape(len(lists), width)
