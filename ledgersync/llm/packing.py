"""Packing documents into training sequences by power-of-two decomposition.

After Pouransari et al., "Dataset Decomposition" (2024). A document of 5,000 tokens becomes pieces
of 2048, 2048, 512, 256, 128 and 8. Each piece is a sequence of its own, and sequences of equal
length form a bucket from which batches are drawn. Nothing is padded, and no sequence crosses
from one document into another.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ledgersync.llm import arrays
from ledgersync.llm.tasks import Columns, map_partitions, store, sanitize_text
from ledgersync.llm.tokenizer import encoder_for, broadcast_tokenizer
from ledgersync.operators.running import add_running_totals, running_sum
from ledgersync.storage.scratch import materialize

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "part int, rank bigint"
)


def pack(
    docs: DataFrame,
    end_id: int,
    max_length: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """One row per sequence: a piece of a document's ids, which end in ``end_id``.

    ``start`` and ``length`` place the piece among the ``doc_tokens`` ids of ``doc_id``, and
    ``ids`` holds it as little-endian unsigned 32-bit integers. ``sequence_id`` counts from 0
    without gaps, bucket by bucket from the longest, and within a bucket in the order of the input,
    so a shuffled corpus stays shuffled. The ids themselves never pass through a shuffle.

    A null or empty text gives one piece, the end id. Every row is packed, so a document that was
    repeated on purpose comes as often as it was given.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = docs.select("doc_id", sanitize_text())
    cut = partial(_chunk_partition, tokenizer, end_id, max_length)
    pieces = store(map_partitions(texts, cut, _PIECES_SCHEMA), "pieces")
    shares = pieces.groupBy("length", "part").count()
    shares = add_running_totals(
        shares, [], [desc("length"), "part"], end=running_sum("count")
    )
    firsts = shares.select("length", "part", (col("end") - col("count")).alias("first"))
    numbered = pieces.join(
        materialize(firsts.hint("rebalance", "length")), ["length", "part"]
    )
    sequence_id = (col("first") + col("rank")).alias("sequence_id")
    return numbered.select(
        sequence_id, "doc_id", "start", "length", "doc_tokens", "ids"
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the result of `pack` as a new Parquet table with one folder per ``length``."""
    ordered = sequences.sortWithinPartitions("length", "sequence_id")
    ordered.write.partitionBy("length").parquet(path)


def decompose(sizes: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, longest first within its document: the document's number and the length."""
    powers = max_length >> np.arange(max_length.bit_length())
    times = sizes[:, None] // powers
    times[:, 1:] %= 2
    lengths = np.repeat(np.tile(powers, len(sizes)), times.ravel())
    return np.repeat(np.arange(len(sizes)), times.sum(axis=1)), lengths


def _chunk_partition(
    tokenizer: Broadcast, end_id: int, max_length: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """The pieces of a partition, each with its ``rank`` among those of the same length."""
    seen = Counter()
    for block in blocks:
        offsets, ids = encoder_for(tokenizer.value).encode(block["text"], end_id)
        sizes = np.diff(offsets)
        rows, lengths = decompose(sizes, max_length)
        ranks = np.empty_like(lengths)
        for length, count in zip(*np.unique(lengths, return_counts=True)):
            ranks[lengths == length] = seen[length] + np.arange(count)
            seen[length] += count
        piece_offsets = arrays.sizes_to_offsets(lengths)
        yield {
            "doc_id": block["doc_id"].take(rows),
            "start": piece_offsets[:-1] - offsets[rows],
            "length": lengths,
            "doc_tokens": sizes[rows],
            "ids": arrays.to_binaries(piece_offsets, ids),
            "part": np.full(len(rows), TaskContext.get().partitionId()),
            "rank": ranks,
        }
