"""Word shingle sets, pruned to the tokens a similarity join needs.

A *token* is the 64-bit hash of a shingle. A token that occurs in only one document cannot be in any
intersection, so the join needs only each set's size and its shared tokens. Most documents share
too few tokens to reach the similarity threshold and are filtered out.
"""

from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline
from xxhash import xxh3_128_digest

from ledgersync.functions.columns import total
from ledgersync.llm import arrays
from ledgersync.llm.corpus import shuffle_partitions
from ledgersync.llm.tasks import (
    Columns,
    map_blocks,
    map_cogroups,
    map_groups,
    pack_by_bucket,
    store,
)
from ledgersync.storage.scratch import workspace

# Target number of tokens per bucket. Each bucket is counted in memory by a single task.
_TOKENS_PER_BUCKET = 1_200_000
# Task limit, unless there are more shuffle partitions. Above it, a task processes several buckets.
_MAX_TASKS = 1 << 14
# Tokens take more space than the source text, so buckets are counted in up to this many passes.
_MAX_PASSES = 3
# Tokens with this document frequency would skew their bucket. The most frequent are broadcast.
_HOT_HOLDERS = 2048
_MAX_HOT_TOKENS = 1 << 18
# Minimum document frequency within a block for the block to report a token.
_MIN_REPORTED_DOC_FREQ = 4
# Odd multiplier for the polynomial hash over the words of a shingle.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return list offsets and the sorted distinct tokens of each text.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    word_hashes = arrays.hash_strings(words.vocabulary)[words.codes]
    sizes = np.diff(words.offsets)
    positions = arrays.positions_in_list(words.offsets)
    remaining = np.repeat(sizes, sizes) - positions
    hashes = word_hashes
    for step in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + np.roll(word_hashes, -step) * (
            remaining > step
        )
    is_start = (remaining >= width) | (positions == 0)
    offsets = arrays.filter_offsets(words.offsets, is_start)
    tokens = arrays.mix64(hashes[is_start]).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = (tokens != np.roll(tokens, 1)) | (positions[is_start] == 0)
    return arrays.filter_offsets(offsets, is_first), tokens[is_first]


def frequency_rank(holders: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to one byte on a log scale, in steps of about 25%."""
    return np.floor(3 * np.log2(holders)).astype(np.int8)


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``doc_id``, set ``size`` and ``digest`` (null for an empty set) of each ``row``.

    Some rows also carry ``reports``, the counts of frequent tokens for their whole block.
    """
    reports_ddl = "reports array<struct<token: bigint, holders: bigint>>"
    schema = f"row bigint, doc_id bigint, size bigint, digest binary, {reports_ddl}"
    return map_blocks(texts, partial(_describe_block, width), schema)


def shared_token_sets(
    texts: DataFrame,
    set_stats: DataFrame,
    candidates: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``candidates`` that have enough shared tokens to possibly reach ``threshold``.

    Each row has its ``size``, its shared ``tokens`` in ascending frequency, and their ``ranks``.
    Tokens are shuffled as packed arrays, first by token bucket for counting and then by row bucket.
    Each pass over the texts counts a range of buckets and frees its shuffle files before the next.
    The result is materialized, and no intermediate data is left on disk.
    """
    sc = texts.sparkSession.sparkContext
    (n_tokens,) = set_stats.agg(total("size")).first()
    cores = sc.defaultParallelism
    buckets = max(cores, n_tokens // _TOKENS_PER_BUCKET)
    n_tasks = min(buckets, max(_MAX_TASKS, shuffle_partitions(texts)))
    hot = sc.broadcast(_hot_tokens(set_stats))
    packed_ddl = "bucket int, rows binary, tokens array<bigint>"
    ranks_ddl = "ranks array<tinyint>"

    def rank_shared_tokens(bucket_range: range) -> DataFrame:
        partition_block = partial(_partition_tokens, width, buckets, bucket_range, hot)
        bucketed = map_blocks(texts.select("row", "text"), partition_block, packed_ddl)
        bucketed = bucketed.repartitionById(min(n_tasks, len(bucket_range)), "bucket")
        return map_groups(
            bucketed,
            ["bucket"],
            partial(_rank_tokens, buckets, hot),
            f"{packed_ddl}, {ranks_ddl}",
        )

    n_passes = min(_MAX_PASSES, buckets // cores)
    bucket_ranges = (
        range(i * buckets // n_passes, (i + 1) * buckets // n_passes)
        for i in range(n_passes)
    )
    set_sizes = candidates.select(
        _row_bucket(col("row"), buckets).cast("int").alias("bucket"), "row", "size"
    )
    schema = f"row bigint, size bigint, tokens array<bigint>, {ranks_ddl}"
    with workspace(texts.sparkSession) as tmp_dir:
        shared = reduce(
            DataFrame.union,
            (store(rank_shared_tokens(r), "tokens", tmp_dir) for r in bucket_ranges),
        )
        shared, set_sizes = (
            df.repartitionById(n_tasks, "bucket") for df in (shared, set_sizes)
        )
        sets = map_cogroups(
            shared, set_sizes, ["bucket"], partial(_assemble_sets, threshold), schema
        )
        return store(sets, "sets")


def _hot_tokens(set_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hot tokens, sorted by value, and lower bounds on their document frequencies."""
    top_tokens = (
        set_stats.select(inline("reports"))
        .groupBy("token")
        .agg(F.sum("holders").alias("holders"))
        .filter(col("holders") >= _HOT_HOLDERS)
        .orderBy(desc("holders"), "token")
        .limit(_MAX_HOT_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    return top_tokens["token"].to_numpy(), top_tokens["holders"].to_numpy()


def _row_bucket(rows: Column | np.ndarray, buckets: int) -> Column | np.ndarray:
    """Hash row ids to buckets with an overflow-free Lehmer step, identical in Spark and NumPy."""
    prime, multiplier = 2**31 - 1, 742938285
    return (rows % prime + prime) * multiplier % prime % buckets


def _describe_block(width: int, block: pa.RecordBatch) -> Columns:
    offsets, tokens = shingle_sets(block["text"], width)
    sets = (tokens[start:end] for start, end in pairwise(offsets.tolist()))
    distinct, doc_freqs = np.unique(tokens, return_counts=True)
    is_frequent = doc_freqs >= _MIN_REPORTED_DOC_FREQ
    reports = pa.StructArray.from_arrays(
        [distinct[is_frequent], doc_freqs[is_frequent]], ["token", "holders"]
    )
    return {
        "row": block["row"],
        "doc_id": block["doc_id"],
        "size": np.diff(offsets),
        "digest": [
            xxh3_128_digest(token_set) if len(token_set) else None for token_set in sets
        ],
        "reports": arrays.to_lists(
            np.append(0, np.full(block.num_rows, len(reports))), reports
        ),
    }


def _pack_token_rows(
    bucket_ids: np.ndarray, rows: np.ndarray, **values: np.ndarray
) -> Columns:
    """Pack by bucket and delta-encode row ids, since raw ids compress worse with more buckets."""
    columns = pack_by_bucket(bucket_ids, rows=rows, **values)
    return {**columns, "rows": arrays.delta_encode(columns["rows"])}


def _partition_tokens(
    width: int, buckets: int, bucket_range: range, hot: Broadcast, block: pa.RecordBatch
) -> Columns:
    """Hash-partition a block's tokens, keeping those in this pass's ``bucket_range``.

    Hot tokens need no counting, so they go directly to their row's bucket.
    """
    offsets, tokens = shingle_sets(block["text"], width)
    rows = np.repeat(block["row"].to_numpy(), np.diff(offsets))
    is_hot, _ = arrays.lookup_sorted(hot.value[0], tokens)
    bucket_ids = tokens % buckets
    bucket_ids[is_hot] = _row_bucket(rows[is_hot], buckets)
    in_range = np.flatnonzero(
        (bucket_ids >= bucket_range.start) & (bucket_ids < bucket_range.stop)
    )
    return _pack_token_rows(
        bucket_ids[in_range], rows[in_range], tokens=tokens[in_range]
    )


def _rank_tokens(buckets: int, hot: Broadcast, bucket: pa.Table) -> Columns:
    """Rank a bucket's tokens by document frequency and repack the shared ones by row bucket."""
    tokens = arrays.list_values(bucket["tokens"])
    rows = arrays.delta_decode(bucket["rows"])
    order = np.argsort(tokens)
    offsets = arrays.run_offsets(tokens[order])
    hot_tokens, hot_doc_freqs = hot.value
    doc_freqs = np.diff(offsets)
    is_hot, hot_idx = arrays.lookup_sorted(hot_tokens, tokens[order[offsets[:-1]]])
    doc_freqs[is_hot] = hot_doc_freqs[hot_idx]
    ranks = np.repeat(frequency_rank(doc_freqs), np.diff(offsets))
    shared_idx = order[ranks > 0]
    ranks = ranks[ranks > 0]
    rows = rows[shared_idx]
    return _pack_token_rows(
        _row_bucket(rows, buckets), rows, tokens=tokens[shared_idx], ranks=ranks
    )


def _assemble_sets(
    threshold: Fraction, shared: pa.Table, candidates: pa.Table
) -> Columns:
    candidates = candidates.sort_by("row")
    rows = candidates["row"].to_numpy()
    sizes = candidates["size"].to_numpy()
    is_candidate, row_idx = arrays.lookup_sorted(
        rows, arrays.delta_decode(shared["rows"])
    )
    n_shared = np.bincount(row_idx, minlength=len(rows))
    can_match = n_shared * threshold.denominator >= sizes * threshold.numerator
    token_idx = np.flatnonzero(is_candidate)[can_match[row_idx]]
    row_idx = row_idx[can_match[row_idx]]
    tokens, ranks = (
        arrays.list_values(shared[name])[token_idx] for name in ("tokens", "ranks")
    )
    order = np.lexsort([tokens, ranks, row_idx])
    offsets = arrays.sizes_to_offsets(n_shared[can_match])
    return {
        "row": rows[can_match],
        "size": sizes[can_match],
        "tokens": arrays.to_lists(offsets, tokens[order]),
        "ranks": arrays.to_lists(offsets, ranks[order]),
    }
