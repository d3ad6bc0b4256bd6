"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

Based on Edgar, "Syncmers are more sensitive than minimizers" (2021), with words as tokens. A k-mer
is a sequence of ``k`` words. It is selected as an *anchor* if its first or last s-mer (``s``
consecutive words) has the minimum hash. Selection depends only on the k-mer, so a passage has the
same anchors regardless of its position. About 2 in ``k - s + 1`` k-mers are anchors, and two texts
that share ``2k - s - 1`` consecutive words are guaranteed to share an anchor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgersync.functions.columns import ColumnOrName
from ledgersync.llm.text import (
    bind,
    characters,
    positions,
    window_hash,
    window_hashes,
    words,
)


@dataclass(frozen=True)
class SyncmerConfig:
    """Settings for anchor selection.

    ``by_character`` suits writing systems without spaces, but is much more expensive.

    A text with no words has no anchors. Any other text with no syncmer, such as one shorter than
    ``k`` words, falls back to a single whole-text anchor at position 0. If several s-mers tie for
    the minimum hash, the k-mer is selected as long as one of them is first or last.
    """

    k: int = 8
    s: int = 2
    by_character: bool = False

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def anchors(self, text: ColumnOrName = "text") -> Column:
        """Return the anchors in text order, as structs of 0-based ``position`` and ``hash``."""
        tokens = characters(text) if self.by_character else words(text)
        return bind(transform(tokens, lambda token: xxhash64(token)), self._anchors_of)

    def fingerprint(self, text: ColumnOrName = "text") -> Column:
        """Return the sorted, distinct anchor hashes."""
        return sort_array(array_distinct(self.anchors(text)["hash"]))

    def _anchors_of(self, token_hashes: Column) -> Column:
        def build_anchor(start: Column) -> Column:
            kmer_hash = window_hash(token_hashes, start, self.k)
            return struct(start.alias("position"), kmer_hash.alias("hash"))

        def build_with_fallback(starts: Column) -> Column:
            fallback = struct(
                lit(0).alias("position"), xxhash64(token_hashes).alias("hash")
            )
            needs_fallback = (size(starts) == 0) & (size(token_hashes) > 0)
            return when(needs_fallback, array(fallback)).otherwise(
                transform(starts, build_anchor)
            )

        return bind(
            bind(window_hashes(token_hashes, self.s), self._closed_starts),
            build_with_fallback,
        )

    def _closed_starts(self, smer_hashes: Column) -> Column:
        last_offset = self.k - self.s

        def is_closed(start: Column) -> Column:
            boundary_min = least(smer_hashes[start], smer_hashes[start + last_offset])
            return boundary_min == array_min(
                F.slice(smer_hashes, start + 1, last_offset + 1)
            )

        return F.filter(positions(size(smer_hashes) - last_offset), is_closed)


def add_fingerprints(
    docs: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle. Identical texts get the same fingerprint."""
    return docs.withColumn("fingerprint", config.fingerprint())


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes."""
    return array_join(
        transform(fingerprint, lambda anchor_hash: F.hex(anchor_hash)), " "
    )


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""

    def compute_ratio(sizes: Column) -> Column:
        return coalesce(try_divide(sizes[0], sizes[1] - sizes[0]), lit(1.0))

    return bind(
        array(size(array_intersect(left, right)), size(left) + size(right)),
        compute_ratio,
    )


def align(
    docs: DataFrame, pairs: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Locate the shared passages in each (``left_id``, ``right_id``) document pair.

    All anchors in a copied passage have the same ``shift`` (right position minus left position).
    Returns one row per pair and shift, with ``n_anchors`` and the range in the left document from
    ``left_start`` (inclusive) to ``left_end`` (exclusive). Anchors that repeat within a document
    are ignored because their position is ambiguous. Pairs with a null or unknown id, or with no
    shared anchor, are omitted. Input pairs and rows are deduplicated, and anchors from texts with
    the same id are combined.
    """
    pairs = pairs.select("left_id", "right_id").distinct()
    doc_ids = pairs.select(
        explode(array("left_id", "right_id")).alias("doc_id")
    ).distinct()
    texts = docs.select("doc_id", "text").join(doc_ids, "doc_id", "semi").distinct()
    unique_anchors = (
        texts.select("doc_id", inline(config.anchors()))
        .groupBy("doc_id", "hash")
        .agg(F.min("position").alias("position"), count("*").alias("times"))
        .filter(col("times") == 1)
        .drop("times")
    )
    matches = pairs.join(
        unique_anchors.toDF("left_id", "hash", "left_at"), "left_id"
    ).join(unique_anchors.toDF("right_id", "hash", "right_at"), ["right_id", "hash"])
    shift = (col("right_at") - col("left_at")).alias("shift")
    return matches.groupBy("left_id", "right_id", shift).agg(
        count("*").alias("n_anchors"),
        F.min("left_at").alias("left_start"),
        (F.max("left_at") + config.k).alias("left_end"),
    )
