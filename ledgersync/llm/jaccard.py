"""Exact Jaccard similarity self-join and near-duplicate removal on word shingles.

Identical sets are deduplicated first. The remaining sets are joined on signatures from `prefixes`,
pruned by size, position and bitmap filters, and verified against their tokens. There is no sampling
or candidate limit; the only approximation is that shingles are compared by 64-bit hashes.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property, partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from ledgersync.functions.columns import total
from ledgersync.llm import prefixes
from ledgersync.llm.corpus import restore_columns, with_row_keys
from ledgersync.llm.shingles import describe_sets, shared_token_sets
from ledgersync.llm.tasks import map_partitions, store, sanitize_text
from ledgersync.operators.components import connected_components, link_by_shared_key
from ledgersync.operators.lookup import skew_aware_join
from ledgersync.storage.frames import create_empty_df

# Run another pivot round while pending comparisons per index entry exceed _OPEN_PER_ENTRY
# and the last round reduced them to at most _USEFUL_SHARE of their previous count.
_OPEN_PER_ENTRY = 16
_USEFUL_SHARE = 0.75
# Approximate maximum number of entries per salt bucket of a signature in the final join.
_ENTRIES_PER_TILE = 2048
_COMPARISON_COLUMNS = ("row", "root", "size", "max_partner", "unshared", "parities")


class JaccardJoin:
    """An index for matching documents with a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of ``width``-word shingles, or by a single shingle if it has fewer words. Null text or text with
    no words gives an empty set, which never matches. Each row is a separate document, even if its
    id is null or duplicated. ``class_bounds`` are the document frequency thresholds at which tokens
    are indexed as pairs, triples and so on; they affect performance but not results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        class_bounds: Sequence[int] = (64, 4096),
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._rows = with_row_keys(docs)
        texts = self._rows.select(
            "row", col("own_doc_id").alias("doc_id"), sanitize_text("own_text")
        )
        set_summaries = store(describe_sets(texts, width), "documents")
        self._documents = set_summaries.select("row", "doc_id", "size")
        non_empty_sets = set_summaries.filter(col("size") > 0)
        self._copies = store(
            link_by_shared_key(non_empty_sets, "row", ["digest"]), "copies"
        )
        distinct_sets = non_empty_sets.join(
            self._copies, col("row") == col("node"), "anti"
        )
        self._sets = shared_token_sets(
            texts, set_summaries, distinct_sets, width, self._threshold
        )
        build_signatures = partial(
            prefixes.signatures, self._threshold, sorted(class_bounds)
        )
        self._index = store(
            map_partitions(self._sets, build_signatures, prefixes.SCHEMA, "tokens"),
            "index",
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for each row.

        ``class_id`` is the minimum id among documents with the same shingle set.
        """
        return self._labelled(
            _resolve_roots(self._documents, "row", self._copies), "class_id"
        )

    def links(self) -> DataFrame:
        """Return all matching class pairs (``left_id`` <= ``right_id``) and their ``similarity``.

        A cluster of n distinct near-duplicates can produce O(n^2) pairs. `components` avoids
        enumerating them.
        """
        entries = self._index.withColumn("root", col("row"))
        edges = self._verify(_candidate_pairs(entries, entries, self._threshold))
        for side in ("left", "right"):
            edges = edges.join(self._ids(side, f"{side}_id"), side)
        return edges.select("left_id", "right_id", "similarity")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the minimum id in the connected component. It is null only if every id
        in the component is null.
        """
        classes = _resolve_roots(self._documents, "row", self._copies)
        return self._labelled(
            _resolve_roots(classes, "root", self._roots), "component_id"
        )

    def deduplicated(self) -> DataFrame:
        """Return one row with the minimum id per component, preserving the input columns."""
        duplicates = self._copies.unionByName(self._roots)
        return restore_columns(
            self._rows.join(duplicates, col("row") == col("node"), "anti")
        )

    @cached_property
    def _roots(self) -> DataFrame:
        """Compute connected components of the classes, skipping comparisons within a component.

        Sets that share a signature are first compared with a pivot, the one with the highest
        ``typicality``. This connects a cluster of near-duplicates in linear time. Later pivots are
        drawn from the entries outside the pivot's component. A final pass compares any remaining
        outside entries with all entries of other components that share their signature.
        """
        roots = create_empty_df(
            self._index.sparkSession, {"node": "bigint", "root": "bigint"}
        )
        entries = self._index.withColumns(
            {"root": col("row"), "is_outside": lit(False)}
        )
        probes = _pivots(entries, col("typicality"))
        n_pending = float("inf")
        max_pending = _OPEN_PER_ENTRY * self._index.count()
        for iteration in count():
            roots = self._merge(roots, probes, entries)
            entries = store(
                _cross_component_entries(_resolve_roots(entries, "row", roots)),
                "entries",
            )
            unmerged = entries.filter("is_outside")
            prev_pending, (n_pending,) = (
                n_pending,
                unmerged.agg(total("rivals")).first(),
            )
            if n_pending <= max_pending or n_pending > _USEFUL_SHARE * prev_pending:
                return (
                    self._merge(roots, *_salt_hot_signatures(unmerged, entries))
                    if n_pending
                    else roots
                )
            probes = _pivots(unmerged, xxhash64("row", lit(iteration)))

    def _merge(
        self, roots: DataFrame, probes: DataFrame, entries: DataFrame
    ) -> DataFrame:
        edges = self._verify(_candidate_pairs(probes, entries, self._threshold)).select(
            "left", "right"
        )
        return connected_components(store(edges, "links").union(roots))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            sets = self._sets.select("row", "size", "tokens").toDF(
                side, f"{side}_size", f"{side}_set"
            )
            pairs = pairs.join(sets, side)
        overlap = F.size(array_intersect("left_set", "right_set")).cast("bigint")
        size_sum = col("left_size") + col("right_size")
        matches = pairs.filter(_meets_threshold(self._threshold, overlap, size_sum))
        return matches.select(
            "left", "right", (overlap / (size_sum - overlap)).alias("similarity")
        )

    def _ids(self, row: str, doc_id: str) -> DataFrame:
        return self._documents.select("row", "doc_id").toDF(row, doc_id)

    def _labelled(self, docs: DataFrame, label_col: str) -> DataFrame:
        labelled_docs = docs.join(self._ids("root", label_col), "root")
        return labelled_docs.select(
            "doc_id", col("size").alias("n_shingles"), label_col
        )


def _resolve_roots(rows: DataFrame, start: str, root_mapping: DataFrame) -> DataFrame:
    """Set ``root`` by looking up column ``start`` in ``root_mapping``, defaulting to its value."""
    joined = rows.join(
        root_mapping.select("node", "root").toDF(start, "target"), start, "left"
    )
    return joined.withColumn("root", coalesce("target", start)).drop("target")


def _pivots(entries: DataFrame, priority: Column) -> DataFrame:
    """Select the highest-priority entry per signature, unless it has nothing to compare with."""
    entry = struct(priority.alias("priority"), *_COMPARISON_COLUMNS)
    has_candidate = ((F.count("*") > 1) | F.max("is_outside")).alias("has_rival")
    top_entries = entries.groupBy("signature").agg(
        F.max(entry).alias("entry"), has_candidate
    )
    return top_entries.filter("has_rival").select("signature", "entry.*")


def _cross_component_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that could still connect two components.

    ``is_outside`` flags entries in a different component from their signature's entry with the
    highest ``typicality``. ``rivals`` is the number of entries with that signature.
    """
    entries = entries.select("signature", "typicality", *_COMPARISON_COLUMNS)
    signature_stats = entries.groupBy("signature").agg(
        F.max(struct("typicality", "row", "root"))["root"].alias("main"),
        (F.min("root") < F.max("root")).alias("is_divided"),
        F.count("*").alias("rivals"),
        F.min("size").alias("least_size"),
        F.max("max_partner").alias("greatest_partner"),
    )
    is_candidate = _sizes_compatible(
        "size", "max_partner", "least_size", "greatest_partner"
    )
    candidates = skew_aware_join(
        entries, signature_stats.filter("is_divided"), ["signature"], "inner"
    ).filter(is_candidate)
    is_outside = (col("root") != col("main")).alias("is_outside")
    return candidates.select(*entries.columns, "rivals", is_outside)


def _salt_hot_signatures(
    probes: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt hot signatures, assigning each entry to one bucket and replicating probes to all.

    Spark splits skewed join keys by size in bytes, which does not reflect the comparison count.
    """
    n_buckets = ceil(col("rivals") / _ENTRIES_PER_TILE)
    probes = probes.withColumn("tile", explode(sequence(lit(0), n_buckets - 1)))
    entries = entries.withColumn("tile", pmod(xxhash64("row"), n_buckets))
    salted_key = xxhash64("signature", "tile")
    return probes.withColumn("signature", salted_key), entries.withColumn(
        "signature", salted_key
    )


def _candidate_pairs(
    probes: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return cross-component row pairs that share a signature and could meet the threshold."""
    probes = probes.select(
        "signature", *(col(name).alias(f"probe_{name}") for name in _COMPARISON_COLUMNS)
    )
    is_candidate = _sizes_compatible(
        "size", "max_partner", "probe_size", "probe_max_partner"
    )
    word_indices = range(prefixes.PARITY_WORDS)
    hamming_distance = sum(
        expr(f"bit_count(parities[{i}] ^ probe_parities[{i}])") for i in word_indices
    )
    size_sum = col("size") + col("probe_size")
    max_overlap = shiftright(
        size_sum - hamming_distance - col("unshared") - col("probe_unshared"), 1
    )
    is_candidate &= _meets_threshold(threshold, max_overlap, size_sum)
    pairs = skew_aware_join(entries, probes, ["signature"], "inner")
    pairs = pairs.filter(is_candidate & (col("root") != col("probe_root")))
    pair_cols = least("row", "probe_row").alias("left"), greatest(
        "row", "probe_row"
    ).alias("right")
    return pairs.select(*pair_cols).distinct()


def _meets_threshold(threshold: Fraction, overlap: Column, size_sum: Column) -> Column:
    """Check ``overlap / (size_sum - overlap) >= threshold`` using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= size_sum * numerator


def _sizes_compatible(
    size: str, max_partner: str, other_size: str, other_max_partner: str
) -> Column:
    return (col(size) <= col(other_max_partner)) & (col(other_size) <= col(max_partner))
