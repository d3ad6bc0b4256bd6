"""Incremental, reversible deduplication of lines that occur in many documents.

A `LineIndex` maintains three tables, which are updated in a single commit:

- ``holdings``: the line keys that occur in each document;
- ``counts``: each key's exact document frequency and the document that retains the line. Updates
  append rows for the affected keys, and the latest row per key takes precedence;
- ``filters``: one cuckoo filter per shard, containing the *repeated* keys (those that meet the
  frequency threshold for removal).

Most lines are rare and are rejected by the filters, so few keys need a lookup in ``counts``. The
exact counts determine when keys are added to or removed from a filter, and eliminate its false
positives.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    lit,
    max_by,
    nvl2,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from ledgersync.functions.columns import total
from ledgersync.llm import arrays, text
from ledgersync.llm.corpus import restore_columns, add_working_columns
from ledgersync.llm.cuckoo import CuckooFilter, FilterFull
from ledgersync.llm.tasks import Columns, map_blocks, map_cogroups, store, sanitize_text
from ledgersync.operators.lookup import skew_aware_semi_join, skew_aware_join
from ledgersync.storage.scratch import materialize, scratch_path
from ledgersync.storage.tables import Table, TableSet

OCCURRENCES = Table(
    "holdings", {"key": "binary", "doc_id": "bigint", "batch": "int"}, ("batch",)
)
COUNTS = Table(
    "counts",
    {
        "key": "binary",
        "earlier": "bigint",
        "holders": "bigint",
        "keeper": "bigint",
        "batch": "int",
    },
)
FILTERS = Table("filters", {"shard": "int", "slots": "binary"})

# Number of keys that one task checks against a filter at a time.
_PROBES_PER_GROUP = 1_000_000
# Each filter must fit in one task's memory, so reshard when the average key count exceeds this.
_KEYS_PER_SHARD = 1_000_000


class LineIndex:
    """A line deduplication index stored under ``root`` and created on the first insert.

    A line's key is its text with ASCII whitespace trimmed and A-Z lowercased, stored as a 128-bit
    digest. A key of at least ``min_chars`` code points is considered repeated once it occurs in
    ``min_documents`` documents. The document with the largest id (``keeper``) retains the line.

    Rows with the same id count as one document. Rows with a null id are not counted and never
    retain a repeated line.

    A new index starts with ``shards`` filters. When the repeated keys exceed their capacity, the
    shard count is at least doubled and the filters are rebuilt from the counts in the same commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_chars: int = 40,
        min_documents: int = 5,
        shards: int = 256,
    ):
        if min_documents < 1 or shards < 1:
            raise ValueError("min_documents and shards must be positive")
        self.tables = TableSet(spark, root)
        self._min_chars = min_chars
        self._min_documents = min_documents
        self._settings = {
            "min_chars": min_chars,
            "min_documents": min_documents,
            "shards": shards,
        }
        saved_settings = {
            name: self.tables.notes.get(name, value)
            for name, value in self._settings.items()
        }
        if saved_settings != self._settings:
            raise ValueError(f"this index was built with {saved_settings}")

    @property
    def shards(self) -> int:
        """The current number of filter shards."""
        return self.tables.notes.get("grown_shards", self._settings["shards"])

    def insert(self, docs: DataFrame) -> None:
        """Add the documents' lines to the index. This operation is idempotent."""
        self._insert(self._keyed_lines(docs))

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index by id, fully reversing their insertion.

        Only ``doc_id`` is read; unknown and null ids are ignored.
        """
        doc_ids = docs.select("doc_id").distinct()
        occurrences = self.tables.read(OCCURRENCES)
        deleted = materialize(
            skew_aware_semi_join(occurrences, doc_ids, ["doc_id"]), "holdings"
        )
        affected_folders = self.tables.folders_sharing_partitions(OCCURRENCES, deleted)
        retained = self.tables.read(OCCURRENCES, affected_folders).join(
            doc_ids, "doc_id", "anti"
        )
        new_counts = _aggregate_occurrences(
            skew_aware_semi_join(occurrences, deleted, ["key"]).join(
                doc_ids, "doc_id", "anti"
            )
        )
        old_counts = self.counts(deleted).select("key", col("holders").alias("earlier"))
        changes = old_counts.join(new_counts, "key", "left").fillna({"holders": 0})
        self._commit(
            changes, self.tables.write(OCCURRENCES, retained), affected_folders
        )

    def compact(self) -> None:
        """Compact the counts table to the latest row per key, dropping keys with a zero count."""
        current_counts = _latest(self.tables.read(COUNTS)).filter(col("holders") > 0)
        updated_cols = {"earlier": col("holders"), "batch": self._next_batch()}
        self.tables.replace(COUNTS, current_counts.withColumns(updated_cols))

    def counts(self, keys: DataFrame) -> DataFrame:
        """Look up the latest ``key``, ``holders`` and ``keeper`` values, omitting unknown keys."""
        return _latest(skew_aware_semi_join(self.tables.read(COUNTS), keys, ["key"]))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove each repeated line from ``text``, except in its ``keeper`` document.

        Adds ``n_lines`` (the original line count), ``n_dropped`` and ``dropped_lines``, which
        `restore_lines` uses to reconstruct the text. Text with no lines removed is unchanged,
        including null. Text with every line removed becomes an empty string.
        """
        return self._deduplicate(docs, self._keyed_lines(docs))

    def ingest(self, docs: DataFrame) -> DataFrame:
        """`insert` and `deduplicate` a batch, hashing its lines only once."""
        lines = self._keyed_lines(docs)
        self._insert(lines)
        return self._deduplicate(docs, lines)

    def _insert(self, lines: DataFrame) -> None:
        incoming = lines.filter(col("doc_id").isNotNull()).select("key", "doc_id")
        existing = skew_aware_semi_join(
            self.tables.read(OCCURRENCES), incoming, ["doc_id"]
        )
        new_occurrences = incoming.distinct().join(existing, ["key", "doc_id"], "anti")
        new_folders = self.tables.write(
            OCCURRENCES, new_occurrences.withColumn("batch", self._next_batch())
        )
        inserted = self.tables.read(OCCURRENCES, new_folders)
        old_counts = self.counts(inserted).toDF("key", "earlier", "earlier_keeper")
        changes = (
            _aggregate_occurrences(inserted)
            .join(old_counts, "key", "left")
            .fillna({"earlier": 0})
        )
        updated_cols = {
            "holders": col("earlier") + col("holders"),
            "keeper": greatest("keeper", "earlier_keeper"),
        }
        self._commit(changes.withColumns(updated_cols), new_folders)

    def _deduplicate(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        repeated_counts = self.counts(self._suspects(lines)).filter(
            self._is_repeated("holders")
        )
        drop_positions = (
            skew_aware_join(lines, repeated_counts, ["key"], "inner")
            .filter(~col("doc_id").eqNullSafe(col("keeper")))
            .groupBy("doc_id", "variant")
            .agg(sort_array(collect_set("position")).alias("dropped"))
        )
        same_id = col("own_doc_id").eqNullSafe(col("doc_id"))
        join_condition = same_id & (xxhash64("own_text") == col("variant"))
        return _remove_lines(
            add_working_columns(docs).join(
                materialize(drop_positions, "drops"), join_condition, "left"
            )
        )

    def _keyed_lines(self, docs: DataFrame) -> DataFrame:
        """Hash the lines that meet ``min_chars``. ``variant`` distinguishes texts sharing an id."""
        texts = docs.select(
            "doc_id", xxhash64("text").alias("variant"), sanitize_text()
        )
        schema = "doc_id bigint, variant bigint, position int, key binary"
        return store(
            map_blocks(texts, partial(_hash_lines, self._min_chars), schema), "lines"
        )

    def _suspects(self, lines: DataFrame) -> DataFrame:
        """Return the candidate keys that pass the filters, probing each distinct key only once."""
        groups_per_shard = 1 + lines.count() // (self.shards * _PROBES_PER_GROUP)
        keys = _with_shard(lines.select("key").distinct(), self.shards)
        keys = keys.withColumn("lane", pmod(F.hash("key"), lit(groups_per_shard)))
        group_ids = explode(text.positions(lit(groups_per_shard)))
        filters = self.tables.read(FILTERS).withColumn("lane", group_ids)
        candidates = map_cogroups(
            keys, filters, ["shard", "lane"], _probe_filter, "key binary"
        )
        return materialize(candidates, "suspects")

    def _commit(
        self,
        changes: DataFrame,
        add_folders: Sequence[str],
        drop_folders: Sequence[str] = (),
    ) -> None:
        """Commit the updated counts, filters and occurrences together."""
        count_folders = self.tables.write(
            COUNTS, changes.withColumn("batch", self._next_batch())
        )
        counts = self.tables.read(COUNTS, self.tables.folders(COUNTS) + count_folders)
        is_repeated = self._is_repeated("holders")
        filter_changes = self.tables.read(COUNTS, count_folders).filter(
            is_repeated != self._is_repeated("earlier")
        )
        (net_change,) = filter_changes.agg(
            total(when(is_repeated, 1).otherwise(-1))
        ).first()
        n_repeated = self.tables.notes.get("repeated_keys", 0) + net_change
        shards = self.shards
        if n_repeated > shards * _KEYS_PER_SHARD:
            shards = 2 * n_repeated // _KEYS_PER_SHARD
            empty_filters = self.tables.read(FILTERS, [])
            filter_folders = self._write_filters(
                _latest(counts).filter(is_repeated), empty_filters, shards
            )
        else:
            filter_folders = self._update_filters(filter_changes, counts)
        metadata = {
            **self._settings,
            "grown_shards": shards,
            "repeated_keys": n_repeated,
        }
        replaced_folders = [*drop_folders, *self.tables.folders(FILTERS)]
        self.tables.commit(
            [*add_folders, *count_folders, *filter_folders], replaced_folders, metadata
        )

    def _update_filters(
        self, filter_changes: DataFrame, counts: DataFrame
    ) -> list[str]:
        """Apply key inserts and deletes, rebuilding any filter that overflows at a larger size."""
        filter_folders = self._write_filters(
            filter_changes, self.tables.read(FILTERS), self.shards
        )
        filters = self.tables.read(FILTERS, filter_folders)
        overflowed = filters.filter(col("slots").isNull())
        if overflowed.isEmpty():
            return filter_folders
        rebuild_keys = _latest(
            _with_shard(counts, self.shards).join(overflowed, "shard", "semi")
        )
        rebuild_keys = rebuild_keys.filter(self._is_repeated("holders"))
        return self._write_filters(rebuild_keys, filters.dropna(), self.shards)

    def _write_filters(
        self, keys: DataFrame, filters: DataFrame, shards: int
    ) -> list[str]:
        is_insert = self._is_repeated("holders").alias("enters")
        changes = _with_shard(keys, shards).select("shard", "hash", is_insert)
        schema = "shard int, slots binary"
        return self.tables.write(
            FILTERS, map_cogroups(changes, filters, ["shard"], _update_filter, schema)
        )

    def _is_repeated(self, holders: str) -> Column:
        return col(holders) >= self._min_documents

    def _next_batch(self) -> Column:
        return lit(self.tables.version + 1)


def deduplicate_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """Run `LineIndex.ingest` on a standalone corpus, using a temporary index in scratch space."""
    spark = docs.sparkSession
    return LineIndex(spark, scratch_path(spark, "line-index"), **settings).ingest(docs)


def restore_lines(deduplicated_docs: DataFrame) -> DataFrame:
    """Undo `LineIndex.deduplicate`, for example to reapply an index after deletions."""
    all_positions = text.positions(col("n_lines").cast("int"))
    retained_positions = array_except(all_positions, col("dropped_lines.position"))
    retained_lines = zip_with(
        retained_positions,
        F.slice(text.lines(), 1, size(retained_positions)),
        _line_struct,
    )
    full_text = array_join(
        sort_array(concat(retained_lines, "dropped_lines"))["line"], "\n"
    )
    restored_text = when(col("n_dropped") > 0, full_text).otherwise(col("text"))
    return deduplicated_docs.withColumn("text", restored_text).drop(
        "n_lines", "n_dropped", "dropped_lines"
    )


def _remove_lines(rows: DataFrame) -> DataFrame:
    lines = col("lines")
    drop_positions = coalesce("dropped", array())

    def join_retained_lines(doc_lines: Column) -> Column:
        retained_positions = array_except(
            text.positions(size(doc_lines)), drop_positions
        )
        return array_join(transform(retained_positions, lambda i: doc_lines[i]), "\n")

    def get_dropped_lines(doc_lines: Column) -> Column:
        return transform(drop_positions, lambda i: _line_struct(i, doc_lines[i]))

    output_cols = {
        "text": nvl2("dropped", text.bind(lines, join_retained_lines), "own_text"),
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": size(drop_positions).cast("bigint"),
        "dropped_lines": text.bind(lines, get_dropped_lines),
    }
    return restore_columns(
        rows.withColumn("lines", text.lines("own_text")).withColumns(output_cols),
        [*output_cols],
    )


def _line_struct(position: Column, line: Column) -> Column:
    return struct(position.alias("position"), line.alias("line"))


def _with_shard(keys: DataFrame, shards: int) -> DataFrame:
    shard = pmod(xxhash64("key"), lit(shards)).cast("int")
    return keys.withColumns({"hash": xxhash64("key"), "shard": shard})


def _aggregate_occurrences(occurrences: DataFrame) -> DataFrame:
    agg_exprs = count("*").alias("holders"), F.max("doc_id").alias("keeper")
    return occurrences.groupBy("key").agg(*agg_exprs)


def _latest(counts: DataFrame) -> DataFrame:
    agg_exprs = (max_by(name, "batch").alias(name) for name in ("holders", "keeper"))
    return counts.groupBy("key").agg(*agg_exprs)


def _hash_lines(min_chars: int, block: pa.RecordBatch) -> Columns:
    lines = pc.split_pattern(block["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    length_mask = pc.utf8_length(keys).to_numpy() >= min_chars
    keys = keys.filter(length_mask).cast(pa.binary()).to_numpy(zero_copy_only=False)
    offsets = arrays.list_offsets(lines)
    row_indices = arrays.parent_indices(offsets)[length_mask]
    return {
        "doc_id": block["doc_id"].take(row_indices),
        "variant": block["variant"].take(row_indices),
        "position": arrays.positions_in_list(offsets)[length_mask],
        "key": [xxh3_128_digest(key) for key in keys],
    }


def _probe_filter(keys: pa.Table, stored: pa.Table) -> Columns:
    if not stored.num_rows:
        return {"key": []}
    in_filter = CuckooFilter(stored["slots"][0].as_py()).contains(
        keys["hash"].to_numpy()
    )
    return {"key": keys["key"].filter(in_filter)}


def _update_filter(changes: pa.Table, stored: pa.Table) -> Columns:
    """Apply the changes to a shard's filter, returning null ``slots`` if it overflows."""
    hashes = changes["hash"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    if not stored.num_rows:
        return {
            "shard": changes["shard"][:1],
            "slots": [CuckooFilter.of(hashes).to_bytes()],
        }
    shard_filter = CuckooFilter(stored["slots"][0].as_py())
    shard_filter.delete(hashes[~is_insert])
    try:
        shard_filter.insert(hashes[is_insert])
    except FilterFull:
        return {"shard": stored["shard"], "slots": [None]}
    return {"shard": stored["shard"], "slots": [shard_filter.to_bytes()]}
