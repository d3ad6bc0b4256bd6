"""Token ids in ORC files, ordered by document and indexed for random access.

::

    path/tokens/part-*.orc    doc_id, part, offset, n_tokens, ids
    path/parts/part-*.orc     per file: name, min and max doc_id, token count and start offset

ORC stores the integers run-length encoded and bit-packed, in stripes that are read in parallel.
Files, stripes and row groups have min/max statistics on ``doc_id``, and each row group has a Bloom
filter on it, so a ``doc_id`` predicate reads only the matching row groups.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ledgersync.llm.arrays import to_lists
from ledgersync.llm.tasks import Columns, map_partitions, sanitize_text
from ledgersync.llm.tokenizer import encoder_for, broadcast_tokenizer
from ledgersync.operators.running import (
    add_running_totals,
    running_sum,
    skew_aware_sort,
)

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)
_PARTITIONS_SCHEMA = "part int, file string, first_id bigint, last_id bigint, tokens bigint, start bigint"


class TokenStore:
    """A write-once token store at ``path``, readable after `write` completes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tokens = f"{path}/tokens"
        self._parts = f"{path}/parts"

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_file: str | None = None,
        stripe_bytes: int = 32 << 20,
        rows_per_index_entry: int = 1000,
        bloom_filter_fpp: float = 0.01,
    ) -> None:
        """Tokenize each document, append ``end_id``, and write in ascending ``doc_id`` order.

        A null or empty text yields only ``end_id``. Null document ids sort first. Rows with a
        duplicate ``doc_id`` are all written, ordered by a hash of their text.
        """
        sorted_docs = skew_aware_sort(
            docs.select("doc_id", "text"), ["doc_id", xxhash64("text")]
        )
        encode = partial(
            _encode_partition, broadcast_tokenizer(self._spark, tokenizer_file), end_id
        )
        tokens = map_partitions(
            sorted_docs.select("doc_id", sanitize_text()), encode, _TOKENS_SCHEMA
        )
        orc_options = {
            "orc.stripe.size": stripe_bytes,
            # Document rows are large, so the writer must check the stripe size frequently.
            "orc.rows.between.memory.checks": rows_per_index_entry,
            "orc.row.index.stride": rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": bloom_filter_fpp,
        }
        tokens.write.options(**orc_options).orc(self._tokens)
        self._write_parts()

    def parts(self) -> DataFrame:
        return self._spark.read.schema(_PARTITIONS_SCHEMA).orc(self._parts)

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
        return self._placed(self._stored([self._tokens]))

    def read_between(self, first_id: int, last_id: int) -> DataFrame:
        """`read` an inclusive ``doc_id`` range, opening only the files that overlap it."""
        overlaps = (col("first_id") <= last_id) & (col("last_id") >= first_id)
        files = [
            f"{self._tokens}/{part.file}"
            for part in self.parts().filter(overlaps).collect()
        ]
        return self._placed(
            self._stored(files).filter(col("doc_id").between(first_id, last_id))
        )

    def _stored(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(_TOKENS_SCHEMA).orc(paths)

    def _placed(self, tokens: DataFrame) -> DataFrame:
        joined = tokens.join(self.parts().select("part", "start"), "part")
        global_offset = col("start") + col("offset")
        return joined.select("doc_id", global_offset.alias("start"), "n_tokens", "ids")

    def _write_parts(self) -> None:
        """Compute and write per-file statistics without reading the ``ids`` column."""
        tokens = self._stored([self._tokens])
        parts = tokens.groupBy("part", col("_metadata.file_name").alias("file")).agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.sum("n_tokens").alias("tokens"),
        )
        parts = add_running_totals(parts, [], ["part"], end=running_sum("tokens"))
        parts = parts.withColumn("start", col("end") - col("tokens")).drop("end")
        parts.hint("rebalance").write.orc(self._parts)


def _encode_partition(
    tokenizer: Broadcast, end_id: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tokens_written = 0
    for block in blocks:
        offsets, ids = encoder_for(tokenizer.value).encode(block["text"], end_id)
        yield {
            "doc_id": block["doc_id"],
            "part": [TaskContext.get().partitionId()] * block.num_rows,
            "offset": tokens_written + offsets[:-1],
            "n_tokens": offsets[1:] - offsets[:-1],
            "ids": to_lists(offsets, ids.view("<i4")),
        }
        tokens_written += len(ids)
