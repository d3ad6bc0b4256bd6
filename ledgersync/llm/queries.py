"""Queries that run each corpus operator with production settings on all documents in a folder.

Text and token ids are reported as digests.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha2,
)

from ledgersync.llm.arrays import list_offsets, list_values
from ledgersync.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    read_trusted_ids,
    spread,
)
from ledgersync.llm.jaccard import JaccardJoin
from ledgersync.llm.language import fit_languages, identify_languages
from ledgersync.llm.line_dedup import deduplicate_lines
from ledgersync.llm.mixing import mix_sources, repetition_rates
from ledgersync.llm.packing import pack
from ledgersync.llm.quality_classifier import fit_quality, score_quality
from ledgersync.llm.quality_rules import LikelihoodRatio, evaluate_quality
from ledgersync.llm.sharding import assign_shards, shard_id
from ledgersync.llm.tasks import Columns, map_blocks
from ledgersync.llm.text import or_empty
from ledgersync.llm.token_store import TokenStore
from ledgersync.llm.tokenizer import ID_TYPE
from ledgersync.storage.scratch import scratch_path

SHARDS = 40


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping each in one document."""
    cleaned = deduplicate_lines(
        read_documents(spark, folder), min_chars=40, min_documents=5
    )
    digest = sha2(or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with one of five folds ``held_out`` from training."""
    docs = spread(read_documents(spark, folder))
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents at a 0.85 Jaccard threshold on four-word shingles."""
    return JaccardJoin(
        spread(read_documents(spark, folder)), width=4, threshold=0.85
    ).components()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_documents(spark, folder)
    return mix_sources(docs, repetition_rates(docs, temperature=2.0))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality statistics and filter results, using documents labelled good as the target."""
    docs = spread(read_documents(spark, folder).select("doc_id", "text"))
    evaluated = evaluate_quality(
        docs, LikelihoodRatio.fit(docs, read_trusted_ids(spark, folder))
    )
    return evaluated.select(*evaluated.drop("text", "log_ratio").columns, "log_ratio")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, with one of three folds ``held_out`` from training.

    Metadata features come only from the text, so source and language are not scored directly.
    """
    size = octet_length(or_empty())
    held_out = in_fold(1, 3)
    metadata = {
        "size_class": floor(log2(size + 1)),
        "is_ascii": size == length(or_empty()),
    }
    docs = spread(read_documents(spark, folder)).withColumns(metadata)
    model = fit_quality(docs, read_labels(spark, folder).filter(~held_out), [*metadata])
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after adding one more."""
    doc_stats = read_documents(spark, folder).select(
        "doc_id",
        (octet_length(or_empty()).cast("bigint") + 16).alias("size"),
        crc32(or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(doc_stats, SHARDS).withColumn(
        "grown_shard", shard_id("doc_id", SHARDS + 1)
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.write(read_documents(spark, folder), end_id=0)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_blocks(store.read(), _with_checksums, schema, by="ids")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences with power-of-two lengths up to 2048."""
    return describe_pieces(pack(spread(read_documents(spark, folder)), end_id=1)).drop(
        "ids"
    )


def describe_pieces(sequences: DataFrame) -> DataFrame:
    """Add each chunk's checksum and ``offset`` within its sequence to the output of `pack`."""
    return sequences.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("bigint").alias("offset"),
        "ids",
    )


def _with_checksums(block: pa.RecordBatch) -> Columns:
    ids = list_values(block["ids"]).astype(ID_TYPE)
    offsets = list_offsets(block["ids"]).tolist()
    checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
    return {**dict(zip(block.schema.names, block.columns)), "ids_crc32": checksums}
