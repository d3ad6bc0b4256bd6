"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Run it as ``spark-submit corpus_pipeline.py FOLDER OUT``, or call `run`.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All stages except the last preserve their input columns, regardless of name. Every stage returns
an empty DataFrame for empty input and accepts text of any length.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ledgersync.llm.corpus import (
    read_documents,
    read_trusted_ids,
    spread,
    restore_columns,
    add_working_columns,
)
from ledgersync.llm.jaccard import JaccardJoin
from ledgersync.llm.line_dedup import deduplicate_lines
from ledgersync.llm.mixing import mix_sources, repetition_rates
from ledgersync.llm.packing import pack, write_buckets
from ledgersync.llm.quality_rules import LikelihoodRatio, filter_by_quality
from ledgersync.llm.queries import describe_pieces
from ledgersync.session import build_session
from ledgersync.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a likelihood-ratio test against the trusted set.

    Null and empty texts are dropped. Only the text is evaluated, so duplicates get the same result.
    """
    return filter_by_quality(
        docs, LikelihoodRatio.fit(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each long line shared by five or more documents in only one, and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows with no lines removed are unchanged.
    """
    deduplicated = deduplicate_lines(
        add_working_columns(docs, doc_id="doc_id", text="text")
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("own_n_chars"))
    return restore_columns(
        deduplicated.withColumn("n_chars", n_chars), ["text", "n_chars"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    This includes fully identical rows. Rows with no words never match and are all kept.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled rows keep their ``doc_id``. Rows with a null source are treated as a separate source.
    """
    working_df = add_working_columns(
        docs, doc_id="doc_id", source="source", text="text"
    )
    return restore_columns(
        mix_sources(working_df, repetition_rates(docs, temperature=2.0))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into sequences; null or empty text yields only EOS."""
    return describe_pieces(pack(docs, end_id=1, max_length=2048))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequences, materializing each stage's output to shared storage."""
    docs = spread(read_documents(spark, sf_dir))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn documents into training sequences.")
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out", help="new folder for the sequences, with a subfolder per length"
    )
    args = parser.parse_args()
    write_buckets(run(build_session("corpus-pipeline"), args.folder), args.out)


if __name__ == "__main__":
    main()
