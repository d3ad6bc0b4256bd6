"""Helpers for reading a corpus and passing its input columns through an operator unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    crc32,
    spark_partition_id,
    xxhash64,
)

from ledgersync.functions.columns import ColumnOrName, as_column
from ledgersync.operators.running import add_row_number
from ledgersync.storage.scratch import scratch_path

_INPUT_PREFIX = "own_"
_ROW_GROUP_BYTES = 1 << 19


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return read_labels(spark, folder).filter(col("quality") == 1).select("doc_id")


def spread(docs: DataFrame) -> DataFrame:
    """Rewrite the input with small Parquet row groups if scanning it would leave most cores idle.

    Spark cannot split a row group, so a corpus exported as a single row group would be processed
    by one task in every pass. There is no shuffle, so row order within each file is preserved.
    Input that already has enough files or row groups is returned unchanged.
    """
    spark = docs.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) >= parallelism:
        return docs
    non_empty_partitions = docs.select(spark_partition_id()).distinct().count()
    if not 0 < 2 * non_empty_partitions < parallelism:
        return docs
    path = scratch_path(spark, "documents")
    docs.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(docs.schema).parquet(path)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold, for deterministic holdout splits."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_working_columns(docs: DataFrame, **working_cols: ColumnOrName) -> DataFrame:
    """Add working columns and prefix all input columns with ``own_`` to avoid name collisions."""
    input_cols = (
        _quoted_col(name).alias(_INPUT_PREFIX + name) for name in docs.columns
    )
    return docs.select(
        *input_cols,
        *(as_column(value).alias(name) for name, value in working_cols.items()),
    )


def restore_columns(df: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
    """Restore the input columns and add ``result_cols``, which replace inputs of the same name."""
    col_names = [name for name in df.columns if name.startswith(_INPUT_PREFIX)] + list(
        result_cols
    )
    source_cols = {name.removeprefix(_INPUT_PREFIX).lower(): name for name in col_names}
    return df.select(
        *(
            _quoted_col(name).alias(name.removeprefix(_INPUT_PREFIX))
            for name in source_cols.values()
        )
    )


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Apply `add_working_columns` and add a unique ``row`` key ordered by ``doc_id``, nulls last.

    Uses ``doc_id`` itself if it is unique and non-null. Otherwise assigns row numbers, which
    requires a sort.
    """
    row_count, distinct_id_count = docs.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return add_working_columns(docs, row=col("doc_id").cast("bigint"))
    return add_row_number(
        add_working_columns(docs),
        [asc_nulls_last("own_doc_id"), xxhash64("own_text")],
        "row",
    )


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
