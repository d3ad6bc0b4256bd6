"""Scratch space in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgersync.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory; only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = Folder(spark, f"file:{tempfile.gettempdir()}").new_temporary(
            "ledgersync"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@cache
def _session_scratch_dir(spark: SparkSession, checkpoint_dir: str) -> str:
    return Folder(spark, checkpoint_dir).new_temporary("ledgersync")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_session_scratch_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def workspace(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary folder on shared storage that is deleted when the context exits."""
    return Folder(
        spark, _session_scratch_dir(spark, get_checkpoint_dir(spark))
    ).workspace()


def materialize(
    df: DataFrame, prefix: str = "table", parent_dir: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    The result survives executor loss and has no lineage. Spark also gets its actual size, so
    joins broadcast it if it is small and otherwise shuffle it, splitting skewed partitions.
    If ``parent_dir`` is a `workspace`, the table is deleted along with it.
    """
    spark = df.sparkSession
    path = (
        f"{parent_dir}/{prefix}-{uuid4().hex}"
        if parent_dir
        else scratch_path(spark, prefix)
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that every later read sees the same partitions in the same order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
