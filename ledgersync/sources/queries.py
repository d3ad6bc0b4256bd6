"""Data quality checks on a folder of Parquet source tables. Any writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from ledgersync.plans.feeds import union_all
from ledgersync.sources.quarantine import quarantine, read_quarantined_rows
from ledgersync.sources.schemas import SOURCE_SCHEMAS
from ledgersync.sources.snapshot import profile_sources, take_snapshot
from ledgersync.sources.tables import from_parquet
from ledgersync.storage.scratch import scratch_path
from ledgersync.storage.tables import TableSet


def scan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count each source table's total rows and its rows with no nulls in the declared columns."""
    sources = from_parquet(spark, folder)
    return union_all(
        sources[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            expr(f"count({', '.join(schema)})").alias("complete_rows"),
        )
        for name, schema in SOURCE_SCHEMAS.items()
    )


def source_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write a snapshot of the source tables and profile each column."""
    target = TableSet(spark, scratch_path(spark, "snapshot"))
    return profile_sources(
        take_snapshot(from_parquet(spark, folder, verify=True), target)
    )


def source_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split headers and movements into valid and invalid rows, and return the invalid ones."""
    target = TableSet(spark, scratch_path(spark, "quarantine"))
    quarantine(from_parquet(spark, folder), target)
    return read_quarantined_rows(target)
