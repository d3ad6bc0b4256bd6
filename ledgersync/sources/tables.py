"""Storage-independent access to a run's input tables."""

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgersync.functions.columns import to_ddl
from ledgersync.sources.schemas import SCHEMAS, check_schema


class Sources:
    """Input tables by name, loaded lazily on first access: ``sources["movement"]``."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def replace(self, **overrides: DataFrame) -> "Sources":
        """Return a copy of these sources with the named tables replaced."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def posted_before(self, cutoff: datetime) -> "Sources":
        """Filter to rows posted before ``cutoff``; tables without ``posted_at`` are unchanged."""
        is_posted = col("posted_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
        return Sources(
            lambda name: (
                self[name].filter(is_posted)
                if "posted_at" in SCHEMAS[name]
                else self[name]
            )
        )


def from_parquet(spark: SparkSession, folder: str, verify: bool = False) -> Sources:
    """Read tables from ``<folder>/<name>.parquet`` using their declared schemas.

    Missing Parquet columns are read as nulls. ``verify`` first validates each table's stored
    schema against the declared one, at the cost of one small Spark job per table.
    """

    def load_table(name: str) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        if verify:
            check_schema(name, dict(spark.read.parquet(path).dtypes))
        return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)

    return Sources(load_table)
