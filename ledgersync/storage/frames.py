"""Build small DataFrames from in-memory values, such as a run report."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from ledgersync.functions.columns import Schema, to_ddl


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Build a DataFrame from one literal: no Python worker is needed and Spark knows it's small."""
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    parsed = from_json(
        lit(rows_json), f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Build an empty DataFrame that the optimizer can prune from unions and joins."""
    return create_literal_df(spark, [], schema).limit(0)
