"""Snapshots of the source tables, so that a run and its retries all read the same rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, trim

from ledgersync.functions.columns import total
from ledgersync.functions.dates import epoch_micros
from ledgersync.session import run_in_parallel
from ledgersync.sources.schemas import SOURCE_SCHEMAS, check_schema
from ledgersync.sources.tables import Sources
from ledgersync.storage.frames import create_literal_df
from ledgersync.storage.tables import Table, TableSet

SNAPSHOT_TABLES = {name: Table(name, schema) for name, schema in SOURCE_SCHEMAS.items()}
_COLUMNS = [
    (table, name) for table, schema in SOURCE_SCHEMAS.items() for name in schema
]


def take_snapshot(sources: Sources, target: TableSet) -> Sources:
    """Copy all source tables in full, atomically replacing the previous snapshot."""
    tables = SNAPSHOT_TABLES.values()
    dfs = run_in_parallel(
        target.spark, (partial(sources.__getitem__, t.name) for t in tables)
    )
    for table, df in zip(tables, dfs):
        check_schema(table.name, dict(df.dtypes))
    target.replace_all(list(zip(tables, dfs)))
    return read_snapshot(target)


def read_snapshot(snapshot: TableSet) -> Sources:
    """Return sources pinned to the current snapshot version, unaffected by later snapshots."""
    if not snapshot.version:
        raise ValueError("no snapshot has been taken in this folder")
    folders = {name: snapshot.folders(table) for name, table in SNAPSHOT_TABLES.items()}
    return Sources(lambda name: snapshot.read(SNAPSHOT_TABLES[name], folders[name]))


def profile_sources(sources: Sources) -> DataFrame:
    """Count rows, nulls, blank strings and exact distinct values for each source column.

    Each table is read once and unpivoted into narrow rows. Partial aggregation combines equal
    values before the shuffle, so low-cardinality columns are cheap to profile.
    """
    unpivoted_df = reduce(
        DataFrame.union,
        (_unpivot_columns(name, sources[name]) for name in SOURCE_SCHEMAS),
    )
    is_null = col("number").isNull() & col("text").isNull()
    stats_df = (
        unpivoted_df.groupBy("column_id", "number", "text")
        .count()
        .groupBy("column_id")
        .agg(
            total("count").alias("row_count"),
            total("count", is_null).alias("null_count"),
            total("count", trim("text") == "").alias("blank_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )
    column_names_df = create_literal_df(
        unpivoted_df.sparkSession,
        ((index, *column) for index, column in enumerate(_COLUMNS)),
        {"column_id": "int", "table_name": "string", "column_name": "string"},
    )
    return (
        column_names_df.join(stats_df, "column_id", "left").drop("column_id").fillna(0)
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per value, stored losslessly in either ``number`` or ``text``."""
    exprs = []
    for name, dtype in SOURCE_SCHEMAS[table_name].items():
        if dtype == "timestamp_ntz":
            df = df.withColumn(name, epoch_micros(name))
        number, text = ("NULL", name) if dtype == "string" else (name, "NULL")
        exprs.append(
            f"{_COLUMNS.index((table_name, name))}, bigint({number}), string({text})"
        )
    return df.selectExpr(
        f"stack({len(exprs)}, {', '.join(exprs)}) AS (column_id, number, text)"
    )
