"""Helpers for comparing Spark results against DuckDB."""

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from math import isclose

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersync.sources.schemas import SCHEMAS


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    assert to_multiset(df) == Counter(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the full physical plan; after an action on ``df``, this is the executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_tables_equal(
    actual: DataFrame, expected: duckdb.DuckDBPyRelation, tolerance: float = 0
) -> None:
    """Assert equal column names, types and rows. Doubles match exactly or within ``tolerance``."""
    actual_table = actual.toArrow()
    expected_table = expected.to_arrow_table()
    assert actual_table.column_names == expected_table.column_names
    assert _column_types(actual_table) == _column_types(expected_table)
    actual_rows, expected_rows = (
        list(zip(*table.to_pydict().values()))
        for table in (actual_table, expected_table)
    )
    if tolerance:
        for actual_row, expected_row in zip(
            sorted(actual_rows), sorted(expected_rows), strict=True
        ):
            for a, b in zip(actual_row, expected_row):
                assert a == b or isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return
    actual_counts = Counter(map(repr, actual_rows))
    expected_counts = Counter(map(repr, expected_rows))
    extra = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus {extra[:5]}, missing {missing[:5]}"


def _column_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]
