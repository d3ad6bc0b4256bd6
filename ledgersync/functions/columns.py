"""Helpers for column references, casts, predicates and sums."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

ColumnOrName = Column | str

# Maps column names to Spark SQL types, in table order.
Schema = Mapping[str, str]


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def cast_exprs(schema: Schema) -> list[str]:
    """Build SQL expressions that cast each column to its declared type, in schema order."""
    return [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]


def all_not_null(cols: Iterable[ColumnOrName]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (as_column(col).isNotNull() for col in cols), lit(True))


def matches_filters(**filters) -> Column:
    """Check that each named column equals its filter value, ignoring filters set to None."""
    predicates = (
        F.col(name) == value for name, value in filters.items() if value is not None
    )
    return reduce(and_, predicates, lit(True))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 instead of null for an empty sum."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
