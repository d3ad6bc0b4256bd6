"""Convert the keys on one side of a join into a pushdown predicate for the other side."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright


def build_range_predicate(df: DataFrame, key: str, max_ranges: int = 64) -> Column:
    """Build a predicate on the integer column ``key`` that covers all of its values in ``df``.

    Literal ranges let Parquet skip row groups and a database use its index. Dense keys produce a
    single range. Sparse keys are split into at most ``max_ranges`` tight ranges, so that a single
    outlier does not cause a full table scan.
    """
    column = col(key)
    bounds = [F.min(column), F.max(column)]
    min_key, max_key, count = df.agg(*bounds, F.count(column)).first()
    if count == 0:
        return lit(False)
    if max_key - min_key <= count * max_ranges:
        return column.between(min_key, max_key)
    shift = ((max_key - min_key) // (max_ranges - 1)).bit_length()
    bucket_bounds = (
        df.filter(column.isNotNull()).groupBy(shiftright(column, shift)).agg(*bounds)
    )
    return reduce(
        or_,
        (column.between(lower, upper) for _, lower, upper in bucket_bounds.collect()),
    )
