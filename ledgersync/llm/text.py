"""Text column expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from ledgersync.functions.columns import ColumnOrName

# Word delimiters: space, plus the ASCII range from tab through carriage return.
_OTHER_SPACE = r"\x09-\x0D"
SPACE = rf"\x20{_OTHER_SPACE}"


def or_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(text, lit(""))


def words(text: ColumnOrName = "text") -> Column:
    return split_at_spaces(regexp_replace(or_empty(text), f"[{_OTHER_SPACE}]", " "))


def split_at_spaces(text: Column) -> Column:
    """Split on spaces and drop empty strings.

    Splitting on a single literal character is several times faster than splitting on a regex.
    """
    return array_remove(split(text, " "), "")


def characters(text: ColumnOrName = "text") -> Column:
    return array_remove(split(or_empty(text), ""), "")


def lines(text: ColumnOrName = "text") -> Column:
    """Split the text on line feeds. A null or empty text yields one empty line."""
    return split(or_empty(text), "\n")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a higher-order function for every array element,
    which would make the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: func(x))[0]


def positions(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def window_hash(hashes: Column, start: Column, width: int) -> Column:
    """Hash the window of ``width`` elements beginning at the 0-based index ``start``.

    Equivalent to hashing that slice, without the cost of building an array at every position.
    """
    return xxhash64(
        hashes[start], *(hashes[start + offset] for offset in range(1, width))
    )


def window_hashes(hashes: Column, width: int) -> Column:
    """Return the `window_hash` of every complete sliding window."""
    starts = positions(size(hashes) - (width - 1))
    return transform(starts, lambda start: window_hash(hashes, start, width))
