"""Feed cursor positions, ordered by date, time and invoice number."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

# Position columns in the source tables and in feed rows, respectively.
SOURCE_KEY = ("date_key", "time_s", "invoice_no")
FEED_KEY = ("date_key", "col_time", "col_nfno")


class Position(NamedTuple):
    date_key: int
    time_s: int
    invoice_no: int


ORIGIN = Position(0, 0, 0)


def is_after(
    cursor: Sequence[int | Column], key_cols: Sequence[str] = SOURCE_KEY
) -> Column:
    """Check whether a row is strictly after the cursor. A null field never compares as greater.

    Uses scalar comparisons so the predicate is pushed down to Parquet and JDBC scans. A struct
    comparison would select the same rows but require a full table scan.
    """
    day, time, invoice = (col(name) for name in key_cols)
    cursor_day, cursor_time, cursor_invoice = cursor
    is_later_in_day = (time > cursor_time) | (
        (time == cursor_time) & (invoice > cursor_invoice)
    )
    return (day > cursor_day) | ((day == cursor_day) & is_later_in_day)


def is_not_after(
    cursor: Sequence[int | Column], key_cols: Sequence[str] = SOURCE_KEY
) -> Column:
    """Negate `is_after`, also matching rows for which it evaluates to null."""
    return ~coalesce(is_after(cursor, key_cols), lit(False))


def position(key_cols: Sequence[str] = SOURCE_KEY) -> Column:
    """Pack a row's position into a comparable struct, replacing null fields with 0."""
    field_pairs = zip(key_cols, Position._fields)
    return F.struct(
        *(coalesce(name, lit(0)).alias(field) for name, field in field_pairs)
    )


def unpack_position(struct: Column, prefix: str = "") -> list[Column]:
    """Unpack a `position` struct into three columns, defaulting to `ORIGIN` if it is null."""
    return [
        coalesce(struct[name], lit(0)).alias(prefix + name) for name in Position._fields
    ]


def literal_position(pos: Position) -> Column:
    """Convert a `Position` to a struct literal that can be compared with `position`."""
    struct = F.struct(*map(lit, pos))
    return struct.cast("struct<date_key: int, time_s: int, invoice_no: bigint>")
