"""Arithmetic for quantities stored in thousandths and monetary amounts stored in cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, rint, when

from ledgersync.functions.columns import ColumnOrName, as_column

# Below this limit, integer addition and multiplication are exact in double precision. Larger
# values, such as a barcode scanned into the quantity field, fall back to slower decimal arithmetic.
_DOUBLE_EXACT_LIMIT = 2.0**52
_WIDE_DECIMAL = "decimal(38, 0)"
_WIDE_DECIMAL_WITH_SCALE = "decimal(38, 5)"


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Scale, round half to even and unscale in double precision, never returning negative zero.

    This preserves the ledger's existing rounding: 1.015 becomes 1.01 and 8.345 becomes 8.35.
    Spark's ``round`` and ``bround`` use the decimal representation and differ on such values.
    """
    scale = 10**decimals
    return rint(as_column(value) * scale) / scale + 0.0


def negate(value: ColumnOrName) -> Column:
    """Negate an amount without producing negative zero."""
    return 0.0 - as_column(value)


def to_units(qty_milli: ColumnOrName) -> Column:
    return as_column(qty_milli) / 1000


def to_currency(cents: ColumnOrName) -> Column:
    return as_column(cents) / 100


def to_milli(units: ColumnOrName) -> Column:
    return rint(as_column(units) * 1000).cast("bigint")


def to_cents(amount: ColumnOrName) -> Column:
    return rint(as_column(amount) * 100).cast("bigint")


def sale_cents(qty_milli: ColumnOrName, price_cents: ColumnOrName) -> Column:
    """Compute quantity times unit price in whole cents, with exact half-even rounding."""
    qty = as_column(qty_milli)
    price = as_column(price_cents)
    millicents = qty.cast("double") * price
    exact_cents = (qty.cast(_WIDE_DECIMAL) * price).cast(
        _WIDE_DECIMAL_WITH_SCALE
    ) / 1000
    return when(
        F.abs(millicents) < _DOUBLE_EXACT_LIMIT, rint(millicents / 1000).cast("bigint")
    ).otherwise(bround(exact_cents).cast("bigint"))


def movement_millicents(
    qty_milli: ColumnOrName = "qty_milli",
    price_cents: ColumnOrName = "price_cents",
    discount_cents: ColumnOrName = "discount_cents",
) -> Column:
    """Compute the exact value of quantity times price minus discount, in thousandths of a cent.

    Discounts are stored with either sign. Their absolute value is always subtracted, which
    increases the magnitude of a return.
    """
    gross = as_column(qty_milli).cast(_WIDE_DECIMAL) * as_column(price_cents)
    return gross - F.abs(as_column(discount_cents).cast(_WIDE_DECIMAL)) * 1000


def millicents_to_currency(millicents: ColumnOrName) -> Column:
    return (as_column(millicents).cast(_WIDE_DECIMAL_WITH_SCALE) / 100_000).cast(
        "double"
    )


def movement_value(
    qty_milli: ColumnOrName = "qty_milli",
    price_cents: ColumnOrName = "price_cents",
    discount_cents: ColumnOrName = "discount_cents",
) -> Column:
    """Compute `movement_millicents` in currency units, rounded to the nearest double.

    The value is negative for returned items.
    """
    gross = as_column(qty_milli).cast("double") * as_column(price_cents)
    discount = F.abs(as_column(discount_cents).cast("double")) * 1000
    exact = millicents_to_currency(
        movement_millicents(qty_milli, price_cents, discount_cents)
    )
    fits_in_double = F.abs(gross) + discount < _DOUBLE_EXACT_LIMIT
    return when(fits_in_double, (gross - discount) / 100_000 + 0.0).otherwise(exact)
