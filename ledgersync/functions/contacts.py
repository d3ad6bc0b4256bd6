"""Normalize client tax IDs, phone numbers, email addresses and names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    substring,
    translate,
    trim,
    when,
)

from ledgersync.functions.columns import ColumnOrName

AREA_CODE_WIDTH = 2
PHONE_WIDTH = 9
# Number of digits in individual and company tax IDs, respectively.
TAX_ID_LENGTHS = (11, 14)

# Accented lowercase letters and their ASCII equivalents.
_ACCENTED = "àáâãäçèéêëìíîïñòóôõöùúûüý"
_UNACCENTED = "aaaaaceeeeiiiinooooouuuuy"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))


def digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def format_phone(
    area_code: ColumnOrName = "area_code", phone: ColumnOrName = "phone"
) -> Column:
    """Format as ``(AA)NNNNNNNNN``, truncating each part to fit. Return null if either is null."""
    area = substring(area_code, 1, AREA_CODE_WIDTH)
    number = substring(phone, 1, PHONE_WIDTH)
    return concat(lit("("), area, lit(")"), number)


def is_placeholder(number: Column) -> Column:
    """Check for a single repeated digit, the placeholder entered for an unknown number."""
    return number == repeat(substring(number, 1, 1), length(number))


def tax_key(tax_id: ColumnOrName = "tax_id") -> Column:
    """Extract the digits of a tax ID, returning null for an invalid length or a placeholder."""
    number = digits(tax_id)
    return when(length(number).isin(*TAX_ID_LENGTHS) & ~is_placeholder(number), number)


def email_key(email: ColumnOrName = "email") -> Column:
    """Trim an email address and lowercase its ASCII letters, returning null if it has no ``@``."""
    address = translate(trim(email), ascii_uppercase, ascii_lowercase)
    return when(instr(email, "@") > 0, address)


def name_key(name: ColumnOrName = "client_name") -> Column:
    """Lowercase a name and strip accents and non-alphanumeric characters."""
    unaccented = translate(lower(name), _ACCENTED, _UNACCENTED)
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")
