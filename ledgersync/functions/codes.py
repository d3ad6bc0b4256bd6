"""Parse and normalize product codes and order codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    trim,
    upper,
    when,
)

from ledgersync.functions.columns import ColumnOrName, as_column


def sku(product_code: ColumnOrName = "product_code") -> Column:
    """Trim leading and trailing spaces from the product code."""
    return trim(product_code)


def product_number(product_code: ColumnOrName = "product_code") -> Column:
    """Parse the product code as a bigint, returning null unless the SKU is all digits."""
    return regexp_extract(sku(product_code), r"\A[0-9]+\z", 0).try_cast("bigint")


def normalize_product_code(product_code: ColumnOrName = "product_code") -> Column:
    """Strip padding and leading zeros so that variants of a product code compare equal."""
    return regexp_replace(sku(product_code), r"\A0+", "")


def sale_order_code(
    invoice_no: ColumnOrName = "invoice_no", series: ColumnOrName = "invoice_series"
) -> Column:
    """Format the order code as ``invoice/series``, returning null if either part is null."""
    return concat(as_column(invoice_no).cast("string"), lit("/"), series)


def normalize_order_code(doc: ColumnOrName = "doc") -> Column:
    """Parse the likely order code from a manually entered ``doc``, or return null if it has none.

    Removes spaces, leading zeros and trailing remarks. The series is uppercased, not truncated.
    """
    pattern = r"\A *0*([0-9]+) */ *([0-9A-Za-z]+)"
    invoice, series = (regexp_extract(doc, pattern, group) for group in (1, 2))
    return when(invoice != "", concat(invoice, lit("/"), upper(series)))


def return_order_code(doc: ColumnOrName = "doc") -> Column:
    """Truncate the manually entered ``doc`` two characters after its first slash.

    Without a slash, the invoice part is empty: ``12345`` becomes ``/12``, which matches no sale.
    """
    doc = as_column(doc)
    slash_pos = instr(doc, "/")
    return concat(when(slash_pos == 0, "/").otherwise(""), left(doc, slash_pos + 2))
