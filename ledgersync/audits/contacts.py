"""Validate the contact details exported by the feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, trim, when

from ledgersync.functions.contacts import (
    AREA_CODE_WIDTH,
    PHONE_WIDTH,
    is_blank,
    tax_key,
)
from ledgersync.operators.lookup import skew_aware_join

_AREA_CODE = r"\A[0-9]{2}\z"
_PHONE = r"\A[0-9]{8,9}\z"
# Require no spaces, exactly one @, a non-empty local part and a dot in the domain.
_EMAIL = r"\A[^@ ]+@[^@ .]*\.[^@ ]*\z"


def validate_contacts(clients: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the tax id, phone and email status of each client record, with its sale count."""
    sale_counts = headers.groupBy("client_id").count()
    return skew_aware_join(clients, sale_counts, ["client_id"]).select(
        "client_id",
        _classify(missing=is_blank("tax_id"), ok=tax_key().isNotNull()).alias(
            "tax_status"
        ),
        _classify(
            missing=is_blank("area_code") | is_blank("phone"),
            cut=(length("area_code") > AREA_CODE_WIDTH)
            | (length("phone") > PHONE_WIDTH),
            ok=col("area_code").rlike(_AREA_CODE) & col("phone").rlike(_PHONE),
        ).alias("phone_status"),
        _classify(missing=is_blank("email"), ok=trim("email").rlike(_EMAIL)).alias(
            "email_status"
        ),
        coalesce("count", lit(0)).alias("sale_count"),
    )


def _classify(**conditions: Column) -> Column:
    """Return the name of the first true condition, or ``malformed`` if none match."""
    return coalesce(
        *(when(condition, status) for status, condition in conditions.items()),
        lit("malformed")
    )
