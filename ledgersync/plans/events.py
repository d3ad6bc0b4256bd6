"""Date and time validation for headers and movements, shared by audits, reports and models."""

from pyspark.sql import DataFrame

from ledgersync.functions.columns import all_not_null
from ledgersync.functions.dates import event_time, is_valid_date, is_valid_time, to_date


def with_valid_date(events: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows with a valid date and non-null ``required_columns``, adding the date as ``day``."""
    return events.filter(all_not_null(required_columns) & is_valid_date()).withColumn(
        "day", to_date()
    )


def with_valid_timestamp(events: DataFrame, *required_columns: str) -> DataFrame:
    """Apply `with_valid_date`, keep rows with a valid time, and add the ``happened_at`` timestamp."""
    return (
        with_valid_date(events, *required_columns)
        .filter(is_valid_time())
        .withColumn("happened_at", event_time())
    )
