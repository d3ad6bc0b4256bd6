"""Detect text values that a spreadsheet would auto-convert when opening an export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from ledgersync.plans.feeds import SHEET_SCHEMA

# Maps each conversion risk to the regex that detects it. The first match takes precedence.
_RISK_PATTERNS = {
    "runs_as_formula": r"\A[=+@-]",
    "loses_leading_zeros": r"\A0[0-9]+\z",
    "loses_digits": r"\A[0-9]{16,}\z",
    "becomes_date": r"\A[0-9]{1,4}/[0-9]{1,2}\z",
}


def summarize_cell_risks(feed_rows: DataFrame) -> DataFrame:
    """Count affected cells and distinct values per string column and risk.

    The minimum value is included as an example. The export writes text verbatim, so the reported
    columns should be imported as plain text.
    """
    string_cols = [name for name, dtype in SHEET_SCHEMA.items() if dtype == "string"]
    checks = (
        when(col("cell").rlike(pattern), name)
        for name, pattern in _RISK_PATTERNS.items()
    )
    return (
        feed_rows.unpivot([], string_cols, "column_name", "cell")
        .withColumn("hazard", coalesce(*checks))
        .filter(col("hazard").isNotNull())
        .groupBy("column_name", "hazard")
        .agg(
            count("*").alias("cell_count"),
            count_distinct("cell").alias("value_count"),
            F.min("cell").alias("example"),
        )
    )
