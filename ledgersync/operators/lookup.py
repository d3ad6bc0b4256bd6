"""Skew-aware many-to-one lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, struct, when

from ledgersync.functions.columns import ColumnOrName, all_not_null, as_column
from ledgersync.operators.running import add_grouped_running_totals, running_max


def skew_aware_join(
    df: DataFrame, aggregated_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate over the same keys while allowing Spark to split hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys, so a plain join would send all rows of a hot
    key to one task. Wrapping the keys in a no-op expression hides that partitioning and adds a
    shuffle on the aggregated side only.
    """
    return df.join(
        aggregated_df.withColumns({key: greatest(key, key) for key in on}),
        list(on),
        how,
    )


def skew_aware_semi_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key occurs in ``lookup_df``, handling skew on either side.

    Spark never splits the right side of a semi join, so it is reduced to its distinct keys first.
    """
    return skew_aware_join(df, lookup_df.select(*on).distinct(), on, "semi")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    time_columns: Sequence[str],
    output_column: str,
    prefer: ColumnOrName,
) -> DataFrame:
    """Join each row to the latest history row in its group at or before its own time.

    The match is a struct in ``output_column``, or null if there is none. Ties on time are broken by
    the greatest ``prefer``; nulls in ``by`` or ``time_columns`` never match. Both sides are unioned
    into one timeline to avoid joining each row to all earlier history rows.
    """
    fields = [column for column in history.columns if column not in by]
    candidate = struct(
        *time_columns, as_column(prefer).alias("prefer"), struct(*fields).alias("row")
    )
    relevant_history = skew_aware_semi_join(
        history.filter(all_not_null(time_columns)), df, by
    )
    candidates = relevant_history.select(*by, *time_columns, candidate.alias("_offer"))
    timeline = df.unionByName(candidates, allowMissingColumns=True)
    is_left_row = col("_offer").isNull()
    matched = add_grouped_running_totals(
        timeline, by, [*time_columns, is_left_row], _latest=running_max("_offer")
    )
    match = when(all_not_null(time_columns), col("_latest.row"))
    return matched.filter(is_left_row).select(*df.columns, match.alias(output_column))
