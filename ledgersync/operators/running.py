"""Running totals and row numbers over groups of any size.

A window function sorts each group in one task, which does not scale to hot keys (the walk-in
client, a best seller) or global rankings. These operators range-partition rows evenly, regardless
of group. Each partition is scanned independently, then combined with an offset aggregated from
the preceding partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from ledgersync.functions.columns import ColumnOrName
from ledgersync.storage.frames import create_literal_df
from ledgersync.storage.scratch import materialize, checkpoint_partitions

_PROBES_PER_TASK = 50


class RunningAggregate(NamedTuple):
    """An input value, its aggregate function, and a null-safe combiner for partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_count() -> RunningAggregate:
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def add_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    include_current: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a per-group running aggregate column for each keyword argument.

    Equivalent to ``aggregate(value) OVER (PARTITION BY by ORDER BY order ROWS UNBOUNDED PRECEDING)``,
    ending at the previous row if ``include_current`` is false. The input is materialized eagerly.
    """
    partitioned = materialize(_range_partition(rows, [*by, *order]), "slices")
    # With no group keys, all rows form one group; a literal key would cause nested loop joins.
    partitioned = partitioned.withColumn(
        "_group", struct(*by) if by else isnull("_slice")
    )
    local_totals = _scan(
        partitioned,
        _cumulative_window(["_slice", *by], order, include_current),
        aggregates,
    )
    joined = local_totals.join(
        broadcast(_compute_partition_offsets(partitioned, aggregates)),
        ["_slice", "_group"],
        "left",
    )
    combined = {
        name: agg.combine(col(f"_{name}"), col(name))
        for name, agg in aggregates.items()
    }
    return joined.withColumns(combined).drop(
        "_slice", "_group", *(f"_{name}" for name in aggregates)
    )


def add_grouped_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like `add_running_totals`, but optimized for many small groups and a few possible hot keys.

    Only groups larger than an average partition are range-partitioned, and there are fewer of those
    than partitions. The rest use a plain window, which takes one shuffle. As with sort boundaries,
    large groups are estimated by sampling a few rows per partition; this does not affect the result.
    """
    rows = materialize(rows, "groups")
    group_hash = xxhash64(*by)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.sample(
        min(1.0, _PROBES_PER_TASK * num_partitions / max(rows.count(), 1)), seed=0
    )
    hot_key_counts = (
        sample.groupBy(group_hash).count().filter(col("count") > _PROBES_PER_TASK)
    )
    hot_key_hashes = [key_hash for key_hash, _ in hot_key_counts.collect()]
    window = _cumulative_window(by, order, include_current=True)
    small_group_totals = _scan(
        rows.filter(~group_hash.isin(hot_key_hashes)), window, aggregates
    )
    if not hot_key_hashes:
        return small_group_totals
    return small_group_totals.unionByName(
        add_running_totals(
            rows.filter(group_hash.isin(hot_key_hashes)), by, order, **aggregates
        )
    )


def skew_aware_sort(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort like ``orderBy``, but allow rows with equal sort keys to span multiple tasks."""
    return _range_partition(rows, order).drop("_slice").sortWithinPartitions(*order)


def add_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Sort the rows and add a 1-based row number in ``output_column``, breaking ties arbitrarily.

    Requires one shuffle. Files written from the result preserve the sort order.
    """
    ordered = _range_partition(rows, order).sortWithinPartitions(*order)
    partitioned = checkpoint_partitions(
        ordered.withColumn("_serial", monotonically_increasing_id())
    )
    # Only one row per partition is collected and broadcast, regardless of partition size.
    partition_stats = (
        partitioned.groupBy("_slice").agg(count("*"), F.max("_serial")).collect()
    )
    cumulative_count, offsets = 0, []
    for partition_id, row_count, max_row_id in sorted(partition_stats):
        cumulative_count += row_count
        offsets.append((partition_id, cumulative_count - max_row_id))
    offsets = create_literal_df(
        rows.sparkSession, offsets, {"_slice": "int", "_shift": "bigint"}
    )
    row_number = col("_serial") + col("_shift")
    numbered = partitioned.join(broadcast(offsets), "_slice").withColumn(
        output_column, row_number
    )
    return numbered.drop("_slice", "_serial", "_shift")


def _cumulative_window(
    by: Sequence[str], order: Sequence[ColumnOrName], include_current: bool
) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)


def _scan(
    rows: DataFrame, window: WindowSpec, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def _range_partition(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows, breaking ties by source partition id so equal keys can be split."""
    tagged = rows.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(*order, "_origin").drop("_origin")
    return partitioned.withColumn("_slice", spark_partition_id())


def _compute_partition_offsets(
    partitioned: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute aggregates over preceding partitions for each group that starts a partition.

    No other group can continue from an earlier partition. Such a group is first or last in every
    partition it spans, so both broadcast tables have at most two rows per partition.
    """
    boundary_groups = (
        partitioned.groupBy("_slice")
        .agg(F.min("_group").alias("_group"))
        .drop("_slice")
    )
    partial_totals = (
        partitioned.join(broadcast(boundary_groups), "_group", "semi")
        .groupBy("_slice", "_group")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    preceding_window = _cumulative_window(["_group"], ["_slice"], include_current=False)
    offsets = (
        agg.aggregate(name).over(preceding_window).alias(f"_{name}")
        for name, agg in aggregates.items()
    )
    return partial_totals.select("_slice", "_group", *offsets)
