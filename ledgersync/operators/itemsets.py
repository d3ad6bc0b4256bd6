"""Exact frequent itemset mining over baskets.

Infrequent items are dropped first, and the rest get ids in ascending order of frequency. Each
basket is a sorted set of those ids, so its size is bounded by the number of distinct items
regardless of its line count. Itemsets are counted in staged aggregations that can spill to disk,
rather than in an in-memory tree.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from ledgersync.operators.lookup import skew_aware_join
from ledgersync.storage.scratch import materialize

_PAIR_COLUMNS = ["first", "second"]


class Baskets:
    """Lines grouped into materialized baskets for mining frequent pairs and larger itemsets.

    ``min_count`` is the lowest support count that any later query will use. Baskets with more
    than ``wide`` items are handled by `_wide_pairs` instead of being expanded into all their pairs.
    """

    def __init__(
        self,
        lines: DataFrame,
        basket_columns: Sequence[str],
        item_column: str,
        min_count: int,
        wide: int = 256,
    ):
        self._min_count, self._wide = min_count, wide
        lines = lines.select(*basket_columns, col(item_column).alias("item"))
        # An item's line count is an upper bound on its basket count and is cheaper to compute.
        items = lines.groupBy("item").agg(count("*").alias("lines"))
        items = items.filter(col("lines") >= min_count).orderBy("lines", "item")
        row_id = monotonically_increasing_id()
        self._ids = materialize(items.withColumn("id", row_id), "items")
        grouped = lines.join(self._ids, "item", "left").groupBy(*basket_columns)
        baskets = grouped.agg(sort_array(collect_set("id")).alias("ids"))
        self._sets = materialize(
            baskets.select(row_id.alias("basket"), "ids"), "baskets"
        )
        self.count, self._widest = self._sets.agg(
            count("*"), F.max(size("ids"))
        ).first()

    def pairs(self) -> DataFrame:
        """Return frequent pairs (``item_a`` < ``item_b``) with pair and per-item basket counts."""
        item_counts = (
            self._sets.select(explode("ids").alias("id")).groupBy("id").count()
        )
        item_counts = materialize(item_counts.join(self._ids, "id"), "item-counts")
        pairs = self._pair_counts(self._sets, self._min_count)
        for column in _PAIR_COLUMNS:
            item_struct = struct("item", "count").alias(f"{column}_item")
            pairs = pairs.join(
                item_counts.select(col("id").alias(column), item_struct), column
            )
        item_a = least("first_item", "second_item")
        item_b = greatest("first_item", "second_item")
        return pairs.select(
            item_a["item"].alias("item_a"),
            item_b["item"].alias("item_b"),
            col("baskets").alias("pair_count"),
            item_a["count"].alias("count_a"),
            item_b["count"].alias("count_b"),
        )

    def frequent_sets(self, min_count: int) -> DataFrame:
        """Return all sorted sets of two or more ``items`` with ``basket_count`` >= ``min_count``.

        Itemsets grow by one item per iteration. For each frequent prefix, a basket is projected onto
        the items known to extend it to a frequent itemset, and is dropped once fewer than two remain.
        """
        if min_count < self._min_count:
            raise ValueError(
                f"items in fewer than {self._min_count} baskets were dropped"
            )
        (min_item_id,) = (
            self._ids.filter(col("lines") >= min_count).agg(F.min("id")).first()
        )
        baskets = self._sets.withColumn(
            "ids", F.filter("ids", lambda item_id: item_id >= min_item_id)
        )
        level = self._pair_counts(baskets, min_count).withColumn(
            "prefix", array("first")
        )
        levels = [materialize(level.drop("first"), "sets")]
        suffixes = baskets.select(array().cast("array<bigint>").alias("prefix"), "ids")
        extended_prefix = array_append("prefix", col("first")).alias("prefix")
        while not levels[-1].isEmpty():
            extensions = (
                levels[-1].groupBy("prefix").agg(collect_list("second").alias("next"))
            )
            expanded = _explode_leading_items(
                suffixes.filter(size("ids") > 2), size("ids") - 2, "prefix"
            )
            suffixes = skew_aware_join(
                expanded.select(extended_prefix, "ids"), extensions, ["prefix"], "inner"
            ).select("prefix", sort_array(array_intersect("next", "ids")).alias("ids"))
            suffixes = materialize(suffixes.filter(size("ids") > 1), "rests")
            level = (
                _generate_pairs(suffixes, size("ids"), "prefix")
                .groupBy(extended_prefix, "second")
                .count()
            )
            level = level.filter(col("count") >= min_count).withColumnRenamed(
                "count", "baskets"
            )
            levels.append(materialize(level, "sets"))
        itemsets = reduce(DataFrame.unionByName, levels)
        itemset_items = itemsets.withColumn(
            "id", explode(array_append("prefix", col("second")))
        )
        return (
            itemset_items.join(self._ids, "id")
            .groupBy("prefix", "second", col("baskets").alias("basket_count"))
            .agg(sort_array(collect_list("item")).alias("items"))
            .select("items", "basket_count")
        )

    def _pair_counts(self, baskets: DataFrame, min_count: int) -> DataFrame:
        is_wide = size("ids") > self._wide
        narrow_pairs = _generate_pairs(baskets.filter(~is_wide), size("ids"))
        if self.count and self._widest > self._wide:
            counts = self._wide_pairs(baskets.filter(is_wide), narrow_pairs, min_count)
        else:
            counts = narrow_pairs.groupBy(*_PAIR_COLUMNS).agg(
                count("*").alias("baskets")
            )
        return counts.filter(col("baskets") >= min_count)

    def _wide_pairs(
        self, wide: DataFrame, pairs: DataFrame, min_count: int
    ) -> DataFrame:
        """Count pairs including those in wide baskets, using prefix filtering.

        Each item's ``min_count - 1`` widest baskets are deferred during candidate generation. A
        frequent pair is still generated by the narrowest basket containing both items. Deferred
        baskets only add to existing candidates' counts, so a few huge baskets generate no new pairs.
        """
        basket_items = wide.select(
            "basket", size("ids").alias("size"), explode("ids").alias("id")
        )
        widest_first = Window.partitionBy("id").orderBy(desc("size"), "basket")
        ranked = basket_items.withColumn("rank", row_number().over(widest_first))
        deferred_items = materialize(
            ranked.filter(col("rank") < min_count).select("basket", "id"), "held"
        )
        basket_items = basket_items.drop("size")
        prefix_items = basket_items.join(deferred_items, ["basket", "id"], "anti")
        pairs = pairs.unionByName(self._expand_in_pieces(prefix_items))
        candidates = pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("baskets"))
        candidates = materialize(
            _prune_candidate_pairs(candidates, basket_items, min_count), "pairs"
        )

        def find_deferred_matches(
            deferred_column: str, other_column: str, other_items: DataFrame
        ) -> DataFrame:
            candidate_baskets = candidates.join(
                deferred_items.withColumnRenamed("id", deferred_column), deferred_column
            )
            other_items = other_items.withColumnRenamed("id", other_column)
            matches = candidate_baskets.join(
                other_items, ["basket", other_column], "semi"
            )
            return matches.select(*_PAIR_COLUMNS, lit(1).alias("baskets"))

        return (
            candidates.unionByName(
                find_deferred_matches("first", "second", basket_items)
            )
            .unionByName(find_deferred_matches("second", "first", prefix_items))
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("baskets").alias("baskets"))
        )

    def _expand_in_pieces(self, basket_items: DataFrame) -> DataFrame:
        """Generate the pairs left after prefix filtering, splitting each basket across tasks."""
        baskets = basket_items.groupBy("basket").agg(
            sort_array(collect_list("id")).alias("ids")
        )
        chunk_start = explode(sequence(lit(1), size("ids"), lit(self._wide)))
        chunks = baskets.withColumn("start", chunk_start).withColumn(
            "ids", F.slice("ids", col("start"), size("ids"))
        )
        # An explicit count stops Spark from coalescing partitions that are small only until exploded.
        num_partitions = int(
            basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return _generate_pairs(
            chunks.repartition(num_partitions, "basket", "start"), lit(self._wide)
        )


def _prune_candidate_pairs(
    pairs: DataFrame, basket_items: DataFrame, min_count: int
) -> DataFrame:
    """Keep pairs that could reach ``min_count`` given each item's number of wide baskets."""
    wide_counts = materialize(basket_items.groupBy("id").count(), "reach")
    joined = pairs
    for column in _PAIR_COLUMNS:
        joined = joined.join(
            wide_counts.toDF(column, f"{column}_reach"), column, "left"
        )
    max_support = col("baskets") + least("first_reach", "second_reach")
    return joined.fillna(0).filter(max_support >= min_count).select(*pairs.columns)


def _explode_leading_items(
    baskets: DataFrame, leading: Column, *keep_columns: str
) -> DataFrame:
    """Explode a basket's first ``leading`` ids into ``first``, each with the ids that follow it."""
    leading_items = posexplode(F.slice("ids", 1, leading)).alias("at", "first")
    suffix = F.slice("ids", col("at") + 2, size("ids")).alias("ids")
    return baskets.select(*keep_columns, "ids", leading_items).select(
        *keep_columns, "first", suffix
    )


def _generate_pairs(
    baskets: DataFrame, leading: Column, *keep_columns: str
) -> DataFrame:
    exploded = _explode_leading_items(baskets, leading, *keep_columns)
    return exploded.select(*keep_columns, "first", explode("ids").alias("second"))
