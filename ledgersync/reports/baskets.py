"""Market basket analysis. A basket is the set of SKUs sold in one transaction at one store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from ledgersync.functions.codes import sku
from ledgersync.functions.columns import all_not_null
from ledgersync.operators.itemsets import Baskets
from ledgersync.plans.joins import LINE_KEY
from ledgersync.plans.scope import is_purchase


def find_frequent_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find SKU pairs that occur in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets = _build_baskets(lines, min_baskets)
    pairs = baskets.pairs().withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})
    count_ab, count_a, count_b = (
        col(c).cast("double") for c in ("pair_count", "count_a", "count_b")
    )
    return pairs.withColumns(
        {
            "confidence_ab": count_ab / count_a,
            "confidence_ba": count_ab / count_b,
            "lift": count_ab * baskets.count / (count_a * count_b),
        }
    )


def frequent_sets(
    lines: DataFrame, min_baskets: int = 5, support_divisor: int = 2000
) -> DataFrame:
    """Find frequent itemsets of two or more SKUs.

    An itemset must occur in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_divisor``.
    """
    baskets = _build_baskets(lines, min_baskets)
    itemsets = baskets.frequent_sets(
        max(min_baskets, -(-baskets.count // support_divisor))
    )
    return itemsets.select(
        col("items").alias("skus"),
        size("items").alias("set_size"),
        "basket_count",
        (col("basket_count") / baskets.count).alias("support"),
    )


def _build_baskets(lines: DataFrame, min_baskets: int) -> Baskets:
    purchases = lines.filter(is_purchase() & all_not_null(LINE_KEY)).withColumn(
        "sku", sku()
    )
    return Baskets(purchases, ["store_id", "txn_id"], "sku", min_baskets)
