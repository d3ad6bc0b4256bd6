"""Product recommendations based on groups of clients with similar preferences.

The model is a mixture of multinomials, fitted by hard expectation-maximization: each group has
its own distribution over products, and each client is assigned to the group that maximizes the
likelihood of their purchases. Each iteration is linear in the number of purchases. There are no
pairwise client or product comparisons, and no client is scored against the whole catalogue.
"""

from datetime import date
from math import log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from ledgersync.functions.codes import sku
from ledgersync.plans.events import with_valid_date
from ledgersync.plans.scope import is_purchase
from ledgersync.storage.frames import create_literal_df
from ledgersync.storage.scratch import materialize

# Pseudo-count added to each group, following the chain-wide purchase distribution, so that
# small groups fall back to best sellers until they have enough data.
_PRIOR_PURCHASES = 1000.0


class _GroupPreferences:
    """Overall and per-group purchase counts by SKU, for one assignment of clients to groups."""

    def __init__(self, purchases: DataFrame, assignments: DataFrame):
        group_counts = purchases.join(assignments, "client_id", "left").fillna(
            {"taste": -1}
        )
        group_counts = group_counts.groupBy("sku", "taste").agg(
            F.sum("count").alias("count")
        )
        sku_counts = group_counts.groupBy("sku").agg(
            F.sum("count").alias("everywhere"),
            map_from_entries(collect_list(struct("taste", "count"))).alias("by_taste"),
        )
        self._skus = materialize(sku_counts, "tastes")
        # Collects only one row per group.
        group_totals = (
            self._skus.select(explode("by_taste")).groupBy("key").sum("value").collect()
        )
        self._all = sum(total for _, total in group_totals) or 1
        self._sizes = {
            group_id: total for group_id, total in sorted(group_totals) if group_id >= 0
        } or {0: 0}

    def _prior(self) -> Column:
        return col("everywhere") * (_PRIOR_PURCHASES / self._all)

    def _bought(self, group_id: Column) -> Column:
        return coalesce(try_element_at("by_taste", group_id), lit(0))

    def assign(self, purchases: DataFrame) -> DataFrame:
        """Assign each client to the group that maximizes the likelihood of their purchases."""
        group_ids = lit(list(self._sizes))
        log_lifts = transform(
            group_ids, lambda group_id: F.log1p(self._bought(group_id) / self._prior())
        )
        log_likelihoods_sql = ", ".join(
            f"sum(count * (lifts[{index}] - {log1p(total / _PRIOR_PURCHASES)!r}D))"
            for index, total in enumerate(self._sizes.values())
        )
        best_position = array_position("fits", array_max("fits")).cast("int")
        return (
            purchases.join(self._skus.select("sku", log_lifts.alias("lifts")), "sku")
            .groupBy("client_id")
            .agg(expr(f"array({log_likelihoods_sql})").alias("fits"))
            .select("client_id", element_at(group_ids, best_position).alias("taste"))
        )

    def shares(self) -> DataFrame:
        """Return each SKU's expected share of each group's purchases as ``score``."""
        group_totals = map_from_arrays(
            lit(list(self._sizes)), lit(list(self._sizes.values()))
        )
        group_skus = self._skus.select(
            "*", explode(group_totals).alias("taste", "size")
        )
        share = (self._bought(col("taste")) + self._prior()) / (
            col("size") + _PRIOR_PURCHASES
        )
        return group_skus.select("taste", "sku", share.alias("score"))


def recommend(
    movements: DataFrame,
    cutoff_date: date,
    top_k: int = 10,
    num_groups: int = 32,
    num_iterations: int = 2,
) -> DataFrame:
    """Recommend each client's top unpurchased SKUs, trained on purchases before ``cutoff_date``.

    Groups are seeded with the most active clients, whose preferences are the best known.
    """
    if num_iterations < 1:
        raise ValueError("it takes at least one pass to put every client into a group")
    purchase_events = with_valid_date(movements, "client_id", "product_code").filter(
        is_purchase()
    )
    purchases = (
        purchase_events.filter(col("day") < cutoff_date)
        .groupBy("client_id", sku().alias("sku"))
        .count()
    )
    purchases = materialize(purchases, "purchases")
    activity = purchases.groupBy("client_id").agg(F.sum("count").alias("purchases"))
    seed_clients = activity.orderBy(desc("purchases"), "client_id").take(num_groups)
    assignments = create_literal_df(
        movements.sparkSession,
        ((client.client_id, group_id) for group_id, client in enumerate(seed_clients)),
        {"client_id": "bigint", "taste": "int"},
    )
    preferences = _GroupPreferences(purchases, assignments)
    for _ in range(num_iterations):
        assignments = materialize(preferences.assign(purchases), "members")
        preferences = _GroupPreferences(purchases, assignments)

    scores = preferences.shares()
    ranking = sort_array(collect_list(struct(-col("score"), "sku")))["sku"]
    rankings = materialize(
        scores.groupBy("taste").agg(ranking.alias("ranking")), "rankings"
    )
    # The ranking and purchased-SKU arrays are bounded by the catalogue size.
    purchased_skus = purchases.groupBy("client_id").agg(
        collect_list("sku").alias("owned")
    )
    candidates = F.slice("ranking", 1, size("owned") + top_k)
    recommendations = F.slice(array_except(candidates, "owned"), 1, top_k)
    return (
        purchased_skus.join(assignments, "client_id")
        .join(rankings, "taste")
        .select("client_id", "taste", posexplode(recommendations).alias("index", "sku"))
        .join(scores, ["taste", "sku"])
        .select("client_id", (col("index") + 1).alias("place"), "sku", "score")
    )
