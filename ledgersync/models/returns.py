"""Return risk prediction and return anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    element_at,
    exists,
    isnull,
    lit,
    log,
    try_divide,
    when,
)

from ledgersync.audits.returns import ORDER_KEY, get_return_rows, with_order_code
from ledgersync.operators.lookup import skew_aware_join
from ledgersync.operators.running import add_running_totals, running_count
from ledgersync.plans.events import with_valid_date
from ledgersync.plans.joins import INVOICE_KEY
from ledgersync.plans.scope import is_client_return, is_purchase, is_return
from ledgersync.sources.tables import Sources
from ledgersync.storage.scratch import materialize

_ITEM_KEY = ["store_id", "doc", "product_code"]
RETURN_PERIOD = timedelta(days=30)
# Smoothing pseudo-counts: the weight, in items, of the parent rate in a group's return rate,
# and the weight, in returns, of the prior that a client returns at the expected rate.
_PRIOR_ITEMS = 100
_PRIOR_RETURNS = 4

# Signals used by `rank_return_anomalies`, as (suspicious event count, total event count) columns.
_ANOMALY_SIGNALS = {
    "many_returns": ("return_count", "transactions"),
    "no_invoice": ("without_invoice", "return_count"),
    "no_sale": ("without_sale", "return_count"),
    "other_buyer": ("other_buyer", "return_count"),
}


def label_sold_items(movements: DataFrame) -> DataFrame:
    """Label each product sold on a document with whether it was returned within `RETURN_PERIOD`."""
    valid_movements = with_valid_date(movements, *_ITEM_KEY).filter(
        col("doc").contains("/")
    )
    sold_items = valid_movements.filter(is_purchase()).groupBy(*_ITEM_KEY)
    sold_items = sold_items.agg(
        F.min("client_id").alias("client_id"), F.min("day").alias("sale_date")
    )
    return_dates = (
        valid_movements.filter(is_return())
        .groupBy(*_ITEM_KEY)
        .agg(collect_set("day").alias("days"))
    )
    in_period = exists(
        "days", lambda day: datediff(day, "sale_date").between(0, RETURN_PERIOD.days)
    )
    is_returned = in_period.eqNullSafe(True).alias("returned")
    return sold_items.join(return_dates, _ITEM_KEY, "left").select(
        *sold_items.columns, is_returned
    )


def predict_return_risk(
    movements: DataFrame, products: DataFrame, score_from: date
) -> DataFrame:
    """Predict the return probability of items sold from ``score_from`` on, with actual outcomes.

    Training uses only items whose return period ended before that date. Product rates are shrunk
    toward the category rate, and category rates toward the chain-wide rate, more so for small
    samples. The odds are then scaled by the buyer's smoothed ratio of actual to expected returns.
    """
    categories = products.groupBy("product_code").agg(
        F.min("category_id").alias("category_id")
    )
    items = materialize(
        label_sold_items(movements).join(categories, "product_code", "left"), "items"
    )
    training_items = items.filter(
        col("sale_date") < score_from - RETURN_PERIOD - timedelta(days=1)
    )
    count_exprs = [count_if("returned").alias("returns"), count("*").alias("items")]
    return_count, item_count = training_items.agg(*count_exprs).first()
    global_rate = lit((return_count + 1) / (item_count + 2))

    by_category = training_items.groupBy("category_id").agg(*count_exprs)
    by_category = by_category.select(
        "category_id", _smoothed_rate(global_rate).alias("usual")
    )
    product_rates = (
        items.select("product_code", "category_id")
        .distinct()
        .join(by_category, "category_id", "left")
        .join(
            training_items.groupBy("product_code").agg(*count_exprs),
            "product_code",
            "left",
        )
        .select(
            "product_code", _smoothed_rate(coalesce("usual", global_rate)).alias("rate")
        )
    )
    product_rates = materialize(product_rates, "rates")

    client_factor = (count_if("returned") + _PRIOR_RETURNS) / (
        F.sum("rate") + _PRIOR_RETURNS
    )
    client_factors = (
        training_items.join(product_rates, "product_code")
        .groupBy("client_id")
        .agg(client_factor.alias("habit"))
    )
    odds = col("rate") / (1 - col("rate")) * coalesce("habit", lit(1.0))
    scoring_items = items.filter(col("sale_date") >= score_from).join(
        product_rates, "product_code"
    )
    risk = (odds / (1 + odds)).alias("risk")
    return skew_aware_join(scoring_items, client_factors, ["client_id"]).select(
        *_ITEM_KEY, "sale_date", "returned", risk
    )


def _smoothed_rate(prior: Column) -> Column:
    smoothed = (col("returns") + prior * _PRIOR_ITEMS) / (col("items") + _PRIOR_ITEMS)
    return coalesce(smoothed, prior)


def rank_return_anomalies(sources: Sources) -> DataFrame:
    """Rank all clients and all stores, separately, by return anomaly score.

    Four rates are compared with chain-wide baselines: returns among all transactions, and the
    shares of returns without an invoice, without a matching sale, or by someone other than the
    buyer. The score sums the log-likelihood ratios of the rates above baseline, so an isolated
    return scores low and a persistent pattern high. ``reason`` names the strongest signal.
    """
    count_columns = [
        "sale_count",
        "return_count",
        "without_invoice",
        "without_sale",
        "other_buyer",
    ]
    sales = sources["sale_header"].select(
        "client_id", "store_id", lit(True).alias("sale_count")
    )
    entity_counts = (
        sales.unionByName(_flag_return_issues(sources), allowMissingColumns=True)
        .withColumnsRenamed({"client_id": "client", "store_id": "store"})
        .unpivot(count_columns, ["client", "store"], "kind", "id")
        .filter(col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(
            *(count_if(name).alias(name) for name in count_columns),
            count("*").alias("transactions")
        )
    )
    entity_counts = materialize(entity_counts, "parties")
    rate_exprs = (
        try_divide(F.sum(numerator), F.sum(denominator))
        for numerator, denominator in _ANOMALY_SIGNALS.values()
    )
    baseline_rates = (
        entity_counts.filter(col("kind") == "store").agg(*rate_exprs).first()
    )
    signal_scores = {
        name: _log_likelihood_ratio(col(numerator), col(denominator), baseline_rate)
        for (name, (numerator, denominator)), baseline_rate in zip(
            _ANOMALY_SIGNALS.items(), baseline_rates
        )
    }
    entity_signals = entity_counts.withColumn(
        "evidence", array(*signal_scores.values())
    )
    top_signal_position = array_position("evidence", array_max("evidence")).cast("int")
    score = sum(col("evidence")[index] for index in range(len(signal_scores)))
    reason = when(score > 0, element_at(lit(list(signal_scores)), top_signal_position))
    scored = entity_signals.select(
        "kind", "id", score.alias("score"), reason.alias("reason"), *count_columns
    )
    ranked = add_running_totals(
        scored, ["kind"], [desc("score"), "id"], place=running_count()
    )
    return ranked.select("kind", "place", "id", "score", "reason", *count_columns)


def _flag_return_issues(sources: Sources) -> DataFrame:
    """Build one row per return transaction and referenced order, with a flag for each issue."""
    returns = get_return_rows(sources["movement"]).filter(is_client_return())
    returns = returns.select(*ORDER_KEY, "txn_id", "client_id").distinct()
    orders = with_order_code(sources["sale_header"])
    for flag_column, lookup_df, join_keys in (
        ("invoiced", sources["return_invoice"], INVOICE_KEY),
        ("sold", orders, ORDER_KEY),
        ("sold_to_client", orders, [*ORDER_KEY, "client_id"]),
    ):
        returns = skew_aware_join(
            returns,
            lookup_df.select(*join_keys, lit(True).alias(flag_column)).distinct(),
            join_keys,
        )
    return returns.select(
        "client_id",
        "store_id",
        lit(True).alias("return_count"),
        isnull("invoiced").alias("without_invoice"),
        isnull("sold").alias("without_sale"),
        (col("sold") & isnull("sold_to_client")).alias("other_buyer"),
    )


def _log_likelihood_ratio(
    event_count: Column, total_count: Column, baseline_rate: float | None
) -> Column:
    """Compute the binomial log-likelihood ratio of the observed rate; 0 unless above the baseline."""
    if not baseline_rate or baseline_rate >= 1:
        return lit(0.0)
    rate = try_divide(event_count, total_count)
    non_event_term = coalesce(
        (total_count - event_count) * log((1 - rate) / (1 - baseline_rate)), lit(0.0)
    )
    return when(
        rate > baseline_rate, event_count * log(rate / baseline_rate) + non_event_term
    ).otherwise(0.0)
