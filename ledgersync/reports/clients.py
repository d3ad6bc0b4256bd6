"""Client-level reports. The walk-in account is treated like any other, regardless of row count."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lit,
    when,
)

from ledgersync.functions.dates import month_number, month_start
from ledgersync.operators.running import (
    add_running_totals,
    add_grouped_running_totals,
    running_count,
    running_sum,
)
from ledgersync.plans.feeds import RETURNS, SALES
from ledgersync.storage.scratch import materialize

NUM_SCORE_BUCKETS = 5


def statements(facts: DataFrame) -> DataFrame:
    """Number each client's sales and returns in date order and add a running net amount."""
    entry_key = ["col_date", "feed", "store_id", "txn_id"]
    entries = facts.groupBy("client_id", *entry_key).agg(
        F.sum("amount_cents").alias("amount_cents")
    )
    return add_grouped_running_totals(
        entries,
        by=["client_id"],
        order=["col_date", RETURNS.owns_row(), "store_id", "txn_id"],
        entry_no=running_count(),
        running_cents=running_sum("amount_cents"),
    ).select("client_id", "entry_no", *entry_key, "amount_cents", "running_cents")


def abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank clients with a positive net amount and assign ABC classes.

    A client's class is based on the cumulative share of all higher-ranked clients.
    """
    clients = facts.groupBy("client_id").agg(F.sum("amount_cents").alias("net_cents"))
    clients = materialize(clients.filter(col("net_cents") > 0), "clients")
    total_cents = clients.agg(F.sum("net_cents")).first()[0] or 0
    ranked = add_running_totals(
        clients,
        by=[],
        order=[desc("net_cents"), "client_id"],
        place=running_count(),
        cumulative_cents=running_sum("net_cents"),
    )
    # Compute the limits with integer ceiling division to keep the comparison exact.
    a_limit, b_limit = (
        -(-total_cents * percent // 100) for percent in (a_percent, b_percent)
    )
    prior_cents = col("cumulative_cents") - col("net_cents")
    abc_class = (
        when(prior_cents < a_limit, "A").when(prior_cents < b_limit, "B").otherwise("C")
    )
    return ranked.select(
        "client_id",
        "place",
        "net_cents",
        "cumulative_cents",
        abc_class.alias("abc_class"),
    )


def compute_rfm_scores(facts: DataFrame, report_date: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value; ties share a score.

    A score is 1 plus the number of full quintiles of buyers that rank strictly lower. Exact score
    thresholds are computed from a histogram and then applied without a join.
    """
    is_sale = SALES.owns_row()
    last_sale_date = F.max(when(is_sale, col("col_date")))
    buyers = (
        facts.filter(col("col_date") < report_date)
        .groupBy("client_id")
        .agg(
            datediff(lit(report_date), last_sale_date).alias("recency_days"),
            count_distinct("store_id", when(is_sale, col("txn_id"))).alias(
                "order_count"
            ),
            F.sum("amount_cents").alias("net_cents"),
        )
    )
    buyers = materialize(buyers.filter(col("order_count") > 0), "buyers")
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("net_cents"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "name", "merit"
    )
    histogram = metric_values.groupBy("name", "merit").count()
    ranked = add_running_totals(
        histogram, ["name"], ["merit"], no_better=running_sum("count")
    )
    score_expr = expr(
        f"1 + {NUM_SCORE_BUCKETS} * (no_better - count) div {max(buyers.count(), 1)}"
    )
    # Safe to collect: at most one row per combination of the three metrics and five scores.
    thresholds = ranked.groupBy("name", score_expr).agg(F.min("merit")).collect()
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in sorted(thresholds):
        scores[name] = when(metrics[name] >= threshold, score).otherwise(scores[name])
    return buyers.withColumns(scores)


def cohorts(facts: DataFrame) -> DataFrame:
    """Compute retention and sales by first-purchase month and months since that purchase."""
    client_months = (
        facts.filter(SALES.owns_row())
        .groupBy("client_id", month_start("col_date").alias("month"))
        .agg(F.sum("amount_cents").alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
    )
    months_since = month_number("month") - month_number("cohort_month")
    cohort_activity = client_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_clients"), F.sum("cents").alias("sales_cents"))
    # Every member of a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_clients",
        cohort_size.alias("cohort_size"),
        (col("active_clients") / cohort_size).alias("retention"),
        "sales_cents",
    )
