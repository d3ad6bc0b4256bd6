"""Repurchase prediction and client segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from ledgersync.functions.columns import total
from ledgersync.plans.events import with_valid_date
from ledgersync.plans.feeds import RETURNS, SALES
from ledgersync.storage.scratch import materialize


def predict_repurchase_probability(
    headers: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each prior buyer's probability of a purchase within ``horizon_days`` of ``cutoff``.

    A logistic regression is trained on a snapshot taken one horizon earlier, so all its labels are
    known by the cutoff. The returned ``bought`` is the actual outcome and is not used in training.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    age = F.col("age")
    snapshots = (
        with_valid_date(headers, "client_id")
        .withColumn("as_of", explode(lit([train_cutoff, cutoff])))
        .withColumn("age", datediff("as_of", "day"))
        .groupBy("client_id", "as_of")
        .agg(
            F.min(when(age > 0, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            count_if(age > 0).alias("sales"),
            count_if(age.between(1, horizon_days)).alias("recent_sales"),
            F.max(age.between(1 - horizon_days, 0)).alias("bought"),
        )
    )
    snapshots = materialize(snapshots.filter(F.col("sales") > 0), "histories")
    # Inactivity is a stronger churn signal for clients who used to buy frequently.
    missed_visits = (
        F.col("sales") * F.col("recency_days") / (F.col("tenure_days") + horizon_days)
    )
    features = ("recency_days", "tenure_days", "sales", "recent_sales", missed_visits)
    train_df = snapshots.filter(F.col("as_of") == train_cutoff)
    probability = _fit_logistic(
        train_df, [log1p(feature) for feature in features], F.col("bought")
    )
    scoring_df = snapshots.filter(F.col("as_of") == cutoff)
    return scoring_df.select(
        "client_id", "recency_days", "bought", probability.alias("probability")
    )


def _fit_logistic(train_df: DataFrame, features: list[Column], label: Column) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Falls back to a Laplace-smoothed constant if the training data has only one class.
    """
    n_positive, n_rows = train_df.agg(count_if(label), count("*")).first()
    if n_positive in (0, n_rows):
        return lit((n_positive + 1) / (n_rows + 2))
    assembled_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=0.01).fit(
        assembled_df
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def segment_clients(facts: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster buyers with k-means on standardized order count, order size and share of returns."""
    is_sale = SALES.owns_row()
    order_count = count_distinct("store_id", when(is_sale, F.col("txn_id")))
    buyers = facts.groupBy("client_id").agg(
        order_count.alias("order_count"),
        try_divide(total("amount_cents", is_sale), order_count).alias("order_cents"),
        avg(RETURNS.owns_row().cast("double")).alias("return_share"),
    )
    buyers = materialize(buyers.filter(F.col("order_count") > 0), "buyers")
    log_order_size = log1p(greatest("order_cents", lit(0)))
    features = [log("order_count"), log_order_size, F.col("return_share")]
    stats = buyers.agg(*(struct(avg(col), stddev_pop(col)) for col in features)).first()
    scaled = [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not scaled:
        return buyers.withColumn("segment", lit(0))
    assembled_df = buyers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=n_segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
    ).fit(assembled_df)
    return model.transform(assembled_df).drop("features")
