"""Entry points that run the models on a folder of Parquet tables.

Predictive models are trained up to a fixed cutoff date and applied after it, so their results
can be backtested against actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersync.models import clients, demand, identity, returns
from ledgersync.models.recommend import recommend
from ledgersync.plans.facts import build_facts
from ledgersync.sources.tables import from_parquet

RISK_FROM = date(2026, 2, 1)
CLIENT_CUTOFF = date(2026, 4, 1)
FORECAST_FROM = date(2026, 6, 1)


def client_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group client ids by shared tax ids and emails."""
    return identity.resolve_identities(from_parquet(spark, folder)["client"])


def client_fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate client records that share no tax id or email with the original."""
    return identity.find_fuzzy_duplicates(from_parquet(spark, folder)["client"])


def return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each recently sold item is returned within 30 days."""
    sources = from_parquet(spark, folder)
    return returns.predict_return_risk(
        sources["movement"], sources["product"], RISK_FROM
    )


def return_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank clients and stores by return anomaly score."""
    return returns.rank_return_anomalies(from_parquet(spark, folder))


def repurchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each client's probability of buying again within 90 days."""
    return clients.predict_repurchase_probability(
        from_parquet(spark, folder)["sale_header"], CLIENT_CUTOFF
    )


def client_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buyers into five segments."""
    return clients.segment_clients(build_facts(from_parquet(spark, folder)))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products to each client that they have not bought yet."""
    return recommend(from_parquet(spark, folder)["movement"], CLIENT_CUTOFF)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return four weeks of forecast and actual quantities per store and product."""
    return demand.forecast_weekly_demand(
        from_parquet(spark, folder)["movement"], FORECAST_FROM
    )


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the elasticity of line quantity with respect to unit price, per product."""
    return demand.price_elasticity(from_parquet(spark, folder)["movement"])
