"""Queries that train and apply the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.learning.forecast import forecast_volumes
from starloom.learning.scores import score_dispute_risk, score_fraud
from starloom.learning.segments import segment_customers
from starloom.sources.dataset import Dataset

TRAINING_CUTOFF = date(2022, 1, 1)
FIRST_FORECAST_DAY = date(2022, 6, 3)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by payment frequency, tenure and recency."""
    return segment_customers(Dataset(spark, data_dir).star())


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on earlier chargebacks and score the later ones."""
    return score_fraud(Dataset(spark, data_dir).star(), TRAINING_CUTOFF)


def chargeback_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a dispute risk model on earlier payments and score the later ones."""
    return score_dispute_risk(Dataset(spark, data_dir).star(), TRAINING_CUTOFF)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily payment counts per currency, alongside actuals."""
    return forecast_volumes(Dataset(spark, data_dir).star(), FIRST_FORECAST_DAY)
