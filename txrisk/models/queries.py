"""Queries that train and apply each model on the datasets in a data directory."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from txrisk.models import anomalies, drift, forecast, fraud, triage
from txrisk.models.history import History
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.reviews import with_verdict
from txrisk.sources.datasets import load
from txrisk.sources.scratch import new_folder, write_and_read

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2026, 2, 15, tzinfo=UTC)
FORECAST_START = datetime(2026, 2, 22, tzinfo=UTC)


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before ``cutoff`` and return scores and verdicts for the remaining payments.

    The model, held-out scores and evaluation metrics are saved in one scratch directory.
    """
    payments = load(spark, data_dir, "payments")
    reviews = load(spark, data_dir, "fraud_reviews")
    model_dir = new_folder(spark, "model")
    model = fraud.FraudModel.train(payments, reviews, model_dir, cutoff)

    held_out_payments = (
        filter_with_event_time(payments)
        .filter(F.col("event_time") >= cutoff)
        .drop("timestamp")
    )
    scored = with_verdict(model.score(held_out_payments), reviews)
    held_out_scores = write_and_read(
        scored.select("transaction_id", "verdict", "fraud_score"),
        f"{model_dir}/held_out_scores",
    )
    metrics = write_and_read(
        triage.evaluate(held_out_scores), f"{model_dir}/held_out_quality"
    )
    log.info("held-out quality of %s: %s", model_dir, metrics.first().asDict())
    return held_out_scores


def fraud_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rate, alert volume, precision and recall per 0.1-wide held-out score band."""
    return triage.compute_score_bands(fraud_classifier(spark, data_dir))


def fraud_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 unreviewed payments with the highest expected loss for each held-out day."""
    payments = load(spark, data_dir, "payments")
    fx_rates = load(spark, data_dir, "fx_rates")
    return triage.build_review_queue(
        fraud_classifier(spark, data_dir), payments, fx_rates
    )


def fraud_score_reasons(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before ``cutoff`` and return feature contributions for later predicted fraud."""
    payments = load(spark, data_dir, "payments")
    reviews = load(spark, data_dir, "fraud_reviews")
    model = fraud.FraudModel.train(
        payments, reviews, new_folder(spark, "model"), cutoff
    )
    return model.explain(
        filter_with_event_time(payments).filter(F.col("event_time") >= cutoff)
    )


def fraud_feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the weekly drift of each fraud model feature from ``cutoff`` on."""
    payments = filter_with_event_time(load(spark, data_dir, "payments"))
    training_payments = payments.filter(F.col("event_time") < cutoff)
    history = History.store(payments, training_payments, new_folder(spark, "history"))
    return drift.compute_feature_drift(payments, history, cutoff)


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's anomaly score, with the top 1% flagged."""
    return anomalies.flagged_scores(load(spark, data_dir, "payments"))


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return forecast and actual hourly payment counts per currency for the week from ``start``."""
    return forecast.forecast_week(load(spark, data_dir, "payments"), start)


def traffic_incidents(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Detect surges and outages relative to the forecast for the week from ``start``."""
    return forecast.detect_traffic_incidents(
        hourly_traffic_forecast(spark, data_dir, start)
    )
