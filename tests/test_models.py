"""Models are accurate on held-out data, do not leak future data, and handle edge-case rows."""

import math
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    seconds_after_noon,
    frame,
    payment,
    collect_sorted_rows,
    values,
)
from txrisk.models import anomalies, drift, forecast, queries, triage
from txrisk.models.fraud import FraudModel
from txrisk.models.history import History, features
from txrisk.operators.lookups import enrich
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.reviews import with_verdict
from txrisk.schema import FX_RATE_SCHEMA
from txrisk.sources.datasets import load
from txrisk.streaming.queries import stream_fraud_scoring

SCORED_SCHEMA = "transaction_id string, verdict boolean, fraud_score double"


def roc_area(scored_df, score_col: str) -> float:
    labeled_pdf = scored_df.dropna(subset="verdict").toPandas()
    fraud_scores, non_fraud_scores = (
        labeled_pdf[score_col][labeled_pdf.verdict == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(fraud_scores, non_fraud_scores)).mean() + 1) / 2


def filter_payments_before(payments_df, cutoff: datetime):
    return (
        filter_with_event_time(payments_df)
        .where(F.col("event_time") < cutoff)
        .drop("event_time")
    )


@pytest.fixture(scope="module")
def held_out(spark, data_dir):
    return queries.fraud_classifier(spark, data_dir)


def test_classifier_has_high_auc_on_held_out_data(spark, data_dir, held_out):
    payments_df = filter_with_event_time(load(spark, data_dir, "payments"))
    post_cutoff_df = payments_df.where(F.col("event_time") >= queries.TRAINING_CUTOFF)
    assert values(held_out, "transaction_id") == values(
        post_cutoff_df, "transaction_id"
    )
    auc = roc_area(held_out, "fraud_score")
    assert auc > 0.8
    assert triage.evaluate(held_out).first().roc_area == pytest.approx(auc, abs=0.002)


def test_scores_do_not_leak_future_payments_or_reviews(
    spark, data_dir, held_out, tmp_path
):
    cutoff = queries.TRAINING_CUTOFF
    payments_df = filter_payments_before(
        load(spark, data_dir, "payments"), cutoff + timedelta(days=3)
    )
    reviews_df = load(spark, data_dir, "fraud_reviews").where(
        F.col("reviewed_at") < cutoff
    )
    FraudModel.train(payments_df, reviews_df, str(tmp_path), cutoff)

    scored_df = FraudModel.load(spark, str(tmp_path)).score(
        filter_with_event_time(payments_df)
    )
    early_scores_df = scored_df.where(F.col("event_time") >= cutoff).select(
        "transaction_id", "fraud_score"
    )
    assert early_scores_df.count() > 100
    assert_same_rows(
        early_scores_df,
        held_out.drop("verdict").join(early_scores_df, "transaction_id", "semi"),
    )


def test_streaming_scores_are_accurate_and_independent_of_batching(spark, data_dir):
    scores_df = stream_fraud_scoring(spark, data_dir)
    unseen_df = scores_df.join(
        load(spark, data_dir, "payments"), "transaction_id", "anti"
    )
    labeled_df = with_verdict(unseen_df, load(spark, data_dir, "fraud_reviews"))
    assert roc_area(labeled_df, "fraud_score") > 0.8
    assert_same_rows(stream_fraud_scoring(spark, data_dir, batches=3), scores_df)


def test_edge_case_streaming_records_get_valid_scores(spark, rough_dir, as_if_large):
    scores_pdf = stream_fraud_scoring(spark, rough_dir).toPandas()
    assert len(scores_pdf) > 300 and scores_pdf.fraud_score.between(0, 1).all()
    assert not scores_pdf.duplicated(["partition_id", "record_offset"]).any()


def test_score_bands_match_pandas_reference(held_out):
    scores_pdf = held_out.toPandas()
    is_fraud = scores_pdf.verdict.eq(True)
    is_reviewed = scores_pdf.verdict.notna()
    bands = triage.compute_score_bands(held_out).collect()
    assert sum(band.transaction_count for band in bands) == len(scores_pdf)
    for band in bands:
        is_alert = scores_pdf.fraud_score >= band.score_from
        true_positives = is_fraud[is_alert].sum()
        reviewed_count = is_reviewed[is_alert].sum()
        assert band.alerts == is_alert.sum()
        assert band.alert_recall == true_positives / is_fraud.sum()
        assert band.alert_precision == (
            true_positives / reviewed_count if reviewed_count else None
        )


def test_feature_contributions_sum_to_score_log_odds(spark, data_dir, held_out):
    reasons_pdf = (
        queries.fraud_score_reasons(spark, data_dir)
        .toPandas()
        .sort_values("reason_rank")
    )
    alerts = reasons_pdf.groupby("transaction_id")
    assert sorted(alerts.groups) == values(
        held_out.where("fraud_score >= 0.5"), "transaction_id"
    )
    assert len(alerts) > 10 and alerts.log_odds.is_monotonic_decreasing.all()
    scores = alerts.fraud_score.first()
    intercepts = np.log(scores / (1 - scores)) - alerts.log_odds.sum()
    assert intercepts.max() == pytest.approx(intercepts.min())


def test_feature_drift_matches_pandas_reference(spark, rough_dir, tmp_path):
    cutoff = datetime(2026, 2, 28, tzinfo=UTC)
    week = timedelta(days=7)
    payments_df = filter_with_event_time(load(spark, rough_dir, "payments"))
    feature_exprs = features()
    history = History.store(
        payments_df, payments_df.where(F.col("event_time") < cutoff), str(tmp_path)
    )
    features_pdf = (
        enrich(payments_df, history.lookups)
        .withColumns(feature_exprs)
        .toArrow()
        .to_pandas()
    )
    week_offsets = (features_pdf.event_time - cutoff) // week

    def compute_bin_shares(column: pd.Series) -> pd.Series:
        bins = np.ceil(column / drift.BIN_WIDTH).clip(upper=drift.NUM_BINS - 1)
        return bins.value_counts(normalize=True)

    expected = []
    for name in feature_exprs:
        baseline = features_pdf[name][week_offsets.between(-2, -1)]
        for week_offset, observed in features_pdf[name][week_offsets >= 0].groupby(
            week_offsets
        ):
            total_variation = (
                compute_bin_shares(observed)
                .sub(compute_bin_shares(baseline), fill_value=0)
                .abs()
                .sum()
                / 2
            )
            metrics = map(float, (observed.mean(), baseline.mean(), total_variation))
            expected.append(
                (name, cutoff + week_offset * week, len(observed), *metrics)
            )
    drift_df = queries.fraud_feature_drift(spark, rough_dir, cutoff)
    assert len(expected) == 3 * len(feature_exprs)
    assert_same_rows(drift_df, spark.createDataFrame(expected, drift_df.schema))


def test_review_queue_is_ordered_by_expected_loss_usd(spark):
    payments = [
        payment("reviewed", amount=900.0),
        payment("large", amount=100.0),
        payment("likely", amount=1000.0, currency="JPY"),
        payment("unpriced", currency="EUR"),
        payment("unpriced and unlikely", currency="EUR"),
        payment("not a number", amount=float("nan")),
        payment("next day", 86_400),
    ]
    scores = zip(
        payments, [True, *[None] * 6], [0.9, 0.2, 0.8, 0.9, 0.1, 0.9, 0.1], strict=True
    )
    scored_df = spark.createDataFrame(
        [(p["transaction_id"], *rest) for p, *rest in scores], SCORED_SCHEMA
    )
    fx_rates_df = spark.createDataFrame(
        [("JPY", seconds_after_noon(-1), 0.01)], FX_RATE_SCHEMA
    )
    queue_df = triage.build_review_queue(
        scored_df, frame(spark, payments), fx_rates_df, per_day=3
    )
    expected = [
        ("large", 1, 20.0),
        ("likely", 2, 8.0),
        ("unpriced", 3, None),
        ("next day", 1, 1.0),
    ]
    assert_same_rows(
        queue_df.select("transaction_id", "priority", "expected_loss_usd"), expected
    )


def test_anomaly_scores_detect_fraud_without_labels(spark, data_dir):
    scores_df = anomalies.compute_anomaly_scores(load(spark, data_dir, "payments"))
    labeled_df = with_verdict(scores_df, load(spark, data_dir, "fraud_reviews"))
    assert roc_area(labeled_df, "anomaly_score") > 0.75


def test_flags_exactly_the_top_one_percent(spark, rough_dir, either_size):
    scores_pdf = queries.payment_anomaly_scores(spark, rough_dir).toPandas()
    assert len(scores_pdf) == load(spark, rough_dir, "payments").count()
    assert np.isfinite(scores_pdf.anomaly_score).all()
    ranked_pdf = scores_pdf.sort_values(
        ["anomaly_score", "transaction_id"], ascending=[False, True]
    )
    assert list(ranked_pdf.is_flagged) == [
        n < math.ceil(len(scores_pdf) / 100) for n in range(len(scores_pdf))
    ]


def test_flagging_breaks_score_ties_by_transaction_id(spark):
    tied_df = spark.range(100, 301).selectExpr(
        "string(id) AS transaction_id", "0D AS anomaly_score"
    )
    flagged_df = anomalies.flag_top_fraction(tied_df).where("is_flagged")
    assert values(flagged_df, "transaction_id") == ["100", "101", "102"]


def test_consecutive_anomalous_hours_form_one_incident(spark):
    surge = (90, 40.0)
    outage = (0, 40.0)
    low_volume = (2, 0.5)
    near_forecast = (11_000, 10_000.0)
    hourly_counts = [surge, surge, outage, low_volume, near_forecast, surge, (0, 0.0)]
    rows = [
        ("USD", seconds_after_noon(3600 * hour), *counts)
        for hour, counts in enumerate(hourly_counts)
    ]
    columns = ["currency", "hour_start", "actual_count", "forecast_count"]
    incidents_df = forecast.detect_traffic_incidents(
        spark.createDataFrame(rows, columns)
    )
    spans = [("outage", 2, 3, 0), ("surge", 0, 2, 180), ("surge", 5, 6, 90)]
    expected = [
        (kind, seconds_after_noon(3600 * start), seconds_after_noon(3600 * end), n)
        for kind, start, end, n in spans
    ]
    assert (
        collect_sorted_rows(
            incidents_df.select("kind", "started_at", "ended_at", "actual_count")
        )
        == expected
    )


@pytest.mark.parametrize(("scale", "most_error"), [("sf0.01", 1.0), ("sf0.1", 0.5)])
def test_forecast_outperforms_mean_baseline(spark, data_root, scale, most_error):
    dataset_dir = str(data_root / scale)
    start = queries.FORECAST_START
    history_df = filter_with_event_time(
        filter_payments_before(load(spark, dataset_dir, "payments"), start)
    )
    recent_df = history_df.where(F.col("event_time") >= start - timedelta(days=28))
    baseline = {
        currency: n / 672
        for currency, n in collect_sorted_rows(recent_df.groupBy("currency").count())
    }

    forecast_pdf = queries.hourly_traffic_forecast(spark, dataset_dir).toPandas()
    assert len(forecast_pdf) == 168 * len(baseline)
    squared_error = (
        (forecast_pdf.forecast_count - forecast_pdf.actual_count) ** 2
    ).sum()
    assert (
        squared_error
        < most_error
        * ((forecast_pdf.currency.map(baseline) - forecast_pdf.actual_count) ** 2).sum()
    )


def test_forecast_does_not_leak_target_week(spark, rough_dir):
    payments_df = load(spark, rough_dir, "payments")
    start = datetime(2026, 3, 7, tzinfo=UTC)
    full_data_forecast_df = forecast.forecast_week(payments_df, start)
    history_only_forecast_df = forecast.forecast_week(
        filter_payments_before(payments_df, start), start
    )
    assert sum(values(full_data_forecast_df, "actual_count")) > 500
    assert_same_rows(
        full_data_forecast_df.drop("actual_count"),
        history_only_forecast_df.drop("actual_count"),
    )


def test_forecast_is_robust_to_historical_surge(spark, data_dir):
    payments_df = load(spark, data_dir, "payments")
    start = queries.FORECAST_START
    surge_payment = payment("t", timestamp=(start - timedelta(days=3)).isoformat())
    baseline_total, total_with_surge = (
        sum(values(forecast.forecast_week(history_df, start), "forecast_count"))
        for history_df in (
            payments_df,
            payments_df.union(frame(spark, [surge_payment] * 5000)),
        )
    )
    assert total_with_surge == pytest.approx(baseline_total, rel=0.02)
