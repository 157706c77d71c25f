"""Fraud score evaluation, alert threshold analysis and review prioritization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.times import utc_date
from txrisk.operators.contract import has_valid_amount
from txrisk.operators.exchange import with_usd_amount
from txrisk.operators.ranking import top_per_key

# Scores are binned for evaluation to bound the number of points on the ROC curve.
_NUM_SCORE_BINS = 10_000


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and Brier score of ``fraud_score`` against ``verdict``.

    The AUC is null unless both classes are present.
    """
    is_fraud = F.col("verdict")
    score = F.col("fraud_score")
    score_bins = (
        scored.filter(is_fraud.isNotNull())
        .groupBy(F.floor(score * _NUM_SCORE_BINS).alias("step"))
        .agg(
            F.count_if(is_fraud).alias("frauds"),
            F.count_if(~is_fraud).alias("genuine"),
            F.sum(F.pow(score - is_fraud.cast("double"), 2)).alias("squared_error"),
        )
    )
    fraud_count = F.sum("frauds")
    genuine_count = F.sum("genuine")
    genuine_below = genuine_count.over(Window.orderBy("step")) - F.col("genuine") / 2
    concordant_pairs = F.sum(F.col("frauds") * F.col("outranked"))
    return score_bins.withColumn("outranked", genuine_below).agg(
        fraud_count.alias("frauds"),
        genuine_count.alias("genuine"),
        F.try_divide(F.try_divide(concordant_pairs, fraud_count), genuine_count).alias(
            "roc_area"
        ),
        (F.sum("squared_error") / (fraud_count + genuine_count)).alias("brier_score"),
    )


def compute_score_bands(scored: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute each score band's fraud rate, and alert metrics with its lower bound as threshold.

    Rates cover only payments with a ``verdict``; ``alerts`` also counts unreviewed payments.
    """
    band = F.least(F.floor(F.col("fraud_score") * num_bands), F.lit(num_bands - 1))
    counts = scored.groupBy((band / num_bands).alias("score_from")).agg(
        F.count("*").alias("transaction_count"),
        F.count("verdict").alias("reviewed_count"),
        F.count_if("verdict").alias("fraud_count"),
    )
    cumulative_window = Window.orderBy(F.desc("score_from"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("fraud_count").over(cumulative_window)
    return counts.select(
        "*",
        F.try_divide("fraud_count", "reviewed_count").alias("fraud_share"),
        F.sum("transaction_count").over(cumulative_window).alias("alerts"),
        F.try_divide(
            true_positives, F.sum("reviewed_count").over(cumulative_window)
        ).alias("alert_precision"),
        F.try_divide(true_positives, F.sum("fraud_count").over(total_window)).alias(
            "alert_recall"
        ),
    )


def build_review_queue(
    scored: DataFrame, payments: DataFrame, fx_rates: DataFrame, per_day: int = 20
) -> DataFrame:
    """Return each day's top unreviewed payments by expected loss (score times USD amount).

    ``per_day`` is the analysts' daily review capacity. Payments without a USD amount rank last,
    ordered by score.
    """
    usd_payments = with_usd_amount(payments.filter(has_valid_amount()), fx_rates)
    unreviewed = scored.filter(F.col("verdict").isNull()).join(
        usd_payments, "transaction_id"
    )
    candidates = unreviewed.select(
        utc_date("event_time").alias("event_date"),
        "transaction_id",
        "user_id",
        "fraud_score",
        "amount_usd",
        (F.col("fraud_score") * F.col("amount_usd")).alias("expected_loss_usd"),
    )
    order = [
        F.desc("expected_loss_usd"),
        F.desc("fraud_score"),
        F.asc("transaction_id"),
    ]
    return top_per_key(candidates, ["event_date"], order, per_day, "priority")
