"""Reliability metrics for analysts' fraud verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.reviews import get_review_history


def reversals(reviews: DataFrame) -> DataFrame:
    """Summarize verdict reversals per transaction: count, final verdict and last reversal time.

    Chargebacks booked and models trained before ``settled_at`` may be based on the wrong label.
    """
    review = F.struct("reviewed_at", "review_id", "is_fraud")
    is_reversal = F.col("is_fraud") != F.col("was_fraud")
    return (
        get_review_history(reviews)
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("decided_reviews"),
            F.count_if(is_reversal).alias("reversals"),
            F.min(review)["is_fraud"].alias("first_verdict"),
            F.max(review)["is_fraud"].alias("verdict"),
            F.min("reviewed_at").alias("first_reviewed_at"),
            F.max(F.when(is_reversal, F.col("reviewed_at"))).alias("settled_at"),
        )
        .filter(F.col("reversals") > 0)
    )
