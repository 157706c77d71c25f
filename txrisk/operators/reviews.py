"""Derive fraud verdicts from analyst reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.ranking import first_per_key
from txrisk.operators.running import MAX, before, with_running_aggregates


def get_final_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest decided review (non-null ``is_fraud``) for each transaction."""
    decided = reviews.filter(F.col("is_fraud").isNotNull())
    return first_per_key(
        decided, ["transaction_id"], [F.desc("reviewed_at"), F.desc("review_id")]
    )


def get_review_history(reviews: DataFrame) -> DataFrame:
    """Return distinct decided reviews with the previous verdict, if any, in ``was_fraud``."""
    decided = reviews.dropna(subset="is_fraud")
    order_by = ["reviewed_at", "review_id"]
    previous_review = before(MAX, F.struct(*order_by, "is_fraud"))
    history = with_running_aggregates(
        decided.distinct(),
        ["transaction_id"],
        order_by,
        decided,
        previous=previous_review,
    )
    return history.select(
        *decided.columns, F.col("previous.is_fraud").alias("was_fraud")
    )


def get_verdict_changes(reviews: DataFrame) -> DataFrame:
    """Return the reviews that set an initial verdict or changed the previous one."""
    return get_review_history(reviews).filter("is_fraud IS DISTINCT FROM was_fraud")


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return each transaction's ``verdict`` from its latest decided review."""
    return get_final_reviews(reviews).select(
        "transaction_id", F.col("is_fraud").alias("verdict")
    )


def with_verdict(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``verdict``, null if undecided. Join keys are unique on both sides, so there is no skew."""
    return payments.join(verdicts(reviews), "transaction_id", "left")


def get_confirmed_frauds(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the payments whose latest verdict is fraud."""
    return payments.join(verdicts(reviews).filter("verdict"), "transaction_id", "semi")
