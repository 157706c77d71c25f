"""Maintain the labelled payments table from payment and review streams that arrive weeks apart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.schema import TRANSACTION_FIELDS
from txrisk.sources.tables import Table
from txrisk.streaming.runner import StreamRun


def maintain_labelled_payments(
    payments: DataFrame, reviews: DataFrame, target_table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert each reviewed payment with its latest verdict, regardless of arrival order.

    A stream-stream join supports only append mode and would keep every review in state. Aggregating
    the union keeps one state row per transaction and updates it when the verdict changes.
    """
    payment_events = payments.select(
        "transaction_id", F.struct(*TRANSACTION_FIELDS[1:]).alias("payment")
    )
    review_events = reviews.dropna(subset="is_fraud").select(
        "transaction_id",
        F.struct("reviewed_at", "review_id", "is_fraud").alias("review"),
    )
    matched = (
        payment_events.unionByName(review_events, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(F.max("payment").alias("payment"), F.max("review").alias("review"))
        .filter(F.col("payment").isNotNull() & F.col("review").isNotNull())
    )
    verdict = F.col("review.is_fraud").alias("verdict")
    labelled_payments = matched.select(
        "transaction_id", "payment.*", verdict, "review.reviewed_at"
    )
    return run.upsert(labelled_payments, target_table)
