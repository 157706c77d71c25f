"""Weekly cohort analysis of user retention and fraud label maturity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.times import DAY, week_start
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.reviews import get_final_reviews, get_verdict_changes


def user_retention(payments: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first payment.

    A large cohort with low retention suggests throwaway accounts. Both windows have only one row
    per week in each partition.
    """
    events = filter_with_event_time(payments.filter(F.col("user_id").isNotNull()))
    user_weeks = events.select(
        "user_id", week_start("event_time").alias("week")
    ).distinct()
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def label_maturity(
    payments: DataFrame, reviews: DataFrame, days: Sequence[int] = (1, 7, 14)
) -> DataFrame:
    """Count the frauds confirmed within each threshold in ``days``, per payment week.

    This shows how long to wait before a week's labels are reliable for reporting or training.
    Label delay is measured to the review that set the final verdict, ignoring later reviews that
    only confirm it.
    """
    label_delay = F.unix_micros("reviewed_at") - F.unix_micros("event_time")
    is_fraud = F.col("is_fraud")
    maturity_aggs = (
        F.count_if(is_fraud & (label_delay <= n * DAY)).alias(f"frauds_within_{n}d")
        for n in days
    )
    return (
        filter_with_event_time(payments)
        .join(get_final_reviews(get_verdict_changes(reviews)), "transaction_id", "left")
        .groupBy(week_start("event_time").alias("week_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count(is_fraud).alias("reviewed_count"),
            F.count_if(is_fraud).alias("fraud_count"),
            *maturity_aggs,
        )
    )
