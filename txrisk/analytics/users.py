"""Point-in-time risk signals from each user's history. No signal depends on later payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import DAY, HOUR, MINUTE, seconds_between, utc_date
from txrisk.operators.contract import has_valid_amount
from txrisk.operators.exchange import with_usd_amount
from txrisk.operators.moments import MOMENTS, sample_stddev
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.ranking import first_per_key
from txrisk.operators.reviews import with_verdict
from txrisk.operators.running import (
    MAX,
    MIN,
    before,
    running_row_count,
    with_running_aggregates,
)
from txrisk.operators.trailing import with_trailing_counts, with_trailing_sum
from txrisk.sources.scratch import materialize


def _select_user_history(payments: DataFrame, *columns: str) -> DataFrame:
    """Select payments that have both a user ID and an event time."""
    valid_payments = filter_with_event_time(
        payments.filter(F.col("user_id").isNotNull())
    )
    return valid_payments.select("transaction_id", "user_id", "event_time", *columns)


def velocity(payments: DataFrame) -> DataFrame:
    """Compute user activity over the trailing hour and day, up to and including each payment."""
    user_payments = _select_user_history(
        payments.filter(is_finite("amount")), "merchant_id", "currency", "amount"
    )
    # Each trailing window scans its input several times, so materialize only the columns it needs.
    history_df = materialize(user_payments, "histories")
    volume_df = with_trailing_sum(
        history_df, ["user_id", "currency"], "event_time", "amount", DAY, "volume_24h"
    )
    volume_df = materialize(volume_df.drop("currency", "amount"), "volumes")
    count_specs = {"count_1h": HOUR, "count_24h": DAY}
    distinct_specs = {"merchants_24h": ("merchant_id", DAY)}
    return with_trailing_counts(
        volume_df, ["user_id"], "event_time", count_specs, distinct_specs
    ).select(
        "transaction_id",
        "user_id",
        "event_time",
        *count_specs,
        *distinct_specs,
        "volume_24h"
    )


def takeover_signals(payments: DataFrame) -> DataFrame:
    """Compute account takeover signals: new IP address or merchant, currency change, idle time."""
    history_df = _select_user_history(payments, "merchant_id", "ip_address", "currency")
    order_by = ["event_time", "transaction_id"]
    previous = before(MAX, F.struct(*order_by, "currency"))
    sequenced_df = with_running_aggregates(
        history_df,
        ["user_id"],
        order_by,
        payment_number=running_row_count(),
        previous=previous,
    )

    flag_by_column = {"merchant_id": "new_merchant", "ip_address": "new_address"}
    exploded_df = history_df.select(
        "user_id",
        *order_by,
        F.posexplode(F.array(*flag_by_column)).alias("kind", "value")
    )
    first_seen_df = first_per_key(
        exploded_df.dropna(subset="value"), ["user_id", "kind", "value"], order_by
    )
    first_seen_flags = first_seen_df.groupBy("transaction_id").agg(
        *(
            F.bool_or(F.col("kind") == index).alias(flag)
            for index, flag in enumerate(flag_by_column.values())
        )
    )
    flagged_df = sequenced_df.join(first_seen_flags, "transaction_id", "left").fillna(
        False, list(flag_by_column.values())
    )

    currency_changed = F.col("previous").isNotNull() & (
        F.col("previous.currency") != F.col("currency")
    )
    return flagged_df.select(
        "transaction_id",
        "user_id",
        "payment_number",
        seconds_between("previous.event_time", "event_time").alias("idle_seconds"),
        "new_merchant",
        "new_address",
        currency_changed.alias("currency_changed"),
    )


def spend_spikes(
    payments: DataFrame, min_history: int = 5, threshold: float = 3
) -> DataFrame:
    """Return payments more than ``threshold`` standard deviations above the user's prior mean."""
    history_df = _select_user_history(
        payments.filter(is_finite("amount")), "currency", "amount"
    )
    stats_df = with_running_aggregates(
        history_df.withColumn("at", F.unix_micros("event_time")),
        ["user_id", "currency"],
        ["at"],
        history=before(MOMENTS, "amount"),
        lowest=before(MIN, "amount"),
        highest=before(MAX, "amount"),
    )
    history = F.col("history")
    z_score = F.try_divide(F.col("amount") - history["mean"], sample_stddev(history))
    has_valid_baseline = (history["n"] >= min_history) & (
        F.col("lowest") < F.col("highest")
    )
    return stats_df.filter(
        has_valid_baseline & (z_score > threshold) & ~F.isnan(z_score)
    ).select(
        "transaction_id",
        "user_id",
        "currency",
        "amount",
        history["n"].alias("history_count"),
        history["mean"].alias("history_mean"),
        z_score.alias("z_score"),
    )


def structuring_alerts(
    payments: DataFrame, quotes: DataFrame, limit_usd: int = 1000
) -> DataFrame:
    """Flag users whose payments are each below a reporting limit but together reach it in 24 hours.

    Returns one row per user and UTC day with an alerting payment. Amounts are rounded to integer
    cents, so the comparison with the limit does not depend on summation order.
    """
    valid_payments = payments.filter(F.col("user_id").isNotNull() & has_valid_amount())
    usd_payments = with_usd_amount(
        valid_payments.select("user_id", "amount", "currency", "timestamp"), quotes
    )
    below_limit_df = usd_payments.filter(
        F.col("event_time").isNotNull() & (F.col("amount_usd") < limit_usd)
    )
    cents = F.floor(F.col("amount_usd") * 100 + 0.5).alias("cents")
    cents_df = below_limit_df.select("user_id", "event_time", cents)
    return (
        with_trailing_sum(
            cents_df, ["user_id"], "event_time", "cents", DAY, "cents_24h"
        )
        .filter(F.col("cents_24h") >= limit_usd * 100)
        .groupBy("user_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.min("event_time").alias("first_alert_at"),
            F.count("*").alias("alerting_payments"),
            (F.max("cents_24h") / 100).alias("peak_usd_24h"),
        )
    )


def backtest_velocity_rule(
    payments: DataFrame,
    reviews: DataFrame,
    length: int = 10 * MINUTE,
    max_threshold: int = 20,
) -> DataFrame:
    """Backtest the rule "at least N payments within ``length``" for each N up to ``max_threshold``.

    Returns alert counts, precision and recall. Payments are pre-aggregated by velocity and
    verdict, so only that small histogram is exploded across the thresholds.
    """
    velocity_df = with_trailing_counts(
        _select_user_history(payments), ["user_id"], "event_time", {"velocity": length}
    )
    velocity_bucket = F.least("velocity", F.lit(max_threshold)).alias("velocity")
    histogram = (
        with_verdict(velocity_df, reviews).groupBy(velocity_bucket, "verdict").count()
    )
    # A zero-count bucket keeps every threshold in the result when there are no payments.
    empty_bucket = payments.sparkSession.range(0, 1, 1, 1).toDF("count")
    thresholds = F.explode(F.sequence(F.lit(1), F.lit(max_threshold)))

    def count_payments_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_alert = F.col("velocity") >= F.col("threshold")
    is_fraud = F.col("verdict")
    true_positives = F.col("true_alerts")
    return (
        histogram.unionByName(empty_bucket, allowMissingColumns=True)
        .withColumn("threshold", thresholds)
        .groupBy("threshold")
        .agg(
            count_payments_where(is_alert).alias("alerts"),
            count_payments_where(is_alert & is_fraud).alias("true_alerts"),
            count_payments_where(is_alert & ~is_fraud).alias("false_alerts"),
            count_payments_where(~is_alert & is_fraud).alias("missed_frauds"),
        )
        .withColumn(
            "alert_precision",
            F.try_divide(true_positives, true_positives + F.col("false_alerts")),
        )
        .withColumn(
            "alert_recall",
            F.try_divide(true_positives, true_positives + F.col("missed_frauds")),
        )
    )
