"""Merchant risk analytics: activity metrics, amount outliers, volume spikes and fraud exposure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import DAY, utc_date
from txrisk.operators.lookups import lookup_join
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.quantiles import OCCURRENCES, exact_quantiles
from txrisk.operators.reviews import get_confirmed_frauds, with_verdict

_MERCHANT_CURRENCY_KEYS = ["merchant_id", "currency"]

# Upper quartile of the standard normal distribution. Scales a score measured in median absolute
# deviations to be comparable to a z-score (modified z-score; Iglewicz and Hoaglin, 1993).
NORMAL_QUARTILE = 0.6745


def risk_metrics(payments: DataFrame) -> DataFrame:
    """Compute volume, reach, amount statistics and top-user share per merchant and currency."""
    valid_payments = payments.filter(is_finite("amount"))
    # Aggregate by user and by IP address in a single pass. Only the user rows carry totals.
    is_user_row = F.grouping("user_id") == 0
    grouped_totals = valid_payments.groupingSets(
        [
            [*_MERCHANT_CURRENCY_KEYS, "user_id"],
            [*_MERCHANT_CURRENCY_KEYS, "ip_address"],
        ],
        *_MERCHANT_CURRENCY_KEYS,
        "user_id",
        "ip_address"
    ).agg(
        F.when(is_user_row, F.count("*")).alias("payments"),
        F.when(is_user_row, F.sum("amount")).alias("volume"),
    )
    amount_stats = exact_quantiles(
        valid_payments,
        _MERCHANT_CURRENCY_KEYS,
        "amount",
        {"median_amount": 0.5},
        F.max("amount").alias("max_amount"),
    )
    top_user_payments = F.max(
        F.when(F.col("user_id").isNotNull(), F.col("payments")).otherwise(0)
    )
    return (
        grouped_totals.unionByName(amount_stats, allowMissingColumns=True)
        .groupBy(*_MERCHANT_CURRENCY_KEYS)
        .agg(
            F.sum("payments").alias("transaction_count"),
            F.count("user_id").alias("unique_users"),
            F.count("ip_address").alias("unique_addresses"),
            F.sum("volume").alias("volume"),
            F.max("max_amount").alias("max_amount"),
            F.max("median_amount").alias("median_amount"),
            (top_user_payments / F.sum("payments")).alias("top_user_share"),
        )
    )


def amount_outliers(
    payments: DataFrame, min_payments: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Find outlier amounts per merchant and currency using the modified z-score.

    The score uses the median and median absolute deviation (MAD), which are robust to outliers,
    unlike the mean and standard deviation.
    """
    valid_payments = payments.filter(
        F.col("merchant_id").isNotNull() & is_finite("amount")
    )
    valid_payments = valid_payments.select(
        "transaction_id", *_MERCHANT_CURRENCY_KEYS, "amount"
    )
    group_size = F.sum(OCCURRENCES).alias("size")
    medians = exact_quantiles(
        valid_payments,
        _MERCHANT_CURRENCY_KEYS,
        "amount",
        {"median_amount": 0.5},
        group_size,
    )
    eligible_medians = medians.filter(F.col("size") >= min_payments).drop("size")
    payments_with_median = lookup_join(
        valid_payments, eligible_medians, _MERCHANT_CURRENCY_KEYS, "inner"
    )

    deviation = F.col("amount") - F.col("median_amount")
    abs_deviations = payments_with_median.withColumn("deviation", F.abs(deviation))
    mad_df = exact_quantiles(
        abs_deviations,
        [*_MERCHANT_CURRENCY_KEYS, "median_amount"],
        "deviation",
        {"median_deviation": 0.5},
    ).filter(F.col("median_deviation") > 0)
    score = NORMAL_QUARTILE * deviation / F.col("median_deviation")
    return (
        lookup_join(valid_payments, mad_df, _MERCHANT_CURRENCY_KEYS, "inner")
        .select(
            *valid_payments.columns,
            "median_amount",
            "median_deviation",
            score.alias("robust_score")
        )
        .filter(F.abs("robust_score") > threshold)
    )


def volume_spikes(
    payments: DataFrame, min_payments: int = 10, factor: float = 3
) -> DataFrame:
    """Find days when a merchant's payment count exceeds ``factor`` times its prior 7-day mean."""
    events = filter_with_event_time(payments.filter(F.col("merchant_id").isNotNull()))
    daily_counts = events.groupBy(
        "merchant_id", utc_date("event_time").alias("event_date")
    ).agg(F.count("*").alias("transaction_count"))
    # The data is already aggregated to one row per merchant and day, so window skew is not a risk.
    merchant_window = Window.partitionBy("merchant_id").orderBy(
        F.unix_date("event_date")
    )
    trailing_sum = F.sum("transaction_count").over(merchant_window.rangeBetween(-7, -1))
    count = F.col("transaction_count")
    previous_week_count = F.col("previous_week_count")
    return (
        daily_counts.withColumn(
            "previous_week_count", F.coalesce(trailing_sum, F.lit(0))
        )
        .filter((count >= min_payments) & (7 * count > factor * previous_week_count))
        .withColumn("spike_ratio", F.try_divide(7 * count, previous_week_count))
    )


def fraud_rates(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the share of each merchant's payments that reviews confirmed as fraud."""
    is_fraud = F.col("verdict")
    counts = (
        with_verdict(payments, reviews)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count(is_fraud).alias("reviewed_count"),
            F.count_if(is_fraud).alias("fraud_count"),
            F.count_distinct(F.when(is_fraud, F.col("user_id"))).alias("fraud_users"),
        )
    )
    return counts.withColumn(
        "fraud_rate", F.col("fraud_count") / F.col("transaction_count")
    )


def common_purchase_points(
    payments: DataFrame, reviews: DataFrame, lookback: int = 14 * DAY
) -> DataFrame:
    """Find likely compromised merchants, where victims paid shortly before their first fraud."""
    events = filter_with_event_time(
        payments.filter(F.col("user_id").isNotNull())
    ).select(
        "transaction_id",
        "user_id",
        "merchant_id",
        F.unix_micros("event_time").alias("at"),
    )
    first_fraud_times = (
        get_confirmed_frauds(events, reviews)
        .groupBy("user_id")
        .agg(F.min("at").alias("onset"))
    )
    purchases = events.drop("transaction_id").filter(F.col("merchant_id").isNotNull())
    is_within_lookback = (F.col("onset") - F.col("at")).between(1, lookback)
    return (
        lookup_join(purchases, first_fraud_times, ["user_id"])
        .groupBy("merchant_id", "user_id")
        .agg(F.bool_or(is_within_lookback).alias("is_exposed"))
        .groupBy("merchant_id")
        .agg(
            F.count_if("is_exposed").alias("exposed_victims"),
            F.count("*").alias("unique_users"),
        )
        .filter(F.col("exposed_victims") > 0)
        .withColumn("victim_share", F.col("exposed_victims") / F.col("unique_users"))
    )
