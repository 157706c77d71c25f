"""Forecast a week of hourly payment counts from the seasonality of previous weeks.

The model is multiplicative: the currency's recent level, times its hour-of-day factor (which
follows its local time zone), times a weekday factor pooled across currencies. Pooling keeps the
forecast stable for low-volume currencies.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.times import HOUR, floor_to, to_epoch_micros
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.sessions import with_session_start
from txrisk.sources.scratch import materialize

HOURS_PER_WEEK = 7 * 24

# Pseudocounts added to every hour and weekday, so factors stay near 1 when history is sparse.
_HOUR_PRIOR = 1.0
_WEEKDAY_PRIOR = 20.0

# Hourly counts are capped at this multiple of the currency's 95th-percentile hourly count.
_SURGE_FACTOR = 2


def forecast_week(
    payments: DataFrame,
    start: datetime,
    level_weeks: int = 4,
    seasonality_weeks: int = 12,
) -> DataFrame:
    """Return forecast and actual counts for the 168 hours from ``start``, fit on earlier data only.

    Payments are scanned once to count them by currency and hour; the model uses only those counts.
    """
    hour, count = F.col("hour"), F.col("count")
    hour_offset = (
        floor_to(F.unix_micros("event_time") - to_epoch_micros(start), HOUR) / HOUR
    )
    counts = (
        filter_with_event_time(payments)
        .groupBy("currency", hour_offset.cast("int").alias("hour"))
        .count()
    )
    counts = materialize(counts, "hourly_counts")
    training_counts = _clip_surges(counts.filter(hour < 0))
    hour_of_day = F.pmod(hour, F.lit(24))
    weekday = F.pmod(F.floor(hour / 24), F.lit(7))

    def sum_recent(weeks: int, condition: Column = F.lit(True)) -> Column:
        is_included = (hour >= -weeks * HOURS_PER_WEEK) & condition
        return F.coalesce(F.sum(F.when(is_included, count)), F.lit(0))

    def compute_seasonal_factors(
        bucket: Column, num_buckets: int, weeks: int, prior: float
    ) -> Column:
        """Return each bucket's smoothed count relative to the bucket mean, over whole weeks."""
        mean = sum_recent(weeks) / num_buckets + prior
        return F.array(
            *(
                (sum_recent(weeks, bucket == index) + prior) / mean
                for index in range(num_buckets)
            )
        )

    weekday_factors = training_counts.agg(
        compute_seasonal_factors(weekday, 7, level_weeks, _WEEKDAY_PRIOR)
    ).scalar()
    currency_params = training_counts.groupBy("currency").agg(
        (sum_recent(level_weeks) / (level_weeks * HOURS_PER_WEEK)).alias("level"),
        compute_seasonal_factors(hour_of_day, 24, seasonality_weeks, _HOUR_PRIOR).alias(
            "hour_factors"
        ),
    )
    seasonality = F.get("hour_factors", hour_of_day) * F.get(
        weekday_factors, weekday.cast("int")
    )
    forecast_hours = currency_params.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    )
    return forecast_hours.join(counts, ["currency", "hour"], "left").select(
        "currency",
        F.timestamp_micros(hour.cast("bigint") * HOUR + to_epoch_micros(start)).alias(
            "hour_start"
        ),
        F.coalesce(count, F.lit(0)).alias("actual_count"),
        (F.col("level") * seasonality).alias("forecast_count"),
    )


def detect_traffic_incidents(
    forecast: DataFrame, min_z_score: float = 3.0, min_factor: float = 1.5
) -> DataFrame:
    """Group each currency's consecutive anomalous hours into ``surge`` and ``outage`` incidents.

    An hour must deviate from the forecast by both ``min_z_score``, which filters out noise at low
    volume, and ``min_factor``, because at high volume even a harmless error is statistically
    significant.
    """
    actual = F.col("actual_count")
    expected = F.col("forecast_count")
    # The Anscombe transform (1948) gives Poisson counts a standard deviation of about 1.
    abs_z_score = F.abs(2 * (F.sqrt(actual + 3 / 8) - F.sqrt(expected + 3 / 8)))
    kind = F.when(actual > min_factor * expected, "surge")
    anomalous_hours = forecast.filter(abs_z_score >= min_z_score).withColumns(
        {
            "kind": kind.when(min_factor * actual < expected, "outage"),
            "span_start": F.col("hour_start"),
            "span_end": F.timestamp_micros(F.unix_micros("hour_start") + HOUR),
        }
    )
    return (
        with_session_start(
            anomalous_hours.dropna(subset="kind"), ["currency", "kind"], gap=0
        )
        .groupBy("currency", "kind", F.col("session_start").alias("started_at"))
        .agg(
            F.max("span_end").alias("ended_at"),
            F.sum(actual).alias("actual_count"),
            F.sum(expected).alias("forecast_count"),
            F.max(abs_z_score).alias("peak_deviations"),
        )
    )


def _clip_surges(hourly_counts: DataFrame) -> DataFrame:
    """Clip outlier counts so that a past attack does not inflate the forecast."""
    p95_count = F.percentile_approx("count", 0.95).over(Window.partitionBy("currency"))
    return hourly_counts.withColumn(
        "count", F.least("count", _SURGE_FACTOR * p95_count)
    )
