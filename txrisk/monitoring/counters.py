"""Rates, resets and scrape gaps for the broker's counter metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import MINUTE, SECOND, floor_to, period_start
from txrisk.operators.running import MAX, before, with_running_aggregates

# The broker's counter of bytes written to its log.
WRITTEN_BYTES = "vectorized_storage_log_written_bytes"

SERIES_LABELS = ("broker_node", "topic", "partition_id")


def _with_previous_sample(samples: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Deduplicate finite samples and add the series' ``previous`` sample, regardless of its age."""
    finite_samples = samples.filter(is_finite("sample_value")).select(
        *series_keys, "scraped_at", "sample_value"
    )
    previous = before(MAX, F.struct("scraped_at", "sample_value"))
    return with_running_aggregates(
        finite_samples.distinct(),
        series_keys,
        ["scraped_at"],
        finite_samples,
        previous=previous,
    )


def _is_reset() -> Column:
    return F.col("sample_value") < F.col("previous.sample_value")


def _increase() -> Column:
    """Return the increase since the previous sample, treating a decrease as a reset to zero."""
    value = F.col("sample_value")
    return F.when(_is_reset(), value).otherwise(value - F.col("previous.sample_value"))


def resets_and_gaps(samples: DataFrame, max_pause: int = MINUTE) -> DataFrame:
    """Return samples that follow a counter reset (node restart) or a gap (scraper outage)."""
    series_keys = ["metric_name", *SERIES_LABELS]
    scrape_interval = F.unix_micros("scraped_at") - F.unix_micros("previous.scraped_at")
    flagged = _with_previous_sample(samples, series_keys).select(
        *series_keys,
        "scraped_at",
        F.col("previous.scraped_at").alias("previous_scraped_at"),
        _is_reset().alias("is_reset"),
        (scrape_interval > max_pause).alias("is_gap"),
    )
    return flagged.filter(F.col("is_reset") | F.col("is_gap"))


def bytes_per_minute(samples: DataFrame, metric: str = WRITTEN_BYTES) -> DataFrame:
    """Sum counter increases per topic and UTC minute, assigning each to the minute of its scrape."""
    sample_pairs = _with_previous_sample(
        samples.filter(F.col("metric_name") == metric), SERIES_LABELS
    )
    minute = period_start("scraped_at", MINUTE)
    is_first_in_minute = ~minute.eqNullSafe(period_start("previous.scraped_at", MINUTE))
    minute_totals = sample_pairs.groupBy("topic", minute.alias("minute_start")).agg(
        F.count_if(is_first_in_minute).alias("series_count"),
        F.sum(F.coalesce(_increase(), F.lit(0.0))).alias("bytes_written"),
    )
    return minute_totals.withColumn(
        "bytes_per_second", F.col("bytes_written") / (MINUTE / SECOND)
    )


def throughput(
    samples: DataFrame,
    metric: str = WRITTEN_BYTES,
    length: int = MINUTE,
    step: int = 15 * SECOND,
) -> DataFrame:
    """Compute the dashboard's per-second rate over a sliding window of ``length``, every ``step``.

    Like Prometheus ``rate``, this requires two samples per series in the window, handles counter
    resets and extrapolates towards the window boundaries. Rates are summed across all series.
    """
    scrape_time = F.unix_micros("scraped_at")
    window_end = F.col("window_end")
    first_window_end = -floor_to(-scrape_time, step)
    window_ends = F.array(
        *(first_window_end + offset for offset in range(0, length, step))
    )
    is_previous_in_window = F.unix_micros("previous.scraped_at") > window_end - length
    windows = (
        _with_previous_sample(
            samples.filter(F.col("metric_name") == metric), SERIES_LABELS
        )
        .withColumn("window_end", F.explode(window_ends))
        .filter(scrape_time > window_end - length)
        .groupBy(*SERIES_LABELS, "window_end")
        .agg(
            (F.count("*") - 1).alias("intervals"),
            F.min(scrape_time).alias("first_at"),
            F.max(scrape_time).alias("last_at"),
            F.min_by("sample_value", scrape_time).alias("first_value"),
            F.sum(F.when(is_previous_in_window, _increase())).alias("increase"),
        )
        .filter(F.col("intervals") > 0)
    )
    return windows.groupBy(F.timestamp_micros(window_end).alias("evaluated_at")).agg(
        F.count("*").alias("series_count"),
        F.sum(_extrapolated_increase(length) / (length / SECOND)).alias(
            "bytes_per_second"
        ),
    )


def _extrapolated_increase(length: int) -> Column:
    """Extrapolate the increase between a window's first and last samples towards its boundaries."""
    intervals = F.col("intervals")
    increase = F.col("increase")
    first_value = F.col("first_value")
    sampled_duration = F.col("last_at") - F.col("first_at")

    def limit_extrapolation(boundary_gap: Column) -> Column:
        # A gap of at least 1.1 mean sample intervals means the series starts or ends in the window.
        is_large_gap = 10 * boundary_gap * intervals >= 11 * sampled_duration
        return F.when(is_large_gap, sampled_duration / intervals / 2).otherwise(
            boundary_gap
        )

    duration_to_start = limit_extrapolation(
        F.col("first_at") - (F.col("window_end") - length)
    )
    duration_to_end = limit_extrapolation(F.col("window_end") - F.col("last_at"))
    duration_to_zero = F.when(
        (increase > 0) & (first_value >= 0), sampled_duration * first_value / increase
    )
    return (
        increase
        * (
            sampled_duration
            + F.least(duration_to_start, duration_to_zero)
            + duration_to_end
        )
        / sampled_duration
    )
