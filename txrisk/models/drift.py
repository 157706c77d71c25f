"""Feature drift monitoring for the fraud model.

Review labels take weeks to arrive, so a drop in accuracy is detected late. Drift in the input
features is visible immediately.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.times import DAY, floor_to, to_epoch_micros
from txrisk.models.history import History, features
from txrisk.operators.lookups import enrich

# All features are non-negative. The first bin holds exactly 0, and the last has no upper bound.
BIN_WIDTH = 0.5
NUM_BINS = 7


def compute_feature_drift(
    payments: DataFrame, history: History, cutoff: datetime, baseline_days: int = 14
) -> DataFrame:
    """Compare weekly feature distributions from ``cutoff`` on with the preceding ``baseline_days``.

    ``shift`` is the total variation distance: the fraction of the week's payments that would have
    to change bins to match the baseline. The baseline is recent because every entity looks new at
    the start of the history. ``payments`` must have an ``event_time`` column.
    """
    elapsed = F.unix_micros("event_time") - to_epoch_micros(cutoff)
    week_start = F.timestamp_micros(
        to_epoch_micros(cutoff) + floor_to(elapsed, 7 * DAY)
    )
    feature_columns = features()
    feature_values = (
        enrich(payments.filter(elapsed >= -baseline_days * DAY), history.lookups)
        .withColumns(
            {"week_start": F.when(elapsed >= 0, week_start), **feature_columns}
        )
        .unpivot("week_start", list(feature_columns), "feature", "value")
    )
    bin_index = F.least(F.ceil(F.col("value") / BIN_WIDTH), F.lit(NUM_BINS - 1))
    histograms = feature_values.groupBy("feature", "week_start").agg(
        F.count("*").alias("transaction_count"),
        F.avg("value").alias("mean"),
        F.array(
            *(F.count_if(bin_index == n) / F.count("*") for n in range(NUM_BINS))
        ).alias("shares"),
    )
    # After aggregation there is only one row per feature and week, so a plain window is safe.
    baseline_stats = F.when(F.col("week_start").isNull(), F.struct("mean", "shares"))
    baseline = F.max(baseline_stats).over(Window.partitionBy("feature"))
    bin_diffs = (
        F.abs(F.col("shares")[n] - F.col("baseline.shares")[n]) for n in range(NUM_BINS)
    )
    return (
        histograms.withColumn("baseline", baseline)
        .dropna(subset="week_start")
        .withColumns(
            {"baseline_mean": F.col("baseline.mean"), "shift": sum(bin_diffs) / 2}
        )
        .drop("shares", "baseline")
    )
