"""Sessionization: group each key's events into sessions split by inactivity longer than a gap.

Events are first pre-aggregated to one span per key and time bucket. Buckets are as long as the
gap, so no bucket can contain two sessions. Only spans are sorted, and even a hot key has at most
one per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.times import period_start


def with_time_bucket(events_df: DataFrame, gap: int) -> DataFrame:
    return events_df.withColumn("slot", period_start("event_time", gap))


def spans(
    events_df: DataFrame, keys: Sequence[str], gap: int, *aggregates: Column
) -> DataFrame:
    """Compute ``span_start``, ``span_end`` and the given aggregates per key and ``slot``."""
    bounds = F.min("event_time").alias("span_start"), F.max("event_time").alias(
        "span_end"
    )
    return (
        with_time_bucket(events_df, gap)
        .groupBy(*keys, "slot")
        .agg(*bounds, *aggregates)
    )


def with_session_start(spans_df: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Label spans, which may overlap, with the ``session_start`` of the session they belong to."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.unix_micros("span_start") - F.unix_micros(max_previous_end) <= gap
    )
    new_session_start = F.when(is_same_session, None).otherwise(F.col("span_start"))
    marked_df = spans_df.withColumn("session_start", new_session_start)
    return marked_df.withColumn("session_start", F.max("session_start").over(window))
