"""Audit the broker's delivery guarantees: duplicates, late data and ordering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.times import DAY, HOUR, MINUTE, SECOND
from txrisk.operators.parsing import parse_records, filter_with_event_time
from txrisk.operators.running import MAX, before, with_running_aggregates
from txrisk.sources.scratch import materialize
from txrisk.streaming.retention import MAX_FUTURE_SKEW

HORIZONS = (SECOND, MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY, 7 * DAY)


def redelivery_delays(
    records: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count duplicated IDs per topic, bucketed by the shortest horizon covering all their copies.

    ``covered_share`` is the fraction of those IDs that a stream would fully deduplicate if it
    retained state for that long. IDs that exceed every horizon have a null ``horizon_seconds``.
    """
    arrival_time = F.unix_micros("record_ts")
    duplicates = (
        parse_records(records, ["topic", "record_ts"], ["transaction_id"])
        .dropna(subset="transaction_id")
        .groupBy("topic", "transaction_id")
        .agg(
            F.count("*").alias("copies"),
            (F.max(arrival_time) - F.min(arrival_time)).alias("span"),
        )
        .filter(F.col("copies") > 1)
    )
    min_horizon = F.coalesce(
        *(F.when(F.col("span") <= h, h // SECOND) for h in sorted(horizons))
    )
    horizon_counts = duplicates.groupBy(
        "topic", min_horizon.cast("bigint").alias("horizon_seconds")
    ).agg(
        F.count("*").alias("repeated_ids"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
    )
    id_count = F.sum("repeated_ids")
    topic_window = Window.partitionBy("topic")
    covered_count = id_count.over(
        topic_window.orderBy(F.asc_nulls_last("horizon_seconds"))
    )
    return horizon_counts.withColumn(
        "covered_share", covered_count / id_count.over(topic_window)
    )


def horizon_backtest(
    records: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count the records an event-time watermark could drop, per topic and horizon.

    A record is late if an earlier arrival's event time exceeds its own by more than the horizon.
    This is the worst case, since a real watermark advances only between micro-batches.
    Future-dated records are dropped at every horizon and do not advance the watermark.
    """
    timestamps = filter_with_event_time(
        parse_records(records, ["topic", "record_ts"], ["timestamp"])
    ).select(
        "topic",
        F.unix_micros("record_ts").alias("arrived"),
        F.unix_micros("event_time").alias("at"),
    )
    valid_event_time = F.when(
        F.col("at") <= F.col("arrived") + MAX_FUTURE_SKEW, F.col("at")
    )
    with_max_event_time = with_running_aggregates(
        materialize(timestamps, "times"),
        ["topic"],
        ["arrived"],
        newest=before(MAX, valid_event_time),
    )
    horizon_stats = (
        F.struct(
            F.lit(horizon // SECOND).cast("bigint").alias("horizon_seconds"),
            F.count("*").alias("records"),
            F.count_if(valid_event_time.isNull()).alias("postdated_records"),
            F.count_if(F.col("newest") - valid_event_time > horizon).alias(
                "late_records"
            ),
        )
        for horizon in horizons
    )
    dropped_count = F.col("postdated_records") + F.col("late_records")
    return (
        with_max_event_time.groupBy("topic")
        .agg(F.array(*horizon_stats).alias("losses"))
        .select("topic", F.inline("losses"))
        .withColumn("ignored_share", dropped_count / F.col("records"))
    )


def key_placement_audit(records: DataFrame) -> DataFrame:
    """Return keys that span multiple partitions, each with the partition holding the most records.

    The broker does not guarantee ordering across partitions. A key that moved permanently, such as
    after adding partitions, risks reordering only around the move. A key written to two partitions
    concurrently indicates that producers partition it inconsistently.
    """
    key_partition_stats = (
        records.dropna(subset="key")
        .groupBy("topic", "key", "partition_id")
        .agg(
            F.count("*").alias("records"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
    )
    # After aggregation there is only one row per key and partition, so a plain window is safe.
    key_window = Window.partitionBy("topic", "key").orderBy("first_ts", "partition_id")
    previous_max_ts = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    dominant_partition = F.min_by(
        "partition_id", F.struct(-F.col("records"), "partition_id")
    )
    return (
        key_partition_stats.withColumn("overlaps", F.col("first_ts") <= previous_max_ts)
        .groupBy("topic", "key")
        .agg(
            F.count("*").alias("partitions"),
            F.sum("records").alias("records"),
            dominant_partition.alias("home_partition"),
            (F.sum("records") - F.max("records")).alias("stray_records"),
            F.bool_or("overlaps").alias("concurrent"),
        )
        .filter(F.col("partitions") > 1)
    )
