"""Topic monitoring: partition load, offset gaps, ingest delays and bronze reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.payloads import decode_text
from txrisk.functions.times import HOUR, SECOND, period_start
from txrisk.operators.parsing import parse_records, filter_with_event_time
from txrisk.operators.quantiles import OCCURRENCES, exact_quantiles
from txrisk.operators.running import SUM, with_running_aggregates, through
from txrisk.schema import LIVE_TOPIC, PAYLOAD_COLUMN
from txrisk.sources.scratch import materialize

_PARTITION = ["topic", "partition_id"]


def partition_health(records: DataFrame) -> DataFrame:
    """Report each partition's load relative to its topic's mean, top key share and offset gaps."""
    key_stats = records.groupBy(*_PARTITION, "key").agg(
        F.count("*").alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("value_bytes"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )
    count = F.col("records")
    partition_stats = key_stats.groupBy(*_PARTITION).agg(
        F.sum(count).alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max(F.when(F.col("key").isNotNull(), count).otherwise(0)).alias(
            "top_key_records"
        ),
    )
    return partition_stats.join(_count_offset_gaps(records), _PARTITION).select(
        *_PARTITION,
        "records",
        "value_bytes",
        "first_offset",
        "last_offset",
        "offset_gaps",
        (F.col("last_offset") - F.col("first_offset") + 1 - count).alias(
            "missing_offsets"
        ),
        (count / F.avg(count).over(Window.partitionBy("topic"))).alias("load_ratio"),
        (F.col("top_key_records") / count).alias("top_key_share"),
    )


def _count_offset_gaps(records: DataFrame) -> DataFrame:
    """Count the offset gaps in each partition without sorting it.

    Offsets are packed into a bitmap of 64-bit words. A run of consecutive offsets starts at each
    set bit whose preceding bit is clear; a word's lowest bit follows the previous word's top bit.
    """
    word, bits = F.col("word"), F.col("bits")
    bitmap = records.groupBy(
        *_PARTITION, F.shiftright("record_offset", 6).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(record_offset & 63)))").alias("bits"))

    def build_word(index: Column, present: Column, preceded: Column) -> Column:
        return F.struct(
            index.alias("word"), present.alias("bits"), preceded.alias("preceded")
        )

    current = build_word(word, bits, F.shiftleft(bits, 1))
    carry = build_word(
        word + 1, F.lit(0).cast("bigint"), F.shiftrightunsigned(bits, 63)
    )
    run_starts = F.bit_or(bits).bitwiseAND(F.bitwise_not(F.bit_or("preceded")))
    return (
        bitmap.select(*_PARTITION, F.inline(F.array(current, carry)))
        .groupBy(*_PARTITION, "word")
        .agg(F.bit_count(run_starts).alias("runs"))
        .groupBy(*_PARTITION)
        .agg((F.sum("runs") - 1).alias("offset_gaps"))
    )


def delay_percentiles(records: DataFrame, late_after: int = HOUR) -> DataFrame:
    """Compute exact percentiles of broker time minus event time, per topic and broker-time hour."""
    delay = F.col("delay")
    delays = filter_with_event_time(
        parse_records(records, ["topic", "record_ts"], ["timestamp"])
    ).select(
        "topic",
        period_start("record_ts", HOUR).alias("hour_start"),
        (F.unix_micros("record_ts") - F.unix_micros("event_time")).alias("delay"),
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(OCCURRENCES)).otherwise(0))

    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    hourly_stats = exact_quantiles(
        materialize(delays, "delays"),
        ["topic", "hour_start"],
        "delay",
        percentiles,
        F.sum(OCCURRENCES).alias("records"),
        count_records_where(delay > late_after).alias("late_records"),
        count_records_where(delay < 0).alias("early_records"),
    )
    percentile_cols = ((F.col(name) / SECOND).alias(name) for name in percentiles)
    return hourly_stats.select(
        "topic",
        "hour_start",
        "records",
        *percentile_cols,
        "late_records",
        "early_records",
    )


def reconcile(records: DataFrame, raw: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Count a topic's records present in and missing from ``raw``, per partition and hour.

    The raw data has no offsets, so records are matched by payload, using SHA-256 digests to avoid
    shuffling the text. A running balance starts at each payload's count in ``raw`` and drops by one
    per broker record in arrival order. Records with a negative balance are missing.
    """

    def hash_payload(payload: Column) -> Column:
        return F.unhex(F.sha2(payload, 256)).alias("digest")

    arrival_order = ["record_ts", "partition_id", "record_offset"]
    topic_records = records.filter(
        (F.col("topic") == topic) & F.col("value").isNotNull()
    ).select(
        hash_payload(decode_text(F.col("value"))),
        *arrival_order,
        F.lit(True).alias("is_record"),
    )
    raw_counts = (
        raw.dropna(subset=PAYLOAD_COLUMN)
        .groupBy(hash_payload(F.col(PAYLOAD_COLUMN)))
        .count()
    )
    combined = topic_records.unionByName(
        raw_counts.withColumn("is_record", F.lit(False)), True
    )

    delta = F.when(F.col("is_record"), -1).otherwise(F.col("count"))
    with_sort_key = materialize(combined, "ledger").withColumn(
        "turn", F.struct("is_record", *arrival_order)
    )
    with_balance = with_running_aggregates(
        with_sort_key, ["digest"], ["turn"], balance=through(SUM, delta)
    )
    is_missing = F.col("balance") < 0
    return (
        with_balance.filter("is_record")
        .groupBy("partition_id", period_start("record_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_missing).alias("landed_records"),
            F.count_if(is_missing).alias("missing_records"),
            F.min(F.when(is_missing, F.col("record_offset"))).alias(
                "first_missing_offset"
            ),
        )
    )
