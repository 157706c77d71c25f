"""Tables and reports maintained incrementally from a stream.

Each job keeps its running values in Spark's state store and writes only the groups updated by a
micro-batch, so cost scales with the batch size rather than the history. Late rows are always
included unless the job is given a ``horizon``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.numbers import round_money
from txrisk.functions.times import HOUR, MINUTE, SECOND
from txrisk.operators.cleansing import (
    deduplicate_with_aggregates,
    has_currency,
    is_valid,
)
from txrisk.operators.contract import has_valid_amount
from txrisk.operators.parsing import (
    has_no_fields,
    parse_records,
    filter_with_event_time,
)
from txrisk.operators.quality import compute_gate_counts
from txrisk.operators.risk import REPORT_COLUMNS, REPORT_KEYS
from txrisk.operators.volume import hourly_volume
from txrisk.sources.tables import Table
from txrisk.streaming.distinct import deduplicate_stream, with_first_seen_markers
from txrisk.streaming.retention import (
    RetentionHorizon,
    WatermarkPolicy,
    filter_within_horizon,
)
from txrisk.streaming.runner import StreamRun

QUALITY_WINDOW_KEYS = ("topic", "window_start")
THROUGHPUT_KEYS = ("topic", "window_end")

# An event is on time if its event time is at most this far behind or ahead of its broker timestamp.
MAX_DELAY = HOUR
MAX_CLOCK_SKEW = 5 * MINUTE


def append_new_transactions(
    records: DataFrame,
    output_path: str,
    run: StreamRun,
    horizon: RetentionHorizon | None = None,
) -> list[StreamingQuery]:
    """Deduplicate by transaction id, appending one of the first records to arrive for each id.

    With a ``horizon``, an id's state expires after that much broker time and a later duplicate is
    appended again. Use ``redelivery_delays`` to choose a long enough horizon.
    """
    transactions = parse_records(records, keep=["record_ts"]).dropna(
        subset="transaction_id"
    )
    in_horizon, filter_queries = filter_within_horizon(
        transactions, "record_ts", horizon, run
    )
    deduplicated = deduplicate_stream(
        in_horizon, ["transaction_id"], WatermarkPolicy("record_ts", horizon)
    )
    return [*filter_queries, run.append(deduplicated.drop("record_ts"), output_path)]


def maintain_cleansed_table(
    records: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert into the cleansed table so that it matches a full refresh of all records so far.

    The state holds the duplicate that sorts first for each id, valid or not. A later duplicate that
    sorts before it replaces or deletes the stored row; one that sorts after it never restores a
    deleted id.
    """
    return run.upsert(
        deduplicate_with_aggregates(parse_records(records)), table, deleted=~is_valid()
    )


def maintain_risk_report(
    payments: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Incrementally update the all-time risk report. The state holds unrounded totals."""
    marked = with_first_seen_markers(payments, REPORT_KEYS, "merchant_id")
    totals = marked.groupBy(*REPORT_KEYS).agg(
        F.count("transaction_id").alias("total_transactions"),
        F.count_if("is_sighting").alias("unique_merchants_visited"),
        round_money(F.sum("amount")).alias("total_volume_spent"),
    )
    return run.upsert(totals.select(*REPORT_COLUMNS), table)


def maintain_hourly_volume(
    records: DataFrame,
    table: Table,
    quarantine_path: str,
    run: StreamRun,
    horizon: RetentionHorizon | None = None,
) -> list[StreamingQuery]:
    """Upsert the hourly volume of on-time payments and quarantine late or future-dated ones.

    Lateness is measured against each record's broker timestamp rather than a watermark, so it is
    independent of batching and a skewed clock cannot move the cutoff. Redeliveries are
    deduplicated. A ``horizon`` bounds the state without losing rows, provided it exceeds 65 minutes
    plus the maximum consumer lag of any partition relative to the others.
    """
    parsed = parse_records(records, keep=["partition_id", "record_offset", "record_ts"])
    valid = filter_with_event_time(
        parsed.filter(
            F.col("transaction_id").isNotNull() & has_currency() & has_valid_amount()
        )
    )
    delay = F.unix_micros("record_ts") - F.unix_micros("event_time")
    is_on_time = delay.between(-MAX_CLOCK_SKEW, MAX_DELAY)

    dedup_keys = ["transaction_id", "event_time", "currency", "amount"]
    in_horizon, filter_queries = filter_within_horizon(
        valid.filter(is_on_time), "event_time", horizon, run
    )
    payments = deduplicate_stream(
        in_horizon.select(*dedup_keys),
        dedup_keys,
        WatermarkPolicy("event_time", horizon),
    )
    return [
        *filter_queries,
        run.branch("volume").upsert(hourly_volume(payments), table),
        run.branch("untimely").append(valid.filter(~is_on_time), quarantine_path),
    ]


def maintain_quality_windows(
    records: DataFrame,
    table: Table,
    run: StreamRun,
    window_duration: str = "5 minutes",
    horizon: RetentionHorizon | None = None,
) -> list[StreamingQuery]:
    """Count quality gate violations in raw records, per topic and broker-time window."""
    in_horizon, filter_queries = filter_within_horizon(
        records, "record_ts", horizon, run
    )
    parsed = parse_records(in_horizon, keep=["topic", "record_ts"])
    counts = compute_gate_counts(
        WatermarkPolicy("record_ts", horizon).applied_to(parsed),
        ["topic", F.window("record_ts", window_duration)],
        F.count_if(has_no_fields()).alias("empty_records"),
    )
    metrics = counts.withColumn("window", F.col("window.start")).withColumnsRenamed(
        {"window": "window_start", "total_records": "records"}
    )
    return [*filter_queries, run.upsert(metrics, table)]


def maintain_throughput(
    records: DataFrame,
    table: Table,
    run: StreamRun,
    horizon: RetentionHorizon | None = None,
) -> list[StreamingQuery]:
    """Upsert records and bytes per second by topic, over a 1-minute window with a 15-second slide.

    This backs the live throughput panel. Rates are computed from the records rather than the
    broker's counters, so broker restarts and metrics scraper outages leave no gaps.
    """
    window_seconds = MINUTE // SECOND
    in_horizon, filter_queries = filter_within_horizon(
        records, "record_ts", horizon, run
    )
    rates = (
        WatermarkPolicy("record_ts", horizon)
        .applied_to(in_horizon)
        .groupBy(
            "topic", F.window("record_ts", f"{window_seconds} seconds", "15 seconds")
        )
        .agg(
            (F.count("*") / window_seconds).alias("records_per_second"),
            (F.sum(F.zeroifnull(F.octet_length("value"))) / window_seconds).alias(
                "bytes_per_second"
            ),
        )
    )
    metrics = rates.select(
        "topic", F.col("window.end").alias("window_end"), *rates.columns[2:]
    )
    return [*filter_queries, run.upsert(metrics, table)]
