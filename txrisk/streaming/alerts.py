"""Alerts on a stream of cleansed payments: transaction velocity, card testing and double charges.

Results do not depend on arrival order. State is retained indefinitely unless a ``horizon`` is
given; see ``RetentionHorizon`` for the trade-offs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txrisk.functions.addresses import has_address
from txrisk.functions.numbers import is_finite
from txrisk.functions.times import MINUTE, SECOND, floor_to, instant_at, period_start
from txrisk.operators.lookups import build_key_filter
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.trailing import with_trailing_counts
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import Table
from txrisk.streaming.batch_folders import read_batches, write_batch
from txrisk.streaming.distinct import with_first_seen_markers
from txrisk.streaming.retention import (
    RetentionHorizon,
    WatermarkPolicy,
    filter_within_horizon,
)
from txrisk.streaming.runner import StreamRun

VELOCITY_ALERT_KEYS = ("user_id", "window_start")
CARD_TESTING_ALERT_KEYS = ("ip_address", "period_start")
_CARD_TESTING_ALERT_SCHEMA = (
    "ip_address string, period_start timestamp, first_alert_at timestamp, "
    "alerting_payments bigint, peak_users bigint"
)
DOUBLE_CHARGE_SCHEMA = (
    "first_id string, second_id string, user_id string, merchant_id string, currency string, "
    "amount double, gap_seconds double"
)

_PURCHASE_KEYS = ("user_id", "merchant_id", "currency", "amount")


def alert_on_velocity(
    payments: DataFrame,
    alerts: Table,
    run: StreamRun,
    min_payments: int = 5,
    length: int = 10 * MINUTE,
    horizon: RetentionHorizon | None = None,
) -> list[StreamingQuery]:
    """Upsert one alert per user and sliding window (50% overlap) with at least ``min_payments``.

    An alert is inserted by the batch that reaches the threshold and updated by later batches.
    """
    run.pin(payments.sparkSession, "windows", f"length={length}")
    valid_payments = filter_with_event_time(
        payments.filter(F.col("user_id").isNotNull())
    )
    in_horizon, horizon_queries = filter_within_horizon(
        valid_payments, "event_time", horizon, run
    )
    slide = length // 2
    latest_start = floor_to(F.unix_micros("event_time"), slide)
    starts = F.array(
        F.timestamp_micros(latest_start), F.timestamp_micros(latest_start - slide)
    )
    windowed = in_horizon.select(
        "user_id", "merchant_id", F.explode(starts).alias("window_start")
    )
    retention = WatermarkPolicy("window_start", horizon, slack=length)
    alert_windows = (
        with_first_seen_markers(windowed, VELOCITY_ALERT_KEYS, "merchant_id", retention)
        .groupBy(*VELOCITY_ALERT_KEYS)
        .agg(
            F.count_if(~F.col("is_sighting")).alias("transaction_count"),
            F.count_if("is_sighting").alias("unique_merchants"),
        )
        .filter(F.col("transaction_count") >= min_payments)
    )
    return [*horizon_queries, run.upsert(alert_windows, alerts)]


def alert_on_card_testing(
    payments: DataFrame,
    alerts: Table,
    run: StreamRun,
    min_users: int = 5,
    length: int = 10 * MINUTE,
) -> StreamingQuery:
    """Alert when at least ``min_users`` distinct users pay from one IP address within ``length``.

    A card tester tries each stolen account only once, so per-user rules cannot detect it. A
    trailing window is evaluated at every payment, so no burst is missed at a window boundary.
    Payments that reach the threshold are aggregated into one alert per IP address and tumbling
    period. Payment history is stored in files under the checkpoint, not as keyed state, so that
    many tasks can process a hot IP address. Each batch reads the history for its own and adjacent
    periods, and upserts alerts for the periods it can affect.
    """
    spark = payments.sparkSession
    history_path = f"{run.checkpoint}/seen"
    run.pin(spark, "windows", f"length={length}")
    valid_payments = filter_with_event_time(
        payments.filter(has_address() & F.col("user_id").isNotNull())
    )
    period = period_start("event_time", length).alias("period_start")
    ip_events = valid_payments.select("ip_address", period, "user_id", "event_time")
    start_micros = F.unix_micros("period_start")

    def build_period_filter(
        df: DataFrame, *offsets: int
    ) -> Callable[[DataFrame], DataFrame]:
        starts = F.explode(
            F.array(*(F.timestamp_micros(start_micros + n * length) for n in offsets))
        )
        return build_key_filter(
            df.withColumn("period_start", starts), CARD_TESTING_ALERT_KEYS
        )

    def upsert_alerts(batch: DataFrame, batch_id: str) -> None:
        new_events = write_batch(batch, history_path, batch_id)
        lower, upper = new_events.agg(
            F.min(start_micros) - length, F.max(start_micros) + length
        ).first()
        if lower is None:
            return
        in_range = F.col("period_start").between(instant_at(lower), instant_at(upper))
        history = read_batches(spark, history_path, ip_events.schema).filter(in_range)
        window_events = materialize(
            build_period_filter(new_events, -1, 0, 1)(history), "nearby"
        )
        distinct_specs = {"users": ("user_id", length)}
        user_counts = with_trailing_counts(
            window_events, ["ip_address"], "event_time", {}, distinct_specs
        )
        alert_periods = (
            user_counts.filter(F.col("users") >= min_users)
            .groupBy(*CARD_TESTING_ALERT_KEYS)
            .agg(
                F.min("event_time").alias("first_alert_at"),
                F.count("*").alias("alerting_payments"),
                F.max("users").alias("peak_users"),
            )
        )
        alerts.merge(
            build_period_filter(new_events, 0, 1)(materialize(alert_periods, "raised"))
        )

    alerts.create_if_missing(StructType.fromDDL(_CARD_TESTING_ALERT_SCHEMA))
    return run.each_batch(ip_events, upsert_alerts)


def alert_on_double_charges(
    payments: DataFrame,
    output_path: str,
    run: StreamRun,
    max_gap: int = MINUTE,
    horizon: RetentionHorizon | None = None,
    lanes: int = 1,
) -> list[StreamingQuery]:
    """Append each pair of payments for the same purchase that are at most ``max_gap`` apart.

    The stream is self-joined on the purchase and a short event-time bucket, so a payment is only
    compared with those close in time, however often the purchase repeats. The output takes the
    purchase fields from the first payment, so the second side carries only their hash, which
    reduces shuffle and state size.

    A stuck client can repeat one purchase thousands of times within a bucket. Salting spreads those
    pairs over ``lanes`` squared join keys, at the cost of ``lanes`` times the state. ``max_gap``
    and ``lanes`` determine the join state keys, so an existing checkpoint rejects changes to them.
    """
    if lanes < 1:
        raise ValueError("lanes must be at least 1")
    run.pin(
        payments.sparkSession, "pairing", f"max_gap={max_gap} lanes={lanes} key=digest"
    )
    has_ids = F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull()
    valid_payments = filter_with_event_time(
        payments.filter(has_ids & is_finite("amount"))
    )
    in_horizon, horizon_queries = filter_within_horizon(
        valid_payments, "event_time", horizon, run
    )
    candidates = in_horizon.filter(F.col("currency").isNotNull())
    event_micros = F.unix_micros("event_time")

    def to_bucket(micros: Column) -> Column:
        return F.timestamp_micros(floor_to(micros, 4 * max_gap))

    hash_salt = F.pmod(F.hash("transaction_id"), F.lit(lanes))
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    salt_cols = ["first_lane", "second_lane"]

    def build_join_side(side: str, buckets: Column, purchase: Column) -> DataFrame:
        charge_cols = event_micros.alias("at"), F.col("transaction_id").alias("id")
        salts = (
            (hash_salt if name == f"{side}_lane" else all_salts).alias(name)
            for name in salt_cols
        )
        salted = candidates.select(
            purchase, *charge_cols, buckets.alias("period"), *salts
        )
        return (
            WatermarkPolicy("period", horizon, slack=5 * max_gap)
            .applied_to(salted)
            .alias(side)
        )

    purchase_key = F.struct(*_PURCHASE_KEYS)
    first = build_join_side(
        "first", to_bucket(event_micros), purchase_key.alias("purchase")
    )
    # A payment near the start of its bucket can also match payments in the previous bucket.
    probe_buckets = F.explode(
        F.array_distinct(
            F.array(to_bucket(event_micros - max_gap), to_bucket(event_micros))
        )
    )
    second = build_join_side(
        "second", probe_buckets, _hash_purchase(purchase_key).alias("digest")
    )
    join_conditions = (
        F.col(f"first.{name}") == F.col(f"second.{name}")
        for name in ["period", *salt_cols]
    )
    in_order = F.struct("first.at", "first.id") < F.struct("second.at", "second.id")
    gap = F.col("second.at") - F.col("first.at")
    pairs = (
        first.join(
            second,
            [_hash_purchase(F.col("purchase")) == F.col("digest"), *join_conditions],
        )
        .filter(in_order & (gap <= max_gap))
        .select(
            F.col("first.id").alias("first_id"),
            F.col("second.id").alias("second_id"),
            "purchase.*",
            (gap / SECOND).alias("gap_seconds"),
        )
    )
    return [*horizon_queries, run.append(pairs, output_path)]


def _hash_purchase(purchase: Column) -> Column:
    """Return the first 128 bits of the SHA-256 of a purchase's fields, which must be non-null.

    Length prefixes keep the concatenated strings unambiguous; adding zero normalizes -0.0 to 0.0.
    """
    strings = [purchase[name] for name in ("user_id", "merchant_id", "currency")]
    serialized = F.concat_ws(
        ":", purchase["amount"] + 0.0, *map(F.octet_length, strings), *strings
    )
    # Spark adds a not-null filter for a nullable join key, which would hash every row again.
    return F.coalesce(F.unhex(F.left(F.sha2(serialized, 256), F.lit(32))), F.lit(b""))
