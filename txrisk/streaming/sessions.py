"""Incremental sessionization of a stream of payments that may arrive out of order.

Spark's ``session_window`` either drops late rows at the watermark or rewrites every session in
every batch. This module instead merges each batch with only the stored sessions it could affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import MINUTE, instant_at
from txrisk.operators.lookups import Lookup
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.sessions import spans, with_session_start
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import ParquetTable
from txrisk.streaming.runner import StreamRun

_USER_CURRENCY_KEYS = ("user_id", "currency")
SESSION_KEYS = (*_USER_CURRENCY_KEYS, "session_start")
SESSION_SCHEMA = (
    "user_id string, currency string, session_start timestamp, session_end timestamp, "
    "transaction_count bigint, volume double"
)


def upsert_sessions(
    payments: DataFrame, table: ParquetTable, run: StreamRun, gap: int = 30 * MINUTE
) -> StreamingQuery:
    """Upsert one row per user, currency and session. A late payment can merge two sessions."""

    def merge_batch(batch: DataFrame, batch_id: str) -> None:
        if table.has_batch(batch_id):
            return
        aggs = F.count("*").alias("transaction_count"), F.sum("amount").alias("volume")
        new_spans = materialize(
            spans(batch, _USER_CURRENCY_KEYS, gap, *aggs).drop("slot"), "spans"
        )
        all_spans = new_spans.unionByName(
            _find_mergeable_sessions(table, new_spans, gap), allowMissingColumns=True
        )
        changes = _build_session_changes(
            with_session_start(all_spans, _USER_CURRENCY_KEYS, gap)
        )
        table.merge(changes, F.col("transaction_count").isNull(), batch_id)

    table.create_if_missing(StructType.fromDDL(SESSION_SCHEMA))
    valid = filter_with_event_time(
        payments.filter(F.col("user_id").isNotNull() & is_finite("amount"))
    )
    return run.each_batch(
        valid.select(*_USER_CURRENCY_KEYS, "event_time", "amount"), merge_batch
    )


def _find_mergeable_sessions(
    table: ParquetTable, new_spans: DataFrame, gap: int
) -> DataFrame:
    """Return the stored sessions that could merge with the new spans, in the span schema."""
    bounds = new_spans.groupBy(*_USER_CURRENCY_KEYS).agg(
        (F.min(F.unix_micros("span_start")) - gap).alias("earliest"),
        (F.max(F.unix_micros("span_end")) + gap).alias("latest"),
    )
    bounds_lookup = Lookup.store(bounds, _USER_CURRENCY_KEYS)
    # Use the batch's bounds as literals so predicate pushdown can skip files of older sessions.
    min_time, max_time = map(
        instant_at, bounds_lookup.rows.agg(F.min("earliest"), F.max("latest")).first()
    )
    overlaps_batch = (F.col("session_end") >= min_time) & (
        F.col("session_start") <= max_time
    )
    return (
        bounds_lookup.join(table.read().filter(overlaps_batch), "inner")
        .filter(F.unix_micros("session_end") >= F.col("earliest"))
        .filter(F.unix_micros("session_start") <= F.col("latest"))
        .drop("earliest", "latest")
        .withColumnsRenamed({"session_start": "span_start", "session_end": "span_end"})
        .withColumn("was_stored", F.lit(True))
    )


def _build_session_changes(session_spans: DataFrame) -> DataFrame:
    """Return merged sessions and tombstones (null totals) for stored ones whose start changed."""
    start_changed = F.col("was_stored") & (
        F.col("span_start") != F.col("session_start")
    )
    upsert_flags = F.when(start_changed, F.lit([True, False])).otherwise(F.lit([True]))
    is_upsert = F.col("counts")
    start = F.when(is_upsert, F.col("session_start")).otherwise(F.col("span_start"))
    return (
        session_spans.withColumn("counts", F.explode(upsert_flags))
        .groupBy(*_USER_CURRENCY_KEYS, start.alias("session_start"))
        .agg(
            F.max(F.when(is_upsert, F.col("span_end"))).alias("session_end"),
            F.sum(F.when(is_upsert, F.col("transaction_count"))).alias(
                "transaction_count"
            ),
            F.sum(F.when(is_upsert, F.col("volume"))).alias("volume"),
        )
    )
