"""Backtests for blocklisting the users, merchants or IP addresses linked to reported fraud."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.lookups import Lookup
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.ranking import top_per_key
from txrisk.operators.reviews import with_verdict

BLOCKABLE_FIELDS = ("user_id", "merchant_id", "ip_address")
_ENTRY_KEYS = ("field_name", "field_value")


def backtest(
    payments: DataFrame, reviews: DataFrame, max_strikes: int = 3
) -> DataFrame:
    """Count the payments a blocklist would have blocked, per field and ``strikes`` threshold.

    A payment counts as a strike once a review first marks it as fraud, even if that review is later
    overturned, so the blocklist is point-in-time correct. Payments made after a value is listed
    are evaluated against their final verdicts. Empty strings are treated as missing and never listed.
    """
    events = filter_with_event_time(payments).select(
        "transaction_id", *BLOCKABLE_FIELDS, F.unix_micros("event_time").alias("at")
    )
    blocklist = Lookup.store(
        _get_strike_times(events, reviews, max_strikes), _ENTRY_KEYS
    )
    field_values = _explode_blockable_fields(
        with_verdict(events, reviews), ["at", "verdict"]
    )
    blocked_payments = (
        blocklist.join(
            field_values, "inner", sample_from=_explode_blockable_fields(payments, [])
        )
        .select("field_name", "at", "verdict", F.inline("listings"))
        .filter(F.col("at") > F.col("listed_at"))
    )
    entries = blocklist.rows.select("field_name", F.inline("listings"))
    return (
        blocked_payments.unionByName(entries, allowMissingColumns=True)
        .groupBy("field_name", "strikes")
        .agg(
            F.count_if(F.col("at").isNull()).alias("listed_values"),
            F.count("at").alias("blocked_payments"),
            F.count_if("verdict").alias("blocked_frauds"),
            F.count_if(~F.col("verdict")).alias("blocked_genuine"),
            F.try_divide(F.count_if("verdict"), F.count("verdict")).alias(
                "block_precision"
            ),
        )
    )


def _explode_blockable_fields(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the blockable fields into one row per value, dropping nulls and empty strings."""
    unpivoted_df = df.unpivot(list(id_cols), list(BLOCKABLE_FIELDS), *_ENTRY_KEYS)
    return unpivoted_df.filter(F.col("field_value") != "")


def _get_strike_times(
    events: DataFrame, reviews: DataFrame, max_strikes: int
) -> DataFrame:
    """Return each fraud-linked value with ``listings``, the times it reached each strike count."""
    grouped_reviews = reviews.filter("is_fraud").groupBy("transaction_id")
    first_reports = grouped_reviews.agg(
        F.min(F.unix_micros("reviewed_at")).alias("reported_at")
    )
    frauds = events.join(first_reports, "transaction_id")
    strike_events = frauds.withColumn("listed_at", F.greatest("at", "reported_at"))
    strikes = _explode_blockable_fields(strike_events, ["listed_at"])
    earliest_strikes = top_per_key(
        strikes, _ENTRY_KEYS, ["listed_at"], max_strikes, "strikes"
    )
    listings = F.collect_list(F.struct("strikes", "listed_at"))
    return earliest_strikes.groupBy(*_ENTRY_KEYS).agg(listings.alias("listings"))
