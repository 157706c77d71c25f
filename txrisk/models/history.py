"""Fraud features that compare a payment with prior history.

The history stores first-seen times for each IP address and for each user's IP addresses, merchants
and currencies. Novelty features check whether that time is well before the payment, which later
payments cannot change. The same tables therefore provide point-in-time features for both training
and online scoring.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.times import HOUR
from txrisk.models.amounts import compute_amount_stats, amount_z_score
from txrisk.operators.lookups import Lookup
from txrisk.session import run_concurrently

# A key first seen within this period still counts as new, as it may be part of the same attack.
SETTLING_TIME = 6 * HOUR

_FIRST_SEEN_KEYS = {
    "address": ("ip_address",),
    "user_address": ("user_id", "ip_address"),
    "user_merchant": ("user_id", "merchant_id"),
    "user_currency": ("user_id", "currency"),
}
_TABLE_KEYS = {"scales": ("currency",), **_FIRST_SEEN_KEYS}


@dataclass(frozen=True)
class History:
    """Persisted lookup tables that must be joined to payments before evaluating ``features``."""

    lookups: list[Lookup]

    @classmethod
    def store(
        cls, payments: DataFrame, training_payments: DataFrame, history_dir: str
    ) -> "History":
        """Build and persist the lookup tables from payments with an ``event_time`` column.

        Amount statistics are computed from ``training_payments`` only.
        """

        def build_lookup(name: str) -> Lookup:
            keys = _TABLE_KEYS[name]
            if name in _FIRST_SEEN_KEYS:
                first_seen = F.min(F.unix_micros("event_time")).alias(
                    f"{name}_first_seen"
                )
                summary = (
                    payments.dropna(subset=list(keys)).groupBy(*keys).agg(first_seen)
                )
            else:
                summary = compute_amount_stats(training_payments)
            return Lookup.store(summary, keys, f"{history_dir}/{name}")

        return cls(run_concurrently(payments.sparkSession, build_lookup, _TABLE_KEYS))

    @classmethod
    def open(cls, spark: SparkSession, history_dir: str) -> "History":
        return cls(
            [
                Lookup.open(spark, f"{history_dir}/{name}", keys)
                for name, keys in _TABLE_KEYS.items()
            ]
        )


def features() -> dict[str, Column]:
    """Return the model's non-null feature expressions, keyed by name.

    Requires payments that have an ``event_time`` column and are joined with the history.
    """

    def is_new(name: str) -> Column:
        age = F.unix_micros("event_time") - F.col(f"{name}_first_seen")
        has_keys = F.least(
            F.lit(True), *(F.col(key).isNotNull() for key in _FIRST_SEEN_KEYS[name])
        )
        return (has_keys & (age.isNull() | (age < SETTLING_TIME))).cast("double")

    z_score = amount_z_score()
    # Card testing uses tiny amounts and account takeover large ones, so each tail has its own weight.
    tails = {
        "small": F.greatest(-z_score, F.lit(0.0)),
        "large": F.greatest(z_score, F.lit(0.0)),
    }
    novelty = {f"new_{name}": is_new(name) for name in _FIRST_SEEN_KEYS}
    is_new_user_address = novelty["new_user_address"]
    interactions = {
        f"{name}_elsewhere": tail * is_new_user_address for name, tail in tails.items()
    }
    return {**tails, **novelty, **interactions}
