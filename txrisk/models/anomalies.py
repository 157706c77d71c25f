"""Unsupervised anomaly scoring.

A payment's score combines the surprisal, in nats, of its amount given the currency and of its
merchant, IP address and currency given the user.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.models.amounts import compute_amount_stats, amount_z_score
from txrisk.operators.contract import has_valid_amount
from txrisk.operators.lookups import enrich, store_lookups
from txrisk.operators.running import running_row_count, with_running_aggregates
from txrisk.sources.scratch import materialize

_BEHAVIOR_COLUMNS = ("merchant_id", "ip_address", "currency")

# Cap on the per-user payment count used to compute surprisal. Without it, all activity on a shared
# account such as guest checkout would look rare.
_SUFFICIENT_HISTORY_COUNT = 30
_INVALID_AMOUNT_SCORE = 20.0


def flagged_scores(payments: DataFrame) -> DataFrame:
    """Return each payment's ``anomaly_score``, with ``is_flagged`` set for the top 1%."""
    return flag_top_fraction(compute_anomaly_scores(payments))


def compute_anomaly_scores(payments: DataFrame) -> DataFrame:
    """Compute a finite ``anomaly_score`` for each payment. Higher scores are more anomalous."""

    def count_by_user_and_value(column: str) -> DataFrame:
        non_null = payments.dropna(subset=["user_id", column])
        return non_null.groupBy("user_id", column).agg(
            F.count("*").alias(f"same_{column}")
        )

    def compute_surprisal(column: str) -> Column:
        capped_count = F.least("user_payments", F.lit(_SUFFICIENT_HISTORY_COUNT))
        return F.greatest(F.log(capped_count / F.col(f"same_{column}")), F.lit(0.0))

    behavior_counts = {
        column: count_by_user_and_value(column) for column in _BEHAVIOR_COLUMNS
    }
    # There is one row per user and currency, so the user total needs no extra scan or join.
    user_total = F.sum("same_currency").over(Window.partitionBy("user_id"))
    behavior_counts["currency"] = behavior_counts["currency"].withColumn(
        "user_payments", user_total
    )
    lookups = store_lookups(
        (compute_amount_stats(payments), ["currency"]),
        *((counts, ["user_id", column]) for column, counts in behavior_counts.items()),
    )
    amount_score = F.when(has_valid_amount(), F.pow(amount_z_score(), 2) / 2)
    # The behavioral signals are correlated, so average them to avoid triple counting.
    behavior_score = sum(map(compute_surprisal, _BEHAVIOR_COLUMNS)) / len(
        _BEHAVIOR_COLUMNS
    )
    score = F.coalesce(amount_score, F.lit(_INVALID_AMOUNT_SCORE)) + behavior_score
    enriched = enrich(
        payments.select("transaction_id", "user_id", "amount", *_BEHAVIOR_COLUMNS),
        lookups,
    )
    # Round off floating-point noise: the amount statistics vary with Spark's summation order.
    return enriched.select("transaction_id", F.round(score, 6).alias("anomaly_score"))


def flag_top_fraction(
    scores: DataFrame, fraction: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Add ``is_flagged`` for exactly the top ``fraction`` of rows, rounded up. Lower IDs win ties.

    A quantile sketch gives a guaranteed lower bound on the threshold, so only rows at or above
    that bound need to be ranked to find the exact cutoff.
    """
    materialized = materialize(scores, "scores")
    rank_error = float(fraction) / 4
    lower_bound_expr = F.percentile_approx(
        "anomaly_score",
        max(0.0, 1 - float(fraction) - 2 * rank_error),
        math.ceil(1 / rank_error),
    )
    row_count, lower_bound = materialized.agg(F.count("*"), lower_bound_expr).first()

    sort_key = F.struct(
        (0.0 - F.col("anomaly_score")).alias("negated"), "transaction_id"
    )
    candidates = materialized.filter(F.col("anomaly_score") >= lower_bound).select(
        sort_key.alias("standing")
    )
    ranked = with_running_aggregates(
        candidates.withColumn("all", F.lit(0)),
        ["all"],
        ["standing"],
        rank=running_row_count(),
    )
    last_flagged = ranked.filter(F.col("rank") <= math.ceil(row_count * fraction)).agg(
        F.max("standing")
    )
    return materialized.withColumn("is_flagged", sort_key <= last_flagged.scalar())
