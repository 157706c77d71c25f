"""Approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import round_money
from txrisk.functions.times import utc_date
from txrisk.operators.parsing import filter_with_event_time

# 2^13 registers give a 1.2% standard error in at most 8 KB. Low-cardinality sets take a few bytes
# and are counted almost exactly.
LOG2_REGISTERS = 13


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch ignores empty strings."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, LOG2_REGISTERS)


def approximate_user_risk(payments: DataFrame) -> DataFrame:
    """Build the risk report with approximate merchant counts, using one shuffle instead of two."""
    report = payments.groupBy("user_id", "currency").agg(
        F.count("*").alias("total_transactions"),
        F.hll_sketch_estimate(_build_hll_sketch("merchant_id")).alias(
            "approx_merchants"
        ),
        round_money(F.sum("amount")).alias("total_volume_spent"),
    )
    return report.select("user_id", *report.columns[2:], "currency")


def build_daily_payer_sketches(payments: DataFrame) -> DataFrame:
    """Compute a payment count and a bounded-size payer sketch per merchant and UTC day."""
    valid_payments = filter_with_event_time(
        payments.dropna(subset=["user_id", "merchant_id"])
    )
    return valid_payments.groupBy(
        "merchant_id", utc_date("event_time").alias("event_date")
    ).agg(
        F.count("*").alias("transaction_count"),
        _build_hll_sketch("user_id").alias("payers"),
    )


def estimate_rolling_weekly_payers(daily_sketches: DataFrame) -> DataFrame:
    """Compute trailing 7-day payment counts and estimated distinct payers per merchant and day."""
    merchant_window = Window.partitionBy("merchant_id").orderBy(
        F.unix_date("event_date")
    )
    window_7d = merchant_window.rangeBetween(-6, Window.currentRow)
    return daily_sketches.select(
        "merchant_id",
        "event_date",
        F.sum("transaction_count").over(window_7d).alias("transactions_7d"),
        F.hll_sketch_estimate(F.hll_union_agg("payers").over(window_7d)).alias(
            "approx_users_7d"
        ),
    )
