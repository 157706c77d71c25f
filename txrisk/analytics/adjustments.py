"""Reconciliation of refunds, chargebacks and reversals against their original payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import event_time
from txrisk.operators.changes import filter_by_batch_ids
from txrisk.operators.running import SUM, with_running_aggregates, through
from txrisk.operators.skew import SaltedRows
from txrisk.sources.files import Location
from txrisk.sources.scratch import materialize

REFUND, CHARGEBACK, REVERSAL = KINDS = ("refund", "chargeback", "chargeback_reversal")

# Adjustments at or above this amount are treated as reporting errors.
MAX_ADJUSTMENT = 1e12

# No adjustment total comes close to this value, so larger payments can safely be clamped to it.
_MAX_PAYMENT = 9e16


def reconcile(adjustments: DataFrame, payments: DataFrame) -> DataFrame:
    """Return distinct adjustments with a ``status`` and cumulative ``returned_cents`` per payment.

    The status is the first that applies: ``invalid`` (bad kind or amount), ``no_payment``,
    ``before_payment`` (booked before the payment), ``excess_reversal`` (reverses more than was
    charged back), ``over_returned`` (total returned exceeds the payment), otherwise ``matched``.
    Amounts are in integer cents. Every valid adjustment counts towards the running total,
    regardless of its status.
    """
    kind, amount = F.col("kind"), F.col("amount")
    is_valid = (amount > 0) & (amount < MAX_ADJUSTMENT) & kind.isin(*KINDS)
    adjustments_in_cents = adjustments.distinct().withColumn(
        "cents", F.when(is_valid, _to_cents(amount))
    )
    signed_cents = F.when(kind == REVERSAL, -F.col("cents")).otherwise(F.col("cents"))
    running_totals = with_running_aggregates(
        adjustments_in_cents.drop("amount"),
        ["transaction_id"],
        ["booked_at", "adjustment_id"],
        adjustments,
        returned=through(SUM, signed_cents),
        disputed=through(SUM, F.when(kind != REFUND, signed_cents)),
    )
    matched_payments = filter_by_batch_ids(
        payments, adjustments.select("transaction_id").distinct()
    ).select(
        "transaction_id",
        "merchant_id",
        event_time().alias("event_time"),
        F.when(is_finite(amount), _to_cents(amount)).alias("paid"),
        F.lit(True).alias("is_found"),
    )
    status = (
        F.when(F.isnull("cents"), "invalid")
        .when(F.isnull("is_found"), "no_payment")
        .when(F.col("booked_at") < F.col("event_time"), "before_payment")
        .when((kind == REVERSAL) & (F.col("disputed") < 0), "excess_reversal")
        .when((kind != REVERSAL) & (F.col("returned") > F.col("paid")), "over_returned")
        .otherwise("matched")
    )
    returned_cents = F.when(F.isnotnull("cents"), F.col("returned")).alias(
        "returned_cents"
    )
    return (
        SaltedRows(running_totals, ["transaction_id"], adjustments)
        .join(matched_payments, "left")
        .select(
            "adjustment_id",
            "transaction_id",
            "merchant_id",
            returned_cents,
            status.alias("status"),
        )
    )


def reconcile_and_write_exceptions(
    adjustments: DataFrame, payments: DataFrame, exceptions_dir: str
) -> DataFrame:
    """Return all reconciled adjustments, writing those not ``matched`` to a new directory."""
    reconciled = materialize(reconcile(adjustments, payments), "reconciled")
    exceptions = reconciled.filter("status != 'matched'")
    Location(payments.sparkSession, exceptions_dir).create_parquet(exceptions.write)
    return reconciled


def _to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents with decimal half-up rounding, so 1.005 becomes 101."""
    clamped = F.greatest(F.least(amount, F.lit(_MAX_PAYMENT)), F.lit(-_MAX_PAYMENT))
    return (clamped.cast("decimal(20,2)") * 100).cast("bigint")
