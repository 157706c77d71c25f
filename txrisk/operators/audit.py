"""Reconcile a stored risk report against its source transactions.

A stale report can still look plausible after a skipped run or a merge into the source table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.operators.risk import REPORT_COLUMNS, REPORT_KEYS, user_risk

# Floating-point sums depend on summation order: totals of the same amounts may round to adjacent
# cents, and very large totals may differ in their least significant digits.
_ABSOLUTE_TOLERANCE = 0.015
_RELATIVE_TOLERANCE = 1e-12


def audit_report(report: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the report's missing, unexpected and mismatched groups per currency."""
    metrics = F.struct(*(name for name in REPORT_COLUMNS if name not in REPORT_KEYS))

    def pack_metrics(df: DataFrame, alias: str) -> DataFrame:
        return df.select(F.struct(*REPORT_KEYS).alias("group"), metrics.alias(alias))

    joined = pack_metrics(user_risk(transactions), "due").join(
        pack_metrics(report, "stored"), "group", "full"
    )
    expected, actual = F.col("due"), F.col("stored")
    in_both = expected.isNotNull() & actual.isNotNull()
    discrepancies = {
        "missing_groups": actual.isNull(),
        "surplus_groups": expected.isNull(),
        "wrong_groups": in_both & ~_metrics_match(expected, actual),
    }
    counts = joined.groupBy("group.currency").agg(
        F.zeroifnull(F.sum(expected["total_transactions"])).alias("table_transactions"),
        F.zeroifnull(F.sum(actual["total_transactions"])).alias(
            "reported_transactions"
        ),
        *(
            F.count_if(condition).alias(name)
            for name, condition in discrepancies.items()
        ),
    )
    totals_match = F.col("table_transactions") == F.col("reported_transactions")
    return counts.withColumn(
        "is_current", totals_match & (F.greatest(*discrepancies) == 0)
    )


def _metrics_match(expected: Column, actual: Column) -> Column:
    a = expected["total_volume_spent"]
    b = actual["total_volume_spent"]
    is_close = is_finite(a) & (
        F.abs(a - b) <= _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.abs(a)
    )
    return (
        (expected["total_transactions"] == actual["total_transactions"])
        & (expected["unique_merchants_visited"] == actual["unique_merchants_visited"])
        & (a.eqNullSafe(b) | is_close.eqNullSafe(True))
    )
