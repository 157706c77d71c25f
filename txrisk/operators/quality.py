"""Validation rules for the data quality gate."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schema import KNOWN_CURRENCIES


@dataclass(frozen=True)
class QualityRule:
    """A row-level check and the report column that counts its violations."""

    name: str
    counter: str
    violation: Callable[[], Column]

    def is_broken(self) -> Column:
        """Return true for a violation. A null result, e.g. for a null amount or currency, passes."""
        return F.coalesce(self.violation(), F.lit(False))


GATE_RULES = (
    QualityRule("positive_amount", "failed_amounts", lambda: F.col("amount") <= 0),
    QualityRule(
        "known_currency",
        "failed_currencies",
        lambda: ~F.col("currency").isin(*KNOWN_CURRENCIES),
    ),
    QualityRule("id_present", "failed_ids", lambda: F.col("transaction_id").isNull()),
)


def violates_gate_rules() -> Column:
    """Return true if the row violates any rule. Never null."""
    return F.greatest(*(rule.is_broken() for rule in GATE_RULES))


def total_violations() -> Column:
    """Sum the violation counts in a row returned by ``compute_gate_counts``."""
    return sum((F.col(rule.counter) for rule in GATE_RULES), F.lit(0))


def compute_gate_counts(
    transactions: DataFrame,
    group_cols: Sequence[str | Column] = (),
    *other_aggregates: Column
) -> DataFrame:
    """Compute ``total_records``, per-rule violation counts and the ``passed`` flag in one pass."""
    violation_counts = (
        F.count_if(rule.is_broken()).alias(rule.counter) for rule in GATE_RULES
    )
    counts = transactions.groupBy(*group_cols).agg(
        F.count("*").alias("total_records"), *other_aggregates, *violation_counts
    )
    return counts.withColumn("passed", total_violations() == 0)


def violations(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and violated rule, with ``rule_name`` as the first column."""
    rule_names = F.array(*(F.when(rule.is_broken(), rule.name) for rule in GATE_RULES))
    invalid_df = transactions.filter(violates_gate_rules())
    return invalid_df.select(F.explode(rule_names).alias("rule_name"), "*").dropna(
        subset="rule_name"
    )


def with_repaired_currency(invalid_df: DataFrame) -> DataFrame:
    """Add the normalized code as ``repaired_currency`` and the revalidation result as ``outcome``.

    Only case and surrounding spaces are corrected. Guessing at anything else could book a payment
    in the wrong currency.
    """
    normalized_code = F.upper(F.trim("currency"))
    repaired = F.when(normalized_code.isin(*KNOWN_CURRENCIES), normalized_code)
    outcome = (
        F.when(F.col("transaction_id").isNull(), "no_id")
        .when(F.col("amount") <= 0, "bad_amount")
        .when(repaired.isNull(), "unknown_currency")
        .otherwise("readmitted")
    )
    return invalid_df.withColumns({"repaired_currency": repaired, "outcome": outcome})
