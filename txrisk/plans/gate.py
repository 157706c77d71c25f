"""Data quality gate that determines whether reporting can proceed."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from txrisk.operators.quality import GATE_RULES, compute_gate_counts

log = logging.getLogger(__name__)


class UnreadableTable(RuntimeError):
    """Raised when the table to check is missing or unreadable, which never counts as a pass."""


@dataclass(frozen=True)
class GateVerdict:
    table_name: str
    total_records: int
    failed_amounts: int
    failed_currencies: int
    failed_ids: int
    passed: bool

    @property
    def violations(self) -> int:
        return sum(getattr(self, rule.counter) for rule in GATE_RULES)


def check_table(spark: SparkSession, table_name: str) -> GateVerdict:
    """Count each rule's violations in one scan of three columns. An empty table passes."""
    try:
        counts = compute_gate_counts(spark.table(table_name)).first()
    except Exception as error:
        raise UnreadableTable(f"cannot read table {table_name}") from error

    verdict = GateVerdict(table_name, **counts.asDict())
    for rule in GATE_RULES:
        log.info(
            "%s: %d of %d rows", rule.name, counts[rule.counter], verdict.total_records
        )
    if verdict.passed:
        log.info("%s passed the gate", table_name)
    else:
        log.error(
            "%s failed the gate with %d violations", table_name, verdict.violations
        )
    return verdict
