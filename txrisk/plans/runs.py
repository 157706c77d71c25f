"""End-to-end pipeline runs for a scheduler: cleanse, quality gate and report, in that order."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from txrisk.plans.bronze import read_raw
from txrisk.plans.gate import check_table
from txrisk.plans.gold import write_report
from txrisk.plans.silver import full_refresh, quarantine_violations
from txrisk.sources.tables import Table
from txrisk.sources.topics import Topic
from txrisk.streaming.landing import land_records
from txrisk.streaming.runner import StreamRun

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class StageOutcome:
    stage: str
    status: str
    rows_read: int = 0
    rows_written: int = 0
    violations: int = 0


class RunHalted(RuntimeError):
    """Raised when a run stops before writing its report. ``outcomes`` has one entry per stage."""

    def __init__(self, outcomes: list[StageOutcome]):
        failed = next(outcome for outcome in outcomes if outcome.status == FAILED)
        super().__init__(f"the run halted at stage '{failed.stage}'")
        self.outcomes = outcomes


class GateHalted(RunHalted):
    """Raised when a run stops on a quality gate failure rather than an execution error."""


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum retries and delay between attempts for a stage that raises an exception."""

    times: int = 1
    delay_seconds: float = 0.0

    def call(self, stage: Callable[[], StageOutcome]) -> StageOutcome:
        for _ in range(self.times):
            try:
                return stage()
            except Exception:
                log.exception(
                    "a stage failed; next attempt in %g s", self.delay_seconds
                )
                time.sleep(self.delay_seconds)
        return stage()


def run_batch(
    spark: SparkSession,
    raw_folder: str,
    table: Table,
    report_folder: str,
    quarantine_folder: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> list[StageOutcome]:
    """Rebuild the Silver table and overwrite the report if the table passes the quality gate.

    If ``quarantine_folder`` is set, failing rows are moved there and the table is revalidated.
    Raises ``RunHalted`` if the report is not written, leaving the previous report in place. Only
    exceptions are retried, since the gate result is deterministic for a given table.
    """

    def run_cleanse() -> StageOutcome:
        counts = full_refresh(read_raw(spark, raw_folder), table)
        return StageOutcome("cleanse", SUCCEEDED, counts.loaded, counts.retained)

    def run_gate() -> StageOutcome:
        verdict = check_table(spark, table.name)
        if quarantine_folder and not verdict.passed:
            quarantine_violations(table, quarantine_folder)
            verdict = check_table(spark, table.name)
        status = SUCCEEDED if verdict.passed else FAILED
        return StageOutcome(
            "gate", status, verdict.total_records, 0, verdict.violations
        )

    def run_report() -> StageOutcome:
        rows_written = write_report(spark, table.name, report_folder).count()
        return StageOutcome(
            "report", SUCCEEDED, outcomes["gate"].rows_read, rows_written
        )

    stages = {"cleanse": run_cleanse, "gate": run_gate, "report": run_report}
    outcomes = {name: StageOutcome(name, SKIPPED) for name in stages}
    for name, stage in stages.items():
        try:
            outcomes[name] = retry.call(stage)
        except Exception as error:
            outcomes[name] = StageOutcome(name, FAILED)
            raise RunHalted(list(outcomes.values())) from error
        log.info("%s", outcomes[name])
        if outcomes[name].status == FAILED:
            raise GateHalted(list(outcomes.values()))
    return list(outcomes.values())


def run_from_topic(
    spark: SparkSession,
    topic: Topic,
    raw_folder: str,
    checkpoint: str,
    table: Table,
    report_folder: str,
    quarantine_folder: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> list[StageOutcome]:
    """Ingest new topic records since the checkpoint, then run the batch pipeline."""
    land_records(
        topic.stream(spark), raw_folder, StreamRun(checkpoint)
    ).awaitTermination()
    return run_batch(spark, raw_folder, table, report_folder, quarantine_folder, retry)
