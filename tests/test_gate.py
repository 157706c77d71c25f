"""Tests for the data quality gate and the pipeline runs it can halt."""

import logging

import pytest

from tests.support import (
    write_payloads,
    write_broker_records,
    get_parquet_mtimes,
    frame,
    payment,
    make_broker_record,
    collect_sorted_rows,
)
from txrisk.plans import gold, runs
from txrisk.plans.gate import UnreadableTable, check_table
from txrisk.sources.topics import FolderTopic


@pytest.mark.parametrize(
    ("row", "failures"),
    [
        (payment("t"), (0, 0, 0)),
        (payment("", amount=float("nan")), (0, 0, 0)),
        (payment("t", amount=None, currency=None), (0, 0, 0)),
        (payment("t", amount=0.0), (1, 0, 0)),
        (payment("t", currency="usd"), (0, 1, 0)),
        (payment(None), (0, 0, 1)),
        (payment(None, amount=-1.0, currency=""), (1, 1, 1)),
    ],
)
def test_counts_failures_per_rule(spark, table, row, failures):
    table.replace(frame(spark, [row]))
    result = check_table(spark, table.name)
    assert (
        result.failed_amounts,
        result.failed_currencies,
        result.failed_ids,
    ) == failures
    assert result.passed == (sum(failures) == 0)


def test_empty_table_passes_and_each_rule_is_logged(spark, table, caplog):
    table.replace(frame(spark, []))
    with caplog.at_level(logging.INFO, "txrisk"):
        assert check_table(spark, table.name).passed
    assert all(
        rule in caplog.text
        for rule in ("positive_amount", "known_currency", "id_present")
    )


def test_missing_table_raises(spark, table):
    with pytest.raises(UnreadableTable):
        check_table(spark, table.name)


def test_failed_gate_preserves_previous_report(spark, table, tmp_path):
    report_path = str(tmp_path / "report")
    gate_log_path = str(tmp_path / "verdicts")
    table.replace(frame(spark, [payment("a")]))
    gold.publish_if_gate_passes(
        spark, table.name, report_path, gate_log_path, run_number=1
    )
    mtimes_before = get_parquet_mtimes(report_path)

    table.replace(frame(spark, [payment("b", currency="CHF")]))
    gold.publish_if_gate_passes(
        spark, table.name, report_path, gate_log_path, run_number=2
    )
    assert mtimes_before and get_parquet_mtimes(report_path) == mtimes_before
    gate_log_df = spark.read.parquet(gate_log_path).select(
        "run_number", "passed", "failed_currencies"
    )
    assert collect_sorted_rows(gate_log_df) == [(1, True, 0), (2, False, 1)]


def test_halted_run_overwrites_table_but_not_report(spark, table, tmp_path):
    raw_path = write_payloads(tmp_path / "raw", [payment("a")])
    report_path = str(tmp_path / "report")
    runs.run_batch(spark, raw_path, table, report_path)
    write_payloads(tmp_path / "raw", [payment("b", currency="CHF")])
    with pytest.raises(runs.GateHalted) as exc_info:
        runs.run_batch(spark, raw_path, table, report_path)
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "succeeded",
        "failed",
        "skipped",
    ]
    assert spark.table(table.name).count() == 2
    assert collect_sorted_rows(gold.read_report(spark, report_path)) == [
        ("u", 1, 1, 10.0, "USD")
    ]


def test_retries_only_the_failed_stage(spark, table, tmp_path, monkeypatch):
    pending_errors = [OSError("storage is away")]

    def flaky_write_report(*args):
        if pending_errors:
            raise pending_errors.pop()
        return gold.write_report(*args)

    monkeypatch.setattr(runs, "write_report", flaky_write_report)
    raw_path = write_payloads(tmp_path / "raw", [payment("a")])
    outcomes = runs.run_batch(spark, raw_path, table, str(tmp_path / "report"))
    assert {outcome.status for outcome in outcomes} == {"succeeded"}
    assert not pending_errors and table.latest_version() == 1


def test_cleansing_error_halts_run(spark, table, tmp_path):
    with pytest.raises(runs.RunHalted) as exc_info:
        runs.run_batch(
            spark, str(tmp_path / "missing"), table, str(tmp_path / "report")
        )
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "failed",
        "skipped",
        "skipped",
    ]


def test_rerun_from_topic_does_not_ingest_duplicates(spark, table, tmp_path):
    raw_path, checkpoint_path, report_path = (
        str(tmp_path / name) for name in ("raw", "checkpoint", "report")
    )
    for offset, merchant in enumerate(["m", "n"]):
        event = payment(merchant, merchant_id=merchant)
        topic = FolderTopic(
            write_broker_records(
                tmp_path / "topic", [make_broker_record(offset, event)]
            )
        )
        runs.run_from_topic(spark, topic, raw_path, checkpoint_path, table, report_path)
    assert spark.read.parquet(raw_path).count() == 2
    assert collect_sorted_rows(gold.read_report(spark, report_path)) == [
        ("u", 2, 2, 20.0, "USD")
    ]
