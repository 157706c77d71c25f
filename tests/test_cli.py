"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

import inspect
import shlex
import shutil

import pytest

from tests.support import (
    seconds_after_noon,
    write_parquet_file,
    write_payloads,
    write_broker_records,
    frame,
    payment,
    make_broker_record,
    collect_sorted_rows,
    values,
)
from txrisk.cli import COMMANDS, build_parser, main
from txrisk.schema import ERASURE_REQUEST_SCHEMA, FRAUD_REVIEW_SCHEMA
from txrisk.sources.files import Location
from txrisk.sources.scratch import new_folder

TABLE = "--table {table} --warehouse {tmp}/warehouse"
TOPIC = "--topic-folder {tmp}/topic"
PAYMENTS = "--payments {tmp}/payments"


@pytest.fixture
def txrisk(spark, tmp_path, table, data_root):
    """Return a function that runs a CLI command and returns its exit code."""
    placeholders = {"tmp": tmp_path, "table": table.name, "data": data_root / "sf0.001"}
    return lambda *args: main(shlex.split(" ".join(args).format(**placeholders)), spark)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda subdir: spark.read.parquet(str(tmp_path / subdir))


def test_every_command_has_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            build_parser().parse_args([command.name, "--help"])
        assert (
            exc_info.value.code == 0
            and command.job.__doc__[:30] in capsys.readouterr().out
        )


def test_pipeline_runs_step_by_step_from_events_to_report(
    txrisk, stored, tmp_path, capsys
):
    write_parquet_file(
        tmp_path / "events", [payment("a"), payment("a"), payment("b"), payment(None)]
    )
    assert txrisk("publish --events {tmp}/events --rejects {tmp}/rejects", TOPIC) == 0
    assert (
        txrisk(
            "land --raw {tmp}/raw --checkpoint {tmp}/checkpoint --keep-position", TOPIC
        )
        == 0
    )
    assert txrisk("compact --raw {tmp}/raw --target {tmp}/compacted") == 0
    assert txrisk("cleanse --raw {tmp}/compacted", TABLE) == 0
    assert txrisk("gate", TABLE) == 0
    assert txrisk("report --report {tmp}/report", TABLE) == 0
    assert collect_sorted_rows(stored("report")) == [("u", 2, 1, 20.0, "USD")]
    assert values(stored("rejects"), "faulty_fields") == ["transaction_id"]
    assert "spend_rank" in capsys.readouterr().out


def test_quality_gate_exits_with_1_until_violations_are_quarantined(
    txrisk, stored, tmp_path
):
    records = [
        make_broker_record(0, payment("a")),
        make_broker_record(1, payment("b", currency="usd")),
    ]
    write_broker_records(tmp_path / "topic", records)
    path_args = "--raw {tmp}/raw --report {tmp}/report"
    assert txrisk("gate", TABLE) == 1
    assert (
        txrisk("land-and-run --checkpoint {tmp}/checkpoint", TOPIC, TABLE, path_args)
        == 1
    )
    assert txrisk("gate --violations {tmp}/violations", TABLE) == 1
    log_args = "--verdicts {tmp}/log --run-number 1"
    assert txrisk("gated-report --report {tmp}/report", log_args, TABLE) == 1
    assert values(stored("violations"), "transaction_id") == ["b"]
    assert not (tmp_path / "report").exists()

    assert txrisk("run --quarantine {tmp}/quarantine", TABLE, path_args) == 0
    assert txrisk("audit-report --report {tmp}/report", TABLE) == 0
    assert txrisk("readmit --quarantine {tmp}/quarantine", TABLE) == 0
    assert txrisk("audit-report --report {tmp}/report", TABLE) == 1
    assert txrisk("report --hourly --report {tmp}/hourly", TABLE) == 0
    assert values(stored("report"), "total_transactions") == [1]
    assert values(stored("hourly"), "total_transactions") == [2]


def test_cleanse_commands_report_dropped_rows(txrisk, stored, tmp_path, capsys):
    write_payloads(tmp_path / "raw", [payment("a"), payment("a")])
    assert txrisk("cleanse --raw {tmp}/raw --dropped {tmp}/dropped", TABLE) == 0
    assert txrisk("cleanse-and-count --raw {tmp}/raw", TABLE) == 0
    assert values(stored("dropped"), "reason") == ["duplicate"]
    assert "duplicate_rows" in capsys.readouterr().out

    table_dir = next((tmp_path / "warehouse" / "db").iterdir())
    assert txrisk(f"expired --keep 1 --table-folder {table_dir}") == 0
    assert len(capsys.readouterr().out.split()) == 1


def test_batches_are_applied_incrementally(spark, txrisk, stored, table, tmp_path):
    table.replace(frame(spark, [payment("a")]))
    for txn_id in "bcde":
        write_payloads(tmp_path / txn_id, [payment(txn_id)])
    for batch in "bbc":
        assert (
            txrisk(
                "extend-report --report-table {table}_risk --raw {tmp}/" + batch, TABLE
            )
            == 0
        )
    assert collect_sorted_rows(spark.table(f"{table.name}_risk")) == [
        ("u", 3, 1, 30.0, "USD")
    ]

    assert txrisk("backfill --raw {tmp}/d --report {tmp}/volume", TABLE) == 0
    assert txrisk("merge --raw {tmp}/e", TABLE) == 0
    assert txrisk("diff --old 1 --output {tmp}/changes", TABLE) == 0
    assert values(stored("volume"), "transaction_count") == [4]
    assert values(stored("changes"), "transaction_id") == list("bcde")


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        (f"stream-cleanse {TOPIC}", 2),
        (f"stream-quality --topic live_transactions,other {TOPIC}", 2),
        (f"stream-throughput --horizon '1 hour' {TOPIC}", 4),
        (f"stream-archive --output {{tmp}}/output {TOPIC}", 2),
        (f"stream-volume --untimely {{tmp}}/untimely {TOPIC}", 1),
        (f"stream-report {PAYMENTS}", 1),
        (f"stream-velocity --min-payments 2 --horizon '1 day' {PAYMENTS}", 2),
        (f"stream-card-testing --min-users 1 {PAYMENTS}", 1),
        (f"stream-labels --reviews {{tmp}}/reviews {PAYMENTS}", 1),
        (f"stream-sessions --table-folder {{tmp}}/sessions {PAYMENTS}", 1),
        (f"stream-double-charges --output {{tmp}}/output {PAYMENTS}", 1),
        (f"stream-ids --output {{tmp}}/output {TOPIC}", 2),
        (
            f"stream-order --output {{tmp}}/output --progress {{tmp}}/progress {TOPIC}",
            1,
        ),
        (
            "stream-publish --events {tmp}/payments --topic-folder {tmp}/output --rejects {tmp}/r",
            2,
        ),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_stream_commands(spark, txrisk, stored, table, tmp_path, command, rows):
    events = [payment("a", 2), payment("b", 1)]
    write_parquet_file(tmp_path / "payments", events)
    review = {
        "review_id": 1,
        "transaction_id": "a",
        "is_fraud": True,
        "reviewed_at": seconds_after_noon(9),
    }
    write_parquet_file(tmp_path / "reviews", [review], FRAUD_REVIEW_SCHEMA)
    records = [
        make_broker_record(offset, event, 9) for offset, event in enumerate(events)
    ]
    write_broker_records(
        tmp_path / "topic", [*records, make_broker_record(0, None, topic="other")]
    )

    stream_args = "--checkpoint {tmp}/checkpoint --state-partitions 1"
    if "{tmp}/output" in command:
        assert txrisk(command, stream_args) == 0 and stored("output").count() == rows
    elif "{tmp}/sessions" in command:
        assert (
            txrisk(command, stream_args) == 0
            and stored("sessions/data/*").count() == rows
        )
    else:
        assert (
            txrisk(command, stream_args, TABLE) == 0
            and spark.table(table.name).count() == rows
        )


def test_model_and_summary_commands(spark, txrisk, stored, table, data_root):
    table.replace(spark.read.parquet(str(data_root / "sf0.001" / "payments.parquet")))
    assert (
        txrisk(
            "train --reviews {data}/fraud_reviews.parquet --model {tmp}/model", TABLE
        )
        == 0
    )
    assert txrisk("summarize-ids --summary {tmp}/ids", TABLE) == 0
    assert txrisk("summarize-payers --summary {tmp}/payers", TABLE) == 0

    topic_args = "--topic-folder {data}/broker_records.parquet"
    downstream_commands = {
        "score": ["--model {tmp}/model", TABLE],
        "explain": ["--model {tmp}/model", TABLE],
        "drift": ["--model {tmp}/model --cutoff 2026-02-15T00:00:00Z", TABLE],
        "forecast": ["--start 2026-02-22T00:00:00Z", TABLE],
        "screen-ids": ["--raw {data}/bronze_payloads.parquet --summary {tmp}/ids"],
        "weekly-payers": ["--summary {tmp}/payers"],
        "stream-score": ["--model {tmp}/model --checkpoint {tmp}/scoring", topic_args],
        "stream-screen": ["--checkpoint {tmp}/screening", topic_args, TABLE],
    }
    for name, options in downstream_commands.items():
        assert txrisk(name, *options, "--output {tmp}/" + name) == 0
        assert not stored(name).isEmpty()


def test_broker_log_commands(txrisk, stored):
    records_args = "--records {data}/broker_records.parquet"
    assert (
        txrisk(
            "stage --held-back {table}_held --output {tmp}/batches", records_args, TABLE
        )
        == 0
    )
    path_args = "--backlog {tmp}/backlog --positions {tmp}/positions"
    assert (
        txrisk(
            "replay-backlog --commits {data}/consumer_commits.parquet",
            records_args,
            path_args,
        )
        == 0
    )
    assert txrisk("query partition_health --data {data} --output {tmp}/health") == 0
    assert not any(
        stored(name).isEmpty() for name in ("batches", "positions", "health")
    )


def test_erasure_fails_until_superseded_directories_are_deleted(
    spark, txrisk, table, tmp_path, capsys
):
    events = [payment("a"), payment("b", user_id="leaver")]
    table.replace(frame(spark, events))
    write_payloads(tmp_path / "raw", events)
    write_parquet_file(
        tmp_path / "asked",
        [{"request_id": 1, "user_id": "leaver"}],
        ERASURE_REQUEST_SCHEMA,
    )
    for command in ("purge-raw --raw {tmp}/raw", f"erase {TABLE}"):
        assert txrisk(command, "--requests {tmp}/asked") == 1
        (superseded_dir,) = capsys.readouterr().out.split()
        shutil.rmtree(superseded_dir.removeprefix("file:"))
        assert txrisk(command, "--requests {tmp}/asked") == 0
    assert values(spark.table(f"{table.name}_user_risk"), "user_id") == ["u"]


def test_replay_and_reconcile_commands(spark, txrisk, stored, table):
    table.replace(frame(spark, [payment("a")]))
    assert txrisk("replay-payments --run-number 1", TOPIC, TABLE) == 0
    path_args = (
        "--adjustments {data}/payment_adjustments.parquet --exceptions {tmp}/unmatched"
    )
    assert txrisk("reconcile", path_args, TABLE) == 0
    assert (
        values(stored("topic"), "record_offset") == [0]
        and not stored("unmatched").isEmpty()
    )


def test_command_cleans_up_only_its_own_scratch_data(spark, txrisk, stored, table):
    table.replace(frame(spark, [payment("a"), payment("b", user_id="v")]))
    other_job_dir = new_folder(spark, "other")
    Location(spark, other_job_dir).make_folder()
    scratch_root = Location(spark, other_job_dir.rpartition("/")[0])
    entries_before = set(scratch_root.visible_names())

    assert txrisk("analyze account_rings --output {tmp}/rings", TABLE) == 0
    assert set(scratch_root.visible_names()) == entries_before
    assert collect_sorted_rows(stored("rings")) == [("u", "u", 2), ("v", "u", 2)]


@pytest.mark.parametrize(
    ("command", "advice"),
    [
        ("merchant_fraud_rates", "needs --reviews"),
        ("daily_top_spenders --set size=2", "count (int)"),
        ("daily_top_spenders --set count=many", "count (int)"),
    ],
)
def test_analyze_reports_missing_or_invalid_arguments(
    spark, txrisk, table, caplog, command, advice
):
    table.replace(frame(spark, [payment("a")]))
    assert txrisk("analyze", command, TABLE) == 1 and advice in caplog.text
