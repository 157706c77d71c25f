"""Tests for the risk report and the jobs that maintain stored reports and datasets."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    seconds_after_noon,
    write_payloads,
    get_parquet_mtimes,
    frame,
    payment,
    make_broker_record,
    collect_sorted_rows,
    values,
)
from txrisk.monitoring import consumers
from txrisk.operators.audit import audit_report
from txrisk.operators.risk import REPORT_KEYS, get_top_spenders, user_risk
from txrisk.plans import backfill, bronze, gold, staging
from txrisk.schema import BROKER_RECORD_SCHEMA, CONSUMER_COMMIT_SCHEMA
from txrisk.sources.scratch import write_and_read
from txrisk.sources.tables import ParquetTable

NAN, INF = float("nan"), float("inf")
HOUR, DAY = 3600, 86_400


def test_risk_report_rounds_half_up_and_keeps_null_users(spark):
    rows = [
        payment("a", amount=1.005),
        payment("b", user_id=None, merchant_id=None, amount=NAN),
    ]
    expected = [("u", 1, 1, 1.01, "USD"), (None, 1, 0, NAN, "USD")]
    assert_same_rows(user_risk(frame(spark, rows)), expected)


def test_top_spenders_rank_nan_first_and_break_ties_by_user(spark):
    amounts = {"e": 1.0, None: 5.0, "d": 5.0, "c": 5.0, "b": INF, "z": NAN}
    rows = [
        payment("t", user_id=user, amount=amount) for user, amount in amounts.items()
    ]
    top_spenders = get_top_spenders(user_risk(frame(spark, rows))).select(
        "spend_rank", "user_id"
    )
    assert collect_sorted_rows(top_spenders) == [
        (1, "z"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (5, None),
    ]


def test_write_report_overwrites_existing_rows(spark, table, tmp_path):
    for user in ("old", "new"):
        table.replace(frame(spark, [payment("t", user_id=user)]))
        report = gold.write_report(spark, table.name, str(tmp_path / "report"))
    assert values(report, "user_id") == ["new"]


def test_failed_write_preserves_previous_report(spark, table, tmp_path, monkeypatch):
    table.replace(frame(spark, [payment("t", user_id="old")]))
    report_dir = str(tmp_path / "report")
    gold.write_report(spark, table.name, report_dir)
    error_expr = F.when(F.col("total_transactions") > 0, F.raise_error("away")).cast(
        "string"
    )
    monkeypatch.setattr(
        gold, "user_risk", lambda df: user_risk(df).withColumn("currency", error_expr)
    )
    with pytest.raises(Exception, match="away"):
        gold.write_report(spark, table.name, report_dir)
    assert collect_sorted_rows(gold.read_report(spark, report_dir)) == [
        ("old", 1, 1, 10.0, "USD")
    ]


def test_write_report_does_not_overwrite_unrelated_data(spark, table, tmp_path):
    table.replace(frame(spark, [payment("t")]))
    raw_dir = write_payloads(tmp_path / "raw", [payment("t")])
    mtimes_before = get_parquet_mtimes(tmp_path)
    for wrong_path in (raw_dir, str(tmp_path)):
        with pytest.raises(FileExistsError):
            gold.write_report(spark, table.name, wrong_path)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_audit_flags_only_missing_extra_and_mismatched_groups(spark):
    matching_rows = [payment("a", user_id=None, amount=NAN), payment("b", amount=INF)]

    def make_eur_payments(**amounts) -> list[dict]:
        return [
            payment(u, user_id=u, amount=a, currency="EUR") for u, a in amounts.items()
        ]

    report = user_risk(
        frame(
            spark, matching_rows + make_eur_payments(gone=1.0, raised=1.0, endless=1.0)
        )
    )
    payments = frame(
        spark, matching_rows + make_eur_payments(new=1.0, raised=1.02, endless=INF)
    )
    expected = [("EUR", 3, 3, 1, 1, 2, False), ("USD", 2, 2, 0, 0, 0, True)]
    assert collect_sorted_rows(audit_report(report, payments)) == expected


def test_refresh_writes_only_affected_groups_and_is_idempotent(
    spark, tmp_path, either_size
):
    stored_rows = [
        payment("a"),
        payment("b", user_id="idle"),
        payment("c", user_id=None),
    ]
    new_rows = [payment("d"), payment("e", user_id=None, merchant_id="n")]
    ignored_rows = [payment("a", amount=99.0), payment("f", currency="CHF")]
    report = ParquetTable(spark, str(tmp_path), REPORT_KEYS)
    report.replace(user_risk(frame(spark, stored_rows)))
    mtimes_before = get_parquet_mtimes(tmp_path)

    for _ in range(2):
        gold.refresh_report(
            report, frame(spark, stored_rows), frame(spark, new_rows + ignored_rows)
        )
        assert_same_rows(report.read(), user_risk(frame(spark, stored_rows + new_rows)))
    written_df = spark.read.parquet(
        *map(str, get_parquet_mtimes(tmp_path).keys() - mtimes_before.keys())
    )
    assert "idle" not in values(written_df, "user_id")


def test_backfill_rewrites_only_changed_date_partitions(spark, tmp_path):
    stored_rows = [
        payment("moved", 0),
        payment("resent", DAY),
        payment("stays", 2 * DAY),
    ]
    batch = [payment("moved", 2 * DAY, amount=5.0), payment("resent", DAY)]
    report_dir = tmp_path / "report"
    backfill.write_volume_report(frame(spark, stored_rows), str(report_dir))
    mtimes_before = get_parquet_mtimes(report_dir / "event_date=2026-03-03")

    for changed_days in ([date(2026, 3, 2), date(2026, 3, 4)], []):
        assert (
            backfill.backfill_volume_report(frame(spark, batch), str(report_dir))
            == changed_days
        )
        restated_df = backfill.read_volume_report(spark, str(report_dir))
        assert collect_sorted_rows(restated_df) == [
            (seconds_after_noon(DAY), "USD", 1, 10.0),
            (seconds_after_noon(2 * DAY), "USD", 2, 15.0),
        ]
    assert (
        mtimes_before
        and get_parquet_mtimes(report_dir / "event_date=2026-03-03") == mtimes_before
    )


def test_batch_publishing_is_all_or_nothing_and_idempotent(spark, tmp_path):
    published, quarantined = (
        ParquetTable(spark, str(tmp_path / name), staging.PUBLISHED_KEYS)
        for name in "ph"
    )
    rows = [
        make_broker_record(0, payment("sound")),
        make_broker_record(1, payment("companion"), HOUR),
        make_broker_record(2, payment("offender", currency="CHF"), HOUR),
        make_broker_record(3, payment("latest"), 2 * HOUR),
    ]
    records = frame(spark, rows, BROKER_RECORD_SCHEMA)
    staging.publish_hourly_batches(
        records, published, quarantined, complete_until=seconds_after_noon(2.5 * HOUR)
    )
    assert values(published.read(), "transaction_id") == ["sound"]

    counts = staging.publish_hourly_batches(records, published, quarantined)
    assert values(published.read(), "transaction_id") == ["latest", "sound"]
    assert values(quarantined.read(), "transaction_id") == ["companion", "offender"]
    assert values(counts, "published_rows") == [0, 1, 1]


def test_compaction_preserves_duplicates_and_source_files(spark, tmp_path):
    for _ in range(6):
        raw_dir = write_payloads(tmp_path / "raw", [payment("a"), None, ""])
    mtimes_before = get_parquet_mtimes(raw_dir)
    bronze.compact_raw(spark, raw_dir, str(tmp_path / "compacted"))
    assert (
        len(get_parquet_mtimes(tmp_path / "compacted")) == 1
        and get_parquet_mtimes(raw_dir) == mtimes_before
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "compacted")), spark.read.parquet(raw_dir)
    )
    with pytest.raises(FileExistsError):
        bronze.compact_raw(spark, raw_dir, str(tmp_path / "compacted"))


def test_compaction_is_not_committed_when_rows_are_lost(spark, tmp_path, monkeypatch):
    def write_one_row(df, path):
        return write_and_read(df.limit(1), path)

    monkeypatch.setattr(bronze, "write_and_read", write_one_row)
    raw_dir = write_payloads(tmp_path / "raw", [payment("a"), payment("b")])
    with pytest.raises(bronze.CompactionMismatch):
        bronze.compact_raw(spark, raw_dir, str(tmp_path / "compacted"))
    assert not (tmp_path / "compacted").exists()


def test_resuming_from_saved_offsets_does_not_redeliver_records(spark, tmp_path):
    records = frame(
        spark,
        [make_broker_record(offset, b"abc") for offset in (3, 5, 9)],
        BROKER_RECORD_SCHEMA,
    )
    consumer = {
        "consumer_group": "audit",
        "topic": "live_transactions",
        "partition_id": 0,
    }
    rewound_commits = [
        {
            **consumer,
            "committed_offset": 9 - 5 * n,
            "committed_at": seconds_after_noon(n),
        }
        for n in range(2)
    ]
    offsets = consumers.get_resume_offsets(
        frame(spark, rewound_commits, CONSUMER_COMMIT_SCHEMA)
    )

    for run, expected in enumerate([(4, 2, 6, 10), (10, 0, 0, 10)]):
        output_dirs = str(tmp_path / f"backlog{run}"), str(tmp_path / f"positions{run}")
        replay_summary = consumers.replay_backlog(offsets, records, *output_dirs)
        assert collect_sorted_rows(replay_summary) == [(*consumer.values(), *expected)]
        offsets = consumers.get_offsets_after_replay(replay_summary)


def test_volume_report_is_rebuilt_after_failed_initial_write(
    spark, table, tmp_path, monkeypatch
):
    table.replace(frame(spark, [payment("a")]))
    report_dir = str(tmp_path / "volume")
    failing_df = table.read().withColumn(
        "currency", F.raise_error("away").cast("string")
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="away"):
        patch.setattr(backfill, "_by_day", lambda report: failing_df.write)
        backfill.write_volume_report(table.read(), report_dir)

    backfill.restate_and_merge(
        table, frame(spark, [payment("next day", DAY)]), report_dir
    )
    assert values(
        backfill.read_volume_report(spark, report_dir), "transaction_count"
    ) == [1, 1]
