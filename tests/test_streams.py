"""Tests for streaming jobs across restarts.

Each job is stopped after every input file. The last batch's commit is then deleted to simulate a
crash just before the commit, so the next run also replays that batch.
"""

from collections.abc import Callable
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    seconds_after_noon,
    write_parquet_file,
    write_payloads,
    get_parquet_mtimes,
    frame,
    payment,
    make_broker_record,
    collect_sorted_rows,
    values,
)
from txrisk.operators.risk import REPORT_KEYS
from txrisk.operators.volume import HOURLY_VOLUME_KEYS
from txrisk.plans.bronze import read_raw
from txrisk.schema import BROKER_RECORD_SCHEMA, FRAUD_REVIEW_SCHEMA, TRANSACTION_SCHEMA
from txrisk.sources.tables import ParquetTable
from txrisk.sources.topics import stream_parquet
from txrisk.streaming import (
    alerts,
    labels,
    landing,
    live_tables,
    ordering,
    screening,
    sessions,
)
from txrisk.streaming.batch_folders import read_batches, write_batch
from txrisk.streaming.queries import stream_out_of_order
from txrisk.streaming.retention import RetentionHorizon
from txrisk.streaming.runner import StreamRun, await_all

MINUTE, HOUR, DAY = 60, 3600, 86_400


class StreamHarness:
    """Runs a streaming job with a file source, an output directory and a checkpoint."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.output = str(folder / "output")
        self.run = StreamRun(str(folder / "checkpoint"), state_partitions=2)

    def table(self, keys) -> ParquetTable:
        return ParquetTable(self.spark, str(self.folder / "table"), keys)

    def horizon(self, duration: str | None) -> RetentionHorizon | None:
        return duration and RetentionHorizon(duration, str(self.folder / "late"))

    def set_aside(self) -> list[tuple]:
        schema = "transaction_id string, reason string"
        return collect_sorted_rows(
            read_batches(self.spark, str(self.folder / "late"), schema)
        )

    def play(self, start_query: Callable, *batches: list[dict]) -> None:
        schema = (
            BROKER_RECORD_SCHEMA if "topic" in batches[0][0] else TRANSACTION_SCHEMA
        )
        for rows in batches:
            self._withdraw_last_commits()
            input_dir = write_parquet_file(self.folder / "feed", rows, schema)
            queries = start_query(stream_parquet(self.spark, input_dir, schema))
            await_all(*(queries if isinstance(queries, list) else [queries]))

    def _withdraw_last_commits(self) -> None:
        for commits_dir in Path(self.run.checkpoint).rglob("commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            for file in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                file.unlink(missing_ok=True)


@pytest.fixture
def drill(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_landing_is_exactly_once_and_ignores_uncommitted_files(spark, drill):
    drill.play(
        lambda records: landing.land_records(records, drill.output, drill.run),
        [make_broker_record(0, b"same"), make_broker_record(1, None)],
        [make_broker_record(2, b"same"), make_broker_record(3, b"")],
    )
    write_payloads(Path(drill.output), ["left by a write that never committed"])
    assert values(read_raw(spark, drill.output), "json_payload") == [
        None,
        "",
        "same",
        "same",
    ]


def test_deduplicates_ids_across_restarts(spark, drill):
    drill.play(
        lambda records: live_tables.append_new_transactions(
            records, drill.output, drill.run
        ),
        [
            make_broker_record(0, payment("a")),
            make_broker_record(1, payment("a")),
            make_broker_record(2, payment(None)),
        ],
        [
            make_broker_record(3, payment("a", 400 * DAY, amount=1.0)),
            make_broker_record(4, payment("")),
        ],
    )
    output_df = spark.read.parquet(drill.output).select("transaction_id", "amount")
    assert collect_sorted_rows(output_df) == [("", 10.0), ("a", 10.0)]


def test_deduplication_state_expires_after_retention_horizon(spark, drill):
    horizon = drill.horizon("1 hour")
    drill.play(
        lambda records: live_tables.append_new_transactions(
            records, drill.output, drill.run, horizon
        ),
        [make_broker_record(0, payment("a"))],
        [
            make_broker_record(1, payment("a"), 30 * MINUTE),
            make_broker_record(2, payment("b"), DAY),
        ],
        [
            make_broker_record(3, payment("a"), DAY),
            make_broker_record(4, payment("b"), DAY + MINUTE),
        ],
    )
    assert values(spark.read.parquet(drill.output), "transaction_id") == ["a", "a", "b"]


def test_duplicates_that_sort_first_replace_or_delete_stored_rows(spark, drill, table):
    first_batch = [
        payment("replaced", 5),
        payment("removed", 5),
        payment("stays out", 5, amount=0.0),
    ]
    second_batch = [payment("replaced", amount=1.0), payment("removed", currency=None)]
    drill.play(
        lambda records: live_tables.maintain_cleansed_table(records, table, drill.run),
        [make_broker_record(0, event) for event in first_batch],
        [
            make_broker_record(1, event)
            for event in [*second_batch, payment("stays out", 9)]
        ],
    )
    stored_df = spark.table(table.name).select("transaction_id", "amount")
    assert collect_sorted_rows(stored_df) == [("replaced", 1.0)]


def test_risk_report_counts_distinct_merchants_and_rounds_only_totals(drill):
    report = drill.table(REPORT_KEYS)
    drill.play(
        lambda payments: live_tables.maintain_risk_report(payments, report, drill.run),
        [payment("a", amount=0.004), payment("b", user_id=None, merchant_id=None)],
        [payment("c", amount=0.004), payment("d", user_id=None)],
    )
    assert collect_sorted_rows(report.read()) == [
        ("u", 2, 1, 0.01, "USD"),
        (None, 2, 1, 20.0, "USD"),
    ]


@pytest.mark.parametrize("horizon", [None, "3 hours"])
def test_hourly_volume_deduplicates_and_quarantines_late_and_future_events(
    spark, drill, horizon
):
    report, horizon = drill.table(HOURLY_VOLUME_KEYS), drill.horizon(horizon)
    drill.play(
        lambda records: live_tables.maintain_hourly_volume(
            records, report, drill.output, drill.run, horizon
        ),
        [
            make_broker_record(0, payment("a")),
            make_broker_record(1, payment("ahead", 5 * MINUTE + 1)),
        ],
        [
            make_broker_record(2, payment("a")),
            make_broker_record(3, payment("b"), HOUR),
        ],
        [make_broker_record(4, payment("late"), HOUR + 1)],
    )
    assert collect_sorted_rows(report.read()) == [
        (seconds_after_noon(0), "USD", 2, 20.0)
    ]
    assert values(spark.read.parquet(drill.output), "transaction_id") == [
        "ahead",
        "late",
    ]


def test_late_invalid_record_updates_quality_window(drill):
    quality_table = drill.table(live_tables.QUALITY_WINDOW_KEYS)
    drill.play(
        lambda records: live_tables.maintain_quality_windows(
            records, quality_table, drill.run
        ),
        [make_broker_record(0, payment("a")), make_broker_record(1, payment("b"), DAY)],
        [make_broker_record(2, None)],
    )
    counts = quality_table.read().select(
        "window_start", "records", "empty_records", "passed"
    )
    assert collect_sorted_rows(counts) == [
        (seconds_after_noon(0), 2, 1, False),
        (seconds_after_noon(DAY), 1, 0, True),
    ]


def test_throughput_uses_one_minute_sliding_window(drill):
    throughput_table = drill.table(live_tables.THROUGHPUT_KEYS)
    drill.play(
        lambda records: live_tables.maintain_throughput(
            records, throughput_table, drill.run
        ),
        [make_broker_record(0, b"x" * 60), make_broker_record(1, None)],
        [make_broker_record(2, b"x" * 120, 45)],
    )
    rates = dict(
        collect_sorted_rows(
            throughput_table.read().select("window_end", "bytes_per_second")
        )
    )
    assert rates == {
        seconds_after_noon(15 * n): rate
        for n, rate in enumerate([1, 1, 1, 3, 2, 2, 2], start=1)
    }


@pytest.mark.parametrize(("horizon", "payments_seen"), [(None, 3), ("1 hour", 2)])
def test_velocity_alert_is_upserted_within_retention_horizon(
    drill, horizon, payments_seen
):
    table, horizon = drill.table(alerts.VELOCITY_ALERT_KEYS), drill.horizon(horizon)
    drill.play(
        lambda payments: alerts.alert_on_velocity(
            payments, table, drill.run, 2, horizon=horizon
        ),
        [payment("a"), payment("b", merchant_id="n"), payment("next day", DAY)],
        [payment("late")],
    )
    expected = [
        ("u", seconds_after_noon(start), payments_seen, 2) for start in (-5 * MINUTE, 0)
    ]
    assert collect_sorted_rows(table.read()) == expected
    assert drill.set_aside() == [("late", "late")] * bool(horizon)


def test_every_row_is_either_counted_or_quarantined(drill):
    table = drill.table(alerts.VELOCITY_ALERT_KEYS)
    horizon = drill.horizon("1 hour")
    drill.play(
        lambda payments: alerts.alert_on_velocity(
            payments, table, drill.run, 1, horizon=horizon
        ),
        [payment("newest", HOUR), payment("next century", 36_500 * DAY)],
        [payment("on the edge", 0), payment("beyond it", -0.000001)],
    )
    assert drill.set_aside() == [("beyond it", "late"), ("next century", "postdated")]
    assert values(table.read(), "transaction_count") == [1, 1, 1, 1]


@pytest.mark.parametrize("horizon", [None, "30 days"])
def test_double_charge_pairs_are_emitted_once_across_restarts(spark, drill, horizon):
    horizon = drill.horizon(horizon)
    drill.play(
        lambda payments: alerts.alert_on_double_charges(
            payments, drill.output, drill.run, horizon=horizon
        ),
        [payment("b", 0), payment("c", 0), payment("other", 0, amount=1.0)],
        [payment("a", -60), payment("too late", 60.000001)],
    )
    pairs = spark.read.parquet(drill.output).select(
        "first_id", "second_id", "gap_seconds"
    )
    assert collect_sorted_rows(pairs) == [
        ("a", "b", 60.0),
        ("a", "c", 60.0),
        ("b", "c", 0.0),
    ]


def test_self_join_state_stores_purchase_columns_on_one_side_only(spark, drill):
    drill.play(
        lambda payments: alerts.alert_on_double_charges(
            payments, drill.output, drill.run
        ),
        [payment("a")],
    )
    state_reader = spark.read.format("statestore")
    state_dfs = (
        state_reader.load(drill.run.checkpoint, joinSide=side)
        for side in ("left", "right")
    )
    state_schemas = " ".join(df.schema.simpleString() for df in state_dfs)
    assert state_schemas.count("user_id") == state_schemas.count("merchant_id") == 1


def test_self_join_scans_repartitioned_source_once(spark, drill, capsys):
    input_dir = write_parquet_file(drill.folder / "feed", [payment("a")])
    payments = stream_parquet(spark, input_dir, TRANSACTION_SCHEMA).repartition(2)
    (query,) = alerts.alert_on_double_charges(payments, drill.output, drill.run)
    await_all(query)
    query.explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_edge_case_payments_match_only_on_equal_join_keys(spark, drill):
    # Synthetic edge cases: null and duplicate IDs, and strings that would collide if concatenated.
    earlier = [
        payment("no currency", -1, currency=None),
        payment("no user", -1, user_id=None),
        payment("no merchant", -1, merchant_id=None),
        payment("no amount", -1, amount=None),
        payment("no time", timestamp=None),
        payment("blank", -1, user_id="", merchant_id="", currency=""),
        payment("twice", -1, user_id="v"),
    ]
    later = [
        {**row, "transaction_id": f"{row['transaction_id']} 2"} for row in earlier[:-1]
    ]
    earlier += [
        payment("zero", -1, amount=-0.0),
        payment("split", -1, user_id="a:b", merchant_id="c"),
        payment("usual", -1),
    ]
    later += [
        payment("zero 2", 1, amount=0.0),
        payment("split elsewhere", 1, user_id="a", merchant_id="b:c"),
        payment("lower case", 1, currency="usd"),
        payment("a hair more", 1, amount=10.000000000000002),
        payment("twice", -1, user_id="v"),
        payment(None, -1, user_id="v"),
    ]
    drill.play(
        lambda payments: alerts.alert_on_double_charges(
            payments, drill.output, drill.run
        ),
        earlier,
        [],
        later,
    )
    pairs = spark.read.parquet(drill.output).selectExpr(
        "first_id", "second_id", "string(amount)"
    )
    expected = [("blank", "blank 2", "10.0"), ("zero", "zero 2", "-0.0")]
    assert collect_sorted_rows(pairs) == expected + [(None, "twice", "10.0")] * 2


def test_double_charge_at_horizon_boundary_is_detected_across_time_buckets(
    spark, drill
):
    horizon = drill.horizon("1 hour")
    drill.play(
        lambda payments: alerts.alert_on_double_charges(
            payments, drill.output, drill.run, horizon=horizon
        ),
        [payment("b", 0), payment("newest", HOUR - MINUTE, user_id="v")],
        [payment("a", -MINUTE)],
    )
    assert collect_sorted_rows(
        spark.read.parquet(drill.output).select("first_id", "second_id")
    ) == [("a", "b")]
    assert drill.set_aside() == []


def test_salted_self_join_emits_each_hot_key_pair_once(spark, drill):
    ids = [f"retry {n:02}" for n in range(30)]
    retries = [payment(transaction_id, n - 10) for n, transaction_id in enumerate(ids)]
    drill.play(
        lambda payments: alerts.alert_on_double_charges(
            payments, drill.output, drill.run, lanes=3
        ),
        retries[::2],
        retries[1::2],
    )
    pairs = spark.read.parquet(drill.output).select("first_id", "second_id")
    assert collect_sorted_rows(pairs) == list(combinations(ids, 2))


def test_checkpoint_rejects_settings_incompatible_with_its_state(drill):
    def make_job(**settings) -> Callable:
        return lambda df: alerts.alert_on_double_charges(
            df, drill.output, drill.run, **settings
        )

    drill.play(make_job(), [payment("a")])
    for overrides in ({"lanes": 2}, {"max_gap": 1}):
        with pytest.raises(ValueError, match="was started with"):
            make_job(**overrides)(
                stream_parquet(drill.spark, drill.output, TRANSACTION_SCHEMA)
            )


def test_card_testing_alert_fires_when_ip_reaches_min_distinct_users(drill):
    table = drill.table(alerts.CARD_TESTING_ALERT_KEYS)
    drill.play(
        lambda payments: alerts.alert_on_card_testing(
            payments, table, drill.run, min_users=2
        ),
        [payment("a"), payment("b", user_id=None), payment("c", ip_address="home")],
        [payment("d", user_id="v"), payment("e", ip_address="home")],
    )
    assert collect_sorted_rows(table.read()) == [
        ("10.0.0.1", seconds_after_noon(0), seconds_after_noon(0), 2, 2)
    ]


def test_burst_across_time_buckets_is_detected_when_first_event_arrives_last(
    drill, either_size
):
    def make_burst(ip_address: str, *seconds: int) -> list[dict]:
        return [
            payment("t", s, user_id=f"u{s}", ip_address=ip_address) for s in seconds
        ]

    table = drill.table(alerts.CARD_TESTING_ALERT_KEYS)
    drill.play(
        lambda payments: alerts.alert_on_card_testing(payments, table, drill.run),
        make_burst("quick", 370, 450, 530, 610)
        + make_burst("slow", 150, 300, 450, 600),
        make_burst("quick", 290) + make_burst("slow", 0),
    )
    assert collect_sorted_rows(table.read()) == [
        ("quick", seconds_after_noon(600), seconds_after_noon(610), 1, 5)
    ]


def test_labels_use_latest_review_regardless_of_arrival_order(spark, drill, table):
    def ingest_batch(payments: list[dict], *reviews: tuple) -> None:
        rows = [dict(zip(FRAUD_REVIEW_SCHEMA.names, review)) for review in reviews]
        reviews_dir = write_parquet_file(
            drill.folder / "reviews", rows, FRAUD_REVIEW_SCHEMA
        )
        reviews_df = stream_parquet(spark, reviews_dir, FRAUD_REVIEW_SCHEMA)
        drill.play(
            lambda df: labels.maintain_labelled_payments(
                df, reviews_df, table, drill.run
            ),
            payments,
        )

    first_reviews = [
        (1, "overturned", True, seconds_after_noon(1)),
        (2, "upheld", True, seconds_after_noon(5)),
        (3, "late", True, seconds_after_noon(1)),
    ]
    ingest_batch(
        [payment("overturned"), payment("upheld"), payment("unreviewed")],
        *first_reviews,
    )
    second_reviews = [
        (4, "overturned", False, seconds_after_noon(2)),
        (5, "upheld", False, seconds_after_noon(4)),
        (6, "late", None, seconds_after_noon(9)),
    ]
    ingest_batch([payment("late")], *second_reviews)
    verdicts = dict(
        collect_sorted_rows(table.read().select("transaction_id", "verdict"))
    )
    assert verdicts == {"overturned": False, "upheld": True, "late": True}


def test_late_payment_merges_two_sessions(drill):
    table = drill.table(sessions.SESSION_KEYS)
    drill.play(
        lambda payments: sessions.upsert_sessions(payments, table, drill.run),
        [payment("a", 0), payment("c", HOUR), payment("e", DAY)],
        [payment("b", 30 * MINUTE), payment("d", DAY - 1)],
    )
    stored_df = table.read().select("session_start", "session_end", "transaction_count")
    assert collect_sorted_rows(stored_df) == [
        (seconds_after_noon(0), seconds_after_noon(HOUR), 3),
        (seconds_after_noon(DAY - 1), seconds_after_noon(DAY), 2),
    ]


def test_screening_flags_each_record_once(spark, drill, either_size):
    history = frame(spark, [payment("past")])
    drill.play(
        lambda records: screening.screen_against_history(
            records, history, drill.output, drill.run
        ),
        [
            make_broker_record(0, payment("usual")),
            make_broker_record(1, payment("high", amount=10.01)),
        ],
        [make_broker_record(2, payment("stranger", user_id="v", ip_address=None))],
    )
    alerts_df = read_batches(spark, drill.output, screening.SCREENING_ALERT_SCHEMA)
    flags = alerts_df.select(
        "transaction_id", "unknown_user", "new_address", "above_max"
    )
    assert collect_sorted_rows(flags) == [
        ("high", False, False, True),
        ("stranger", True, False, False),
    ]


def test_order_check_persists_progress_per_key_across_restarts(spark, drill):
    progress = drill.table(ordering.PROGRESS_KEYS)
    drill.play(
        lambda records: ordering.report_out_of_order(
            records, progress, drill.output, drill.run
        ),
        [
            make_broker_record(0, payment("a", 5), 9),
            make_broker_record(1, payment("wrong clock", DAY), 9),
        ],
        [
            make_broker_record(2, payment("behind", 4), 9),
            make_broker_record(3, payment("other key", 0), 9, key=b"v"),
        ],
        [make_broker_record(4, payment("tied", 5), 9)],
    )
    out_of_order_df = read_batches(spark, drill.output, ordering.OUT_OF_ORDER_SCHEMA)
    assert collect_sorted_rows(out_of_order_df) == [
        (0, 2, "behind", seconds_after_noon(4), seconds_after_noon(5))
    ]


@pytest.mark.parametrize("offset", [None, 3, 5])
def test_order_check_rejects_null_and_non_increasing_offsets(spark, drill, offset):
    progress = drill.table(ordering.PROGRESS_KEYS)
    with pytest.raises(StreamingQueryException, match="OffsetsOutOfOrder"):
        drill.play(
            lambda records: ordering.report_out_of_order(
                records, progress, drill.output, drill.run
            ),
            [make_broker_record(5, payment("a", 1), 9)],
            [make_broker_record(offset, payment("b", 2), 9)],
        )
    assert read_batches(spark, drill.output, ordering.OUT_OF_ORDER_SCHEMA).isEmpty()


def test_out_of_order_results_match_for_one_and_three_offset_ranges(spark, rough_dir):
    single_range_rows, multi_range_rows = (
        collect_sorted_rows(stream_out_of_order(spark, rough_dir, n)) for n in (1, 3)
    )
    assert single_range_rows and single_range_rows == multi_range_rows


def test_stream_with_new_checkpoint_appends_to_existing_output(spark, drill):
    history = frame(spark, [payment("past")])
    for name in ("first", "second"):
        harness = StreamHarness(spark, drill.folder / name)
        harness.play(
            lambda records: screening.screen_against_history(
                records, history, drill.output, harness.run
            ),
            [make_broker_record(0, payment(name, user_id="stranger"))],
        )
    alerts_df = read_batches(spark, drill.output, screening.SCREENING_ALERT_SCHEMA)
    assert values(alerts_df, "transaction_id") == ["first", "second"]


def test_first_batch_of_new_checkpoint_is_not_treated_as_replay(spark, drill):
    table = drill.table(sessions.SESSION_KEYS)
    for name in ("first", "second"):
        harness = StreamHarness(spark, drill.folder / name)
        harness.play(
            lambda payments: sessions.upsert_sessions(payments, table, harness.run),
            [payment(name)],
        )
    assert values(table.read(), "transaction_count") == [2]


def test_replayed_batch_does_not_rewrite_files(spark, drill):
    write_batch(spark.range(3), drill.output, "batch")
    original_mtimes = get_parquet_mtimes(drill.output)
    write_batch(spark.range(3), drill.output, "batch")
    assert get_parquet_mtimes(drill.output) == original_mtimes


def test_one_failing_stream_stops_the_others(spark, drill):
    def fail_batch(batch_df, batch_id):
        raise OSError("storage is away")

    input_dir = write_parquet_file(drill.folder / "feed", [payment("a")])
    payments = stream_parquet(spark, input_dir, TRANSACTION_SCHEMA)
    run = StreamRun(drill.run.checkpoint, interval="1 second")
    healthy_query = run.branch("healthy").append(payments, drill.output)
    with pytest.raises(StreamingQueryException, match="storage is away"):
        await_all(healthy_query, run.branch("failing").each_batch(payments, fail_batch))
    assert not healthy_query.isActive
