"""Tests for broker monitoring, using small inline datasets and hand-calculated results."""

import pytest

from tests.support import (
    assert_same_rows,
    seconds_after_noon,
    frame,
    create_raw_df,
    make_broker_record,
    collect_sorted_rows,
    create_df_from_tuples,
)
from txrisk.monitoring import consumers, counters, delivery, topics
from txrisk.schema import (
    BROKER_RECORD_SCHEMA,
    CONSUMER_COMMIT_SCHEMA,
    LIVE_TOPIC,
    METRIC_SAMPLE_SCHEMA,
)

MINUTE, HOUR = 60, 3600
CONSUMER_PARTITION = ("audit", LIVE_TOPIC, 0)


def samples(spark, **series_by_node: dict[float, float]):
    """Create metric samples from each node's mapping of seconds after noon to counter value."""
    rows = [
        (counters.WRITTEN_BYTES, node, "t", 0, seconds_after_noon(seconds), value)
        for node, scrapes in series_by_node.items()
        for seconds, value in scrapes.items()
    ]
    return create_df_from_tuples(spark, METRIC_SAMPLE_SCHEMA, rows * 2)


def commits(spark, offsets: dict[float, int]):
    rows = [
        (*CONSUMER_PARTITION, offset, seconds_after_noon(seconds))
        for seconds, offset in offsets.items()
    ]
    return create_df_from_tuples(spark, CONSUMER_COMMIT_SCHEMA, rows * 2)


def create_broker_records_df(spark, arrival_times: dict[int, float]):
    rows = [
        make_broker_record(offset, b"", seconds)
        for offset, seconds in arrival_times.items()
    ]
    return frame(spark, rows, BROKER_RECORD_SCHEMA)


@pytest.mark.parametrize(
    ("scrapes", "increase", "covered_seconds"),
    [
        ({10: 1000.0, 30: 1200.0, 50: 100.0}, 200 + 100, (10 + 40 + 10) / 40),
        ({40: 1000.0, 50: 1100.0}, 100, (5 + 10 + 10) / 10),
        ({15: 10.0, 55: 410.0}, 400, (1 + 40 + 5) / 40),
    ],
    ids=["a reset", "a far edge", "no further back than zero"],
)
def test_throughput_extrapolates_rate_over_one_minute_window(
    spark, scrapes, increase, covered_seconds
):
    throughput_df = counters.throughput(samples(spark, a=scrapes, lone={20: 5.0}))
    window_end_rows = [
        row
        for row in collect_sorted_rows(throughput_df)
        if row[0] == seconds_after_noon(MINUTE)
    ]
    assert_same_rows(
        window_end_rows,
        [(seconds_after_noon(MINUTE), 1, increase * covered_seconds / MINUTE)],
    )


def test_counter_increase_is_attributed_to_scrape_minute(spark):
    samples_df = samples(
        spark, a={0: 100.0, 45: 160.0, 60: None, 130: 30.0}, b={50: 7.0, 179: 97.0}
    )
    expected = [
        ("t", seconds_after_noon(0), 2, 60.0, 1.0),
        ("t", seconds_after_noon(120), 2, 30.0 + 90.0, 2.0),
    ]
    assert_same_rows(counters.bytes_per_minute(samples_df), expected)


def test_lag_counts_only_records_available_at_commit_time(spark):
    lag_df = consumers.lag_at_commits(
        commits(spark, {-1: 0, 30: 11, 35: 99}),
        create_broker_records_df(spark, {10: 0, 14: 20, 12: 25, 20: 40}),
    )
    expected = [
        (0, seconds_after_noon(-1), None, 0, 0.0),
        (11, seconds_after_noon(30), 15, 4, 10.0),
        (99, seconds_after_noon(35), 15, 0, 0.0),
    ]
    assert_same_rows(lag_df, [(*CONSUMER_PARTITION, *row) for row in expected])


def test_consumer_returning_to_earlier_offset_is_not_stalled(spark, either_size):
    offsets = [1, 3, 6, 9, 1, 5, 5, 5, 11, 11, 11]
    commits_df = commits(
        spark, {n * 30 * MINUTE: offset for n, offset in enumerate(offsets)}
    )
    stalls_df = consumers.stalls(commits_df, create_broker_records_df(spark, {10: 0}))
    assert collect_sorted_rows(stalls_df) == [
        (
            *CONSUMER_PARTITION,
            5,
            seconds_after_noon(2.5 * HOUR),
            seconds_after_noon(3.5 * HOUR),
            3,
            6,
        )
    ]


def test_rewinds_count_replayed_records_not_offsets(spark):
    commits_df = commits(spark, {0: 21, 10: 11, 20: 31, 30: 30})
    rewinds_df = consumers.rewinds(
        commits_df,
        create_broker_records_df(spark, dict.fromkeys([10, 11, 15, 20, 30], 0)),
    )
    assert collect_sorted_rows(rewinds_df) == [
        (*CONSUMER_PARTITION, 4, 2, 3 + 1, seconds_after_noon(30))
    ]


def test_audit_lists_only_keys_in_multiple_partitions(spark):
    partitions_by_key = {
        b"settled": [0, 0],
        b"moved": [0, 1, 1],
        b"torn": [2, 0, 2],
        None: [0, 1],
    }
    rows = [
        make_broker_record(seconds, b"", seconds, key=key, partition_id=partition)
        for key, partitions in partitions_by_key.items()
        for seconds, partition in enumerate(partitions)
    ]
    assert collect_sorted_rows(
        delivery.key_placement_audit(frame(spark, rows, BROKER_RECORD_SCHEMA))
    ) == [
        (LIVE_TOPIC, b"moved", 2, 3, 1, 1, False),
        (LIVE_TOPIC, b"torn", 2, 3, 2, 1, True),
    ]


def test_reconcile_matches_ingested_payloads_to_earliest_records(spark):
    broker_records = [
        make_broker_record(9, b"twice"),
        make_broker_record(3, b"twice", 1),
        make_broker_record(4, b"lost", 2),
        make_broker_record(5, None),
    ]
    broker_records += [
        make_broker_record(6, b"once", HOUR),
        make_broker_record(7, b"elsewhere", topic="sandbox"),
    ]
    raw_df = create_raw_df(spark, ["twice", "once", "once", "unsent"])
    reconciliation_df = topics.reconcile(
        frame(spark, broker_records, BROKER_RECORD_SCHEMA), raw_df
    )
    assert collect_sorted_rows(reconciliation_df) == [
        (0, seconds_after_noon(0), 3, 1, 2, 3),
        (0, seconds_after_noon(HOUR), 1, 1, 0, None),
    ]
