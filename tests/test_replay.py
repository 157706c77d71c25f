"""Tests that replays preserve per-user payment order and assign contiguous offsets."""

from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    frame,
    payment,
    collect_sorted_rows,
    values,
)
from txrisk.operators.parsing import parse_records, with_event_time
from txrisk.plans.publishing import read_replay, replay_payments
from txrisk.plans.queries import ordered_topic_replay
from txrisk.sources.datasets import load
from txrisk.sources.topics import FolderTopic


def test_replay_preserves_order_and_contiguous_offsets_across_runs(
    spark, rough_dir, either_size
):
    messages = ordered_topic_replay(spark, rough_dir, partitions=3).toPandas()
    payments = with_event_time(
        load(spark, rough_dir, "payments").dropna(subset="user_id")
    )
    expected = payments.toPandas().sort_values(["event_time", "transaction_id"])
    expected_sequence = dict(
        zip(expected.transaction_id, expected.groupby("user_id").cumcount() + 1)
    )

    assert len(messages) == len(expected_sequence) and set(messages.run_number) == {
        1,
        2,
    }
    assert (
        dict(zip(messages.transaction_id, messages.user_sequence)) == expected_sequence
    )
    assert messages.groupby("message_key").partition_id.nunique().max() == 1
    for _, partition in messages.sort_values("record_offset").groupby("partition_id"):
        assert list(partition.record_offset) == list(range(len(partition)))
        assert partition.run_number.is_monotonic_increasing


def test_replay_is_append_only_and_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    first_df = frame(spark, [payment("a")])
    second_df = frame(spark, [payment("b", merchant_id=None)])
    replay_payments(first_df, topic, run_number=1)
    mtimes_before = get_parquet_mtimes(tmp_path)
    for _ in range(2):
        replay_payments(second_df, topic, run_number=2)
    assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
    assert values(topic.read(spark), "record_offset") == [0, 1]
    assert_same_rows(parse_records(topic.read(spark)), first_df.union(second_df))


def test_replay_scans_input_once_and_leaves_nothing_cached(
    spark, tmp_path, either_size
):
    sc = spark.sparkContext
    rows_read = sc.accumulator(0)
    cached_rdds_before = set(sc._jsc.getPersistentRDDs())

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    payments = frame(spark, [payment(f"t{n}", n) for n in range(200)])
    topic = FolderTopic(str(tmp_path / "topic"))
    replay_payments(
        payments.mapInArrow(count_rows, payments.schema), topic, run_number=1
    )
    assert values(topic.read(spark), "record_offset") == list(range(200))
    assert rows_read.value == 200
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdds_before


def test_replay_ordering_handles_nulls_duplicates_and_empty_runs(spark, tmp_path):
    # Synthetic data: payments with null fields, plus a duplicate payment.
    edge_cases = [
        payment("no time", timestamp=None),
        payment("no user", user_id=None),
        payment("twice"),
        payment("twice"),
        payment(None),
    ]
    topic = FolderTopic(str(tmp_path / "topic"), partitions=1)
    for run_number, rows in enumerate(
        [[], edge_cases, [], [payment("blank", user_id="")]], start=1
    ):
        replay_payments(frame(spark, rows), topic, run_number)
    assert collect_sorted_rows(read_replay(spark, topic).drop("partition_id")) == [
        (0, "u", None, 2, 1),
        (1, "u", "twice", 2, 2),
        (2, "u", "twice", 2, 3),
        (3, "u", "no time", 2, 4),
        (4, "", "blank", 4, 1),
    ]
