"""The operators for busy keys give the results of the plain ones, and do spread the work."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, seconds_after_noon, collect_sorted_rows
from txrisk.operators.lookups import Lookup
from txrisk.operators.moments import MOMENTS, sample_stddev
from txrisk.operators.running import (
    MAX,
    SUM,
    after,
    before,
    from_here,
    overall,
    with_running_aggregates,
    through,
)
from txrisk.operators.skew import MIN_SLICE_ROWS_SETTING, SaltedRows, join_on
from txrisk.operators.trailing import with_trailing_counts, with_trailing_sum
from txrisk.session import session_settings
from txrisk.sources.scratch import write_and_read


def skewed_rows(count: int = 400) -> list[tuple]:
    """Rows of id, key, place and value: half have one key, and a third of the places tie."""
    choose = random.Random(3).choice
    keys = ["busy", "busy", "busy", None, "", "rare"]
    return [
        (
            n,
            choose(keys),
            choose([50, choose(range(99)), choose(range(99))]),
            choose([None, n % 7]),
        )
        for n in range(count)
    ]


def create_skewed_df(spark):
    return spark.createDataFrame(
        skewed_rows(), "id long, key string, place long, value long"
    )


def max_task_share(rows) -> float:
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(rows.sparkSession, settings):
        tasks = [
            row.task
            for row in rows.withColumn("task", F.spark_partition_id()).collect()
        ]
    return np.bincount(tasks).max() / len(tasks)


@pytest.fixture
def one_key_has_half(spark):
    settings = {
        MIN_SLICE_ROWS_SETTING: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield spark.range(0, 20_000, 1, 32).selectExpr(
            "id", "if(id % 2 = 0, -1, id) AS key"
        )


def test_running_aggregates_match_their_definitions(spark, either_size):
    rows = skewed_rows()

    def fold(combine, key, covers):
        covered = [v for _, k, p, v in rows if k == key and v is not None and covers(p)]
        return combine(covered) if covered else None

    def expected(key, place):
        frames = [
            place.__gt__,
            place.__ge__,
            place.__le__,
            place.__lt__,
            lambda _: True,
        ]
        return *(fold(sum, key, covers) for covers in frames), fold(
            max, key, place.__gt__
        )

    sums = {
        f.__name__: f(SUM, "value")
        for f in (before, through, from_here, after, overall)
    }
    result = with_running_aggregates(
        create_skewed_df(spark), ["key"], ["place"], **sums, peak=before(MAX, "value")
    )
    assert_same_rows(result, [(*row, *expected(row[1], row[2])) for row in rows])


def test_moments_stay_accurate_for_large_close_amounts(spark, either_size):
    amounts = [1e9 + (n * 7 % 10) / 100 for n in range(200)]
    rows = spark.createDataFrame(enumerate(amounts), ["n", "amount"]).withColumn(
        "key", F.lit(0)
    )
    result = with_running_aggregates(
        rows, ["key"], ["n"], moments=through(MOMENTS, "amount")
    )
    deviations = dict(
        collect_sorted_rows(result.select("n", sample_stddev(F.col("moments"))))
    )
    for n in range(1, len(amounts)):
        assert deviations[n] == pytest.approx(
            np.std(amounts[: n + 1], ddof=1), rel=1e-4
        )


def test_trailing_windows_match_their_definitions(spark, either_size):
    rows = skewed_rows()
    expected = []
    for number, key, place, _ in rows:
        window = [v for _, k, p, v in rows if k == key and place - 10 < p <= place]
        present = [value for value in window if value is not None]
        expected.append(
            (number, len(window), len(set(present)), sum(present) if present else None)
        )

    events = create_skewed_df(spark).withColumn("time", F.timestamp_micros("place"))
    summed = with_trailing_sum(events, ["key"], "time", "value", 10, "total")
    counted = with_trailing_counts(
        summed, ["key"], "time", {"rows": 10}, {"kinds": ("value", 10)}
    )
    assert_same_rows(counted.select("id", "rows", "kinds", "total"), expected)


def test_a_huge_amount_leaves_no_trace_after_its_window(spark):
    amounts = [("u", seconds_after_noon(0), 1e300), ("u", seconds_after_noon(2), 0.01)]
    rows = spark.createDataFrame(amounts, ["key", "time", "value"])
    summed = with_trailing_sum(rows, ["key"], "time", "value", 1_000_000, "total")
    assert sorted(row.total for row in summed.collect()) == [0.01, 1e300]


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_joins_match_plain_ones(spark, as_if_large, nulls_match):
    facts = create_skewed_df(spark)
    other = spark.createDataFrame(
        [("busy", 1), ("busy", 2), (None, 3), ("x", 4)], ["key", "tag"]
    )
    salted = SaltedRows(facts, ["key"])
    for how in ("inner", "left", "semi", "anti"):
        plain = join_on(facts, other, ["key"], how, nulls_match)
        assert_same_rows(salted.join(other, how, nulls_match), plain)


def test_a_lookup_that_is_only_small_on_disk_is_not_broadcast(spark):
    table = spark.range(1000).toDF("key")
    assert Lookup.store(table, ["key"]).is_small
    repetitive = table.withColumn("text", F.repeat(F.lit("x"), 100_000))
    assert not Lookup.store(repetitive, ["key"]).is_small
    assert not Lookup.store(
        repetitive.withColumn("text", F.array("text")), ["key"]
    ).is_small


def test_a_busy_key_is_split_however_small_its_files_are(spark, tmp_path):
    one_key = spark.range(0, 400_000, 1, 1).selectExpr(
        "0 AS key", "id DIV 100 AS place"
    )
    stored = write_and_read(one_key, str(tmp_path / "rows"))
    counted = with_running_aggregates(
        stored, ["key"], ["place"], total=through(SUM, "place")
    )
    assert max_task_share(counted.filter("total % 100 = 0 AND place % 50 = 1")) < 0.5


@pytest.mark.parametrize(
    "place", ["id", "key"], ids=["distinct places", "one huge tie"]
)
def test_a_running_aggregate_spreads_a_busy_key(one_key_has_half, place):
    rows = one_key_has_half.withColumn("place", F.col(place))
    assert (
        max_task_share(
            with_running_aggregates(rows, ["key"], ["place"], total=through(SUM, "id"))
        )
        < 0.25
    )


def test_a_salted_join_spreads_even_identical_rows(one_key_has_half):
    keys = one_key_has_half.select("key")
    assert (
        max_task_share(SaltedRows(keys, ["key"]).join(keys.groupBy("key").count()))
        < 0.25
    )
