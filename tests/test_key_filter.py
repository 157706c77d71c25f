"""Joins prefiltered with a Bloom filter lose no rows and keep unmatched rows out of the shuffle."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, frame, payment, values
from txrisk.operators import lookups
from txrisk.operators.key_filter import KeyBloomFilter
from txrisk.operators.lookups import Lookup
from txrisk.operators.skew import join_on
from txrisk.plans.silver import merge_batch
from txrisk.sources import tables

KEYS = ["name", "number"]


@pytest.fixture
def facts(spark):
    """Return fact rows with a hot key, null keys, and column names the Bloom filter also uses."""
    keys = [("busy", 1)] * 40 + [(None, 1), ("a", None), (None, None), ("", 0)]
    keys += [("a", n) for n in range(60)]
    rows = [(*key, n % 7, "x") for n, key in enumerate(keys)]
    return spark.createDataFrame(
        rows, "name string, number bigint, block int, word_0 string"
    )


@pytest.fixture
def notes(spark):
    rows = [
        ("busy", 1, "p"),
        ("a", 3, "q"),
        ("a", 3, "r"),
        (None, 1, "s"),
        ("absent", 9, "t"),
    ]
    return spark.createDataFrame(rows, "name string, number bigint, note string")


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the fact row count of each lookup join that requires a shuffle."""
    row_counts = []
    original_salted_rows = lookups.SaltedRows

    def count_and_salt(df, *args):
        row_counts.append(df.count())
        return original_salted_rows(df, *args)

    monkeypatch.setattr(lookups, "SaltedRows", count_and_salt)
    return row_counts


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_join_matches_regular_join(as_if_large, facts, notes, how, nulls_match):
    actual_df = Lookup.store(notes, KEYS).sparse_join(
        facts, how, nulls_match=nulls_match
    )
    expected_df = join_on(facts, notes, KEYS, how, nulls_match)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = KeyBloomFilter(spark.range(20_000), ["id"], 20_000)
    candidates_df, unmatched_df = bloom_filter.split(spark.range(220_000))
    assert unmatched_df.agg(F.min("id")).first()[0] >= 20_000
    assert candidates_df.count() == 220_000 - unmatched_df.count() < 20_600


def test_sparse_join_shuffles_only_candidate_rows(spark, as_if_large, shuffled):
    lookup = Lookup.store(spark.range(500), ["id"])
    assert lookup.sparse_join(spark.range(50_000), "anti").count() == 49_500
    assert 500 <= sum(shuffled) < 700


def test_large_merge_does_not_shuffle_unmatched_target_rows(
    spark, table, as_if_large, shuffled, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_NEWER_KEY_BYTES", 0)
    existing_rows = [payment(None), *(payment(str(n)) for n in range(500))]
    batch = [payment("499", amount=1.0), payment("new")]
    table.replace(frame(spark, existing_rows))
    merge_batch(frame(spark, batch), table)
    assert_same_rows(table.read(), frame(spark, existing_rows[:-1] + batch))
    assert shuffled == [1, 1]


def test_join_keys_of_different_types_match(spark, as_if_large):
    int_keys_df = spark.range(5).select(F.col("id").cast("int"))
    assert values(
        Lookup.store(spark.range(2), ["id"]).sparse_join(int_keys_df, "semi"), "id"
    ) == [0, 1]


def test_sparse_join_skips_bloom_filter_when_keys_exceed_capacity(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_USEFUL_KEYS", 1)
    lookup = Lookup.store(spark.range(2), ["id"])
    assert values(lookup.sparse_join(spark.range(4), "anti"), "id") == [2, 3]
