"""Tests that sketch estimates stay within their stated error bounds."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    collect_sorted_rows,
    values,
)
from txrisk.operators.parsing import parse_payloads, filter_with_event_time
from txrisk.operators.risk import user_risk
from txrisk.operators.skew import join_on
from txrisk.sketches import distinct, frequencies, membership, queries
from txrisk.sketches.lookalikes import SimilaritySearchConfig
from txrisk.sources.datasets import load


@pytest.fixture(scope="module")
def many_payments(spark):
    """Return payments with enough distinct values to put every sketch in estimation mode."""
    return spark.range(0, 300_000, 1, 6).selectExpr(
        "md5(string(id)) AS transaction_id",
        "CASE WHEN id % 3 = 0 THEN 'guest' WHEN id % 99 = 1 THEN '' WHEN id % 210 = 2 THEN 'warm' "
        "WHEN id % 30 > 2 THEN string(id) END AS user_id",
        "double(pmod(hash(id), 100000)) AS amount",
        "'USD' AS currency",
        "if(id % 2 = 0, 'mall', string(id)) AS merchant_id",
        "concat('2026-03-1', pmod(hash(id, 1), 10), 'T12:00:00Z') AS timestamp",
        "string(NULL) AS ip_address",
    )


@pytest.fixture(params=["data_dir", "rough_dir", "many_payments"])
def payments(spark, request):
    source = request.getfixturevalue(request.param)
    return load(spark, source, "payments") if isinstance(source, str) else source


def with_event_date(payments) -> pd.DataFrame:
    pdf = filter_with_event_time(payments).toArrow().to_pandas()
    return pdf.assign(event_date=pdf.event_time.dt.tz_convert("UTC").dt.date)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(1, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_approx_merchant_counts_are_within_tolerance(payments):
    approx_df = distinct.approximate_user_risk(payments)
    exact_df = user_risk(payments)
    assert_same_rows(
        approx_df.drop("approx_merchants"), exact_df.drop("unique_merchants_visited")
    )
    joined_df = join_on(approx_df, exact_df, ["user_id", "currency"], "inner")
    counts = collect_sorted_rows(
        joined_df.select("approx_merchants", "unique_merchants_visited")
    )
    assert all(is_close(*pair) for pair in counts)


def test_rolling_weekly_payer_counts_are_within_tolerance(payments):
    daily_payers = {}
    for row in with_event_date(
        payments.dropna(subset=["user_id", "merchant_id"])
    ).itertuples():
        daily_payers.setdefault(
            (row.merchant_id, row.event_date.toordinal()), []
        ).append(row.user_id)
    weekly_estimates = collect_sorted_rows(
        distinct.estimate_rolling_weekly_payers(
            distinct.build_daily_payer_sketches(payments)
        )
    )
    assert len(weekly_estimates) == len(daily_payers)
    for merchant, day, count, estimate in weekly_estimates:
        users = [
            u
            for lag in range(7)
            for u in daily_payers.get((merchant, day.toordinal() - lag), [])
        ]
        assert count == len(users) and is_close(estimate, len(set(users)))


def test_quantiles_are_observed_amounts_within_rank_error(payments):
    pdf = with_event_date(payments)
    groups = pdf[np.isfinite(pdf.amount)].groupby(["currency", "event_date"]).amount
    daily_quantiles = collect_sorted_rows(frequencies.daily_amount_quantiles(payments))
    assert len(daily_quantiles) == groups.ngroups
    for currency, day, count, *estimates in daily_quantiles:
        amounts = np.sort(groups.get_group((currency, day)))
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1


def test_hot_keys_are_detected_within_error_bounds(payments):
    pdf = payments.toPandas()
    hot_keys = collect_sorted_rows(frequencies.hot_keys(payments))
    estimates = {(field, value): count for field, value, count in hot_keys}
    for field in ("user_id", "merchant_id", "ip_address"):
        for value, count in pdf[field].value_counts().items():
            estimate = estimates.pop((field, value), None)
            if estimate is None:
                assert count < 0.01 * len(pdf)
            else:
                assert count >= 0.005 * len(pdf) and abs(
                    estimate - count
                ) <= 0.002 * len(pdf)
    assert not estimates


def test_id_bloom_filter_is_compact_and_has_no_false_negatives(
    spark, many_payments, tmp_path
):
    stored_ids = many_payments.select("transaction_id")
    membership.build_id_bloom_filter(stored_ids).write.parquet(
        str(tmp_path / "summary")
    )
    bloom_filter = spark.read.parquet(str(tmp_path / "summary"))
    assert (
        sum(file.stat().st_size for file in get_parquet_mtimes(tmp_path))
        < 4 * stored_ids.count()
    )

    assert (
        membership.screen_ids(stored_ids, bloom_filter)
        .where("NOT maybe_stored")
        .isEmpty()
    )
    unseen_ids = spark.range(50_000).selectExpr("string(id) AS transaction_id")
    assert (
        membership.screen_ids(unseen_ids, bloom_filter).where("maybe_stored").count()
        < 500
    )


def test_replay_screen_counts_occurrences_and_flags_all_stored_ids(spark, either_dir):
    screened_df = queries.approx_replay_screen(spark, either_dir)
    bronze_ids = parse_payloads(load(spark, either_dir, "bronze_payloads")).select(
        "transaction_id"
    )
    expected_counts = bronze_ids.dropna().groupBy("transaction_id").count()
    assert_same_rows(screened_df.drop("maybe_stored"), expected_counts)
    stored_ids = set(values(load(spark, either_dir, "payments"), "transaction_id"))
    assert stored_ids.isdisjoint(
        values(screened_df.where(~F.col("maybe_stored")), "transaction_id")
    )


@pytest.mark.parametrize(
    "search",
    [
        SimilaritySearchConfig(),
        SimilaritySearchConfig(comparisons_per_row=0, comparisons_per_task=20),
        SimilaritySearchConfig(Fraction(2, 3), min_merchants=3, comparisons_per_row=2),
    ],
    ids=["whole buckets", "every bucket split and spread", "another threshold"],
)
def test_similarity_search_matches_brute_force_jaccard(spark, search):
    rng = random.Random(5)
    merchant_weights = [1 / (rank + 1) for rank in range(30)]
    merchants_by_user = {
        f"u{n:03d}": set(rng.choices(range(30), merchant_weights, k=rng.randint(2, 25)))
        for n in range(300)
    }
    expected = [
        (user_a, user_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (user_a, set_a), (user_b, set_b) in combinations(
            merchants_by_user.items(), 2
        )
        if min(len(set_a), len(set_b)) >= search.min_merchants
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= search.min_similarity
    ]
    visits = [
        (user, f"m{m}")
        for user, merchants in merchants_by_user.items()
        for m in merchants
    ]
    null_id_visits = [(None, "m0"), ("u000", None)]
    df = spark.createDataFrame(visits + null_id_visits, ["user_id", "merchant_id"])
    assert len(expected) > 50
    assert_same_rows(search.pairs(df), expected)
