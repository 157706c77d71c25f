"""Sketch-based approximate reports, each run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.sketches import distinct, frequencies, membership
from txrisk.sketches.lookalikes import SimilaritySearchConfig
from txrisk.sources.datasets import load
from txrisk.sources.scratch import materialize


def approx_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user risk report with approximate distinct merchant counts."""
    return distinct.approximate_user_risk(load(spark, data_dir, "payments"))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling weekly distinct payers per merchant from materialized daily sketches."""
    daily_sketches = distinct.build_daily_payer_sketches(
        load(spark, data_dir, "payments")
    )
    return distinct.estimate_rolling_weekly_payers(
        materialize(daily_sketches, "daily_payers")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily amount percentiles per currency."""
    return frequencies.daily_amount_quantiles(load(spark, data_dir, "payments"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, merchants and IP addresses that account for at least 1% of all payments."""
    return frequencies.hot_keys(load(spark, data_dir, "payments"))


def approx_replay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible replays by checking newly ingested ids against a payment id Bloom filter."""
    bloom_filter = materialize(
        membership.build_id_bloom_filter(load(spark, data_dir, "payments")),
        "id_summary",
    )
    return membership.screen_payloads(
        load(spark, data_dir, "bronze_payloads"), bloom_filter
    )


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users that have at least half of their merchants in common."""
    return SimilaritySearchConfig().pairs(load(spark, data_dir, "payments"))
