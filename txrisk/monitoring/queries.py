"""Monitoring report queries, each run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.monitoring import consumers, counters, delivery, topics
from txrisk.sources.datasets import load
from txrisk.sources.scratch import new_folder


def throughput_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes written per second over the trailing minute, at 15-second intervals."""
    return counters.throughput(load(spark, data_dir, "metric_samples"))


def topic_bytes_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes written per topic and minute, accounting for broker restarts."""
    return counters.bytes_per_minute(load(spark, data_dir, "metric_samples"))


def counter_resets_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broker restarts and scrape outages from counter samples."""
    return counters.resets_and_gaps(load(spark, data_dir, "metric_samples"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag at every offset commit."""
    commits = load(spark, data_dir, "consumer_commits")
    return consumers.lag_at_commits(commits, load(spark, data_dir, "broker_records"))


def consumer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumers that stayed at one offset for at least an hour despite having a backlog."""
    commits = load(spark, data_dir, "consumer_commits")
    return consumers.stalls(commits, load(spark, data_dir, "broker_records"))


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each consumer's offset rewinds and the records redelivered as a result."""
    commits = load(spark, data_dir, "consumer_commits")
    return consumers.rewinds(commits, load(spark, data_dir, "broker_records"))


def consumer_backlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each consumer's backlog to a scratch folder and report the resulting offsets."""
    return consumers.replay_backlog(
        consumers.get_resume_offsets(load(spark, data_dir, "consumer_commits")),
        load(spark, data_dir, "broker_records"),
        new_folder(spark, "backlog"),
        new_folder(spark, "positions"),
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, key skew and offset gaps for each broker partition."""
    return topics.partition_health(load(spark, data_dir, "broker_records"))


def key_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions and therefore have no ordering guarantee."""
    return delivery.key_placement_audit(load(spark, data_dir, "broker_records"))


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long a stream must keep an id in state to detect its duplicates."""
    return delivery.redelivery_delays(load(spark, data_dir, "broker_records"))


def horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a stream could lose under each candidate state retention horizon."""
    return delivery.horizon_backtest(load(spark, data_dir, "broker_records"))


def ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of event-to-broker delay per topic and hour."""
    return topics.delay_percentiles(load(spark, data_dir, "broker_records"))


def topic_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live topic records that are missing from the bronze layer."""
    records = load(spark, data_dir, "broker_records")
    return topics.reconcile(records, load(spark, data_dir, "bronze_payloads"))
