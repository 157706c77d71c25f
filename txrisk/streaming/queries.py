"""Queries that run each streaming job to completion over a stored dataset and return its output.

Outputs and checkpoints go to new directories in the shared scratch space. ``batches`` is the
minimum number of micro-batches to split the input into; it never affects the result.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models.fraud import FraudModel
from txrisk.operators.risk import REPORT_KEYS
from txrisk.operators.volume import HOURLY_VOLUME_KEYS
from txrisk.plans.bronze import read_raw
from txrisk.schema import LIVE_TOPIC, TRANSACTION_KEYS, TRANSACTION_SCHEMA
from txrisk.sources.datasets import dataset_path, load
from txrisk.sources.scratch import new_folder
from txrisk.sources.tables import ParquetTable
from txrisk.sources.topics import FolderTopic
from txrisk.streaming import (
    alerts,
    landing,
    live_tables,
    ordering,
    scoring,
    screening,
    sessions,
)
from txrisk.streaming.batch_folders import read_batches
from txrisk.streaming.labels import maintain_labelled_payments
from txrisk.streaming.replay import replay_dataset, replay_by_offset, create_replay_run
from txrisk.streaming.runner import StreamRun, await_all

FIRST_RUN_STOPS_AT = datetime(2026, 3, 8, tzinfo=UTC)


def _new_table(spark: SparkSession, keys: Sequence[str]) -> ParquetTable:
    return ParquetTable(spark, new_folder(spark, "table"), keys)


def _replay_payments(
    spark: SparkSession, data_dir: str, batches: int
) -> tuple[DataFrame, StreamRun]:
    return replay_dataset(spark, data_dir, "payments", batches), create_replay_run(
        spark, data_dir, "payments"
    )


def _replay_all_records(
    spark: SparkSession, data_dir: str, batches: int
) -> tuple[DataFrame, StreamRun]:
    records = replay_dataset(spark, data_dir, "broker_records", batches)
    return records, create_replay_run(spark, data_dir, "broker_records")


def _replay_live_records(
    spark: SparkSession, data_dir: str, batches: int
) -> tuple[DataFrame, StreamRun]:
    records, run = _replay_all_records(spark, data_dir, batches)
    return records.filter(F.col("topic") == LIVE_TOPIC), run


def bronze_stream_ingest(
    spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Ingest the entire live topic into the Bronze layer and return the raw records."""
    topic = FolderTopic(
        dataset_path(data_dir, "broker_records"), files_per_batch=files_per_batch
    )
    raw_path = new_folder(spark, "raw")
    run = StreamRun(new_folder(spark, "checkpoint"))
    await_all(landing.land_records(topic.stream(spark), raw_path, run))
    return read_raw(spark, raw_path)


def bronze_restart_recovery(
    spark: SparkSession, data_dir: str, stop_at: datetime = FIRST_RUN_STOPS_AT
) -> DataFrame:
    """Simulate restarts and return each record's broker position and the run that ingested it.

    Three runs share one checkpoint. The first ingests the records before ``stop_at``, the second
    ingests the rest, and the third has no new input.
    """
    records = load(spark, data_dir, "broker_records")
    topic = FolderTopic(new_folder(spark, "topic"))
    raw_path = new_folder(spark, "raw")
    run = StreamRun(new_folder(spark, "checkpoint"))
    is_before_stop = F.col("record_ts") < stop_at
    for run_number, input_filter in enumerate(
        [is_before_stop, ~is_before_stop, None], start=1
    ):
        if input_filter is not None:
            records.filter(input_filter).write.mode("append").parquet(topic.path)
        audit_columns = [
            *landing.broker_position_columns(),
            F.lit(run_number).alias("run_number"),
        ]
        await_all(
            landing.land_records(topic.stream(spark), raw_path, run, audit_columns)
        )
    return spark.read.schema(records.select(*audit_columns).schema).parquet(raw_path)


def stream_id_dedup(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return the live topic's transactions, deduplicated by transaction id."""
    records, run = _replay_live_records(spark, data_dir, batches)
    output_path = new_folder(spark, "ids")
    await_all(*live_tables.append_new_transactions(records, output_path, run))
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(output_path)


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return the cleansed (Silver) table, built incrementally from the live topic."""
    records, run = _replay_live_records(spark, data_dir, batches)
    table = _new_table(spark, TRANSACTION_KEYS)
    await_all(live_tables.maintain_cleansed_table(records, table, run))
    return table.read()


def stream_user_risk(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Return the risk report, built incrementally from the payments stream."""
    payments, run = _replay_payments(spark, data_dir, batches)
    table = _new_table(spark, REPORT_KEYS)
    await_all(live_tables.maintain_risk_report(payments, table, run))
    return table.read()


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return the hourly volume of the live topic's on-time payments."""
    records, run = _replay_live_records(spark, data_dir, batches)
    table = _new_table(spark, HOURLY_VOLUME_KEYS)
    await_all(
        *live_tables.maintain_hourly_volume(
            records, table, new_folder(spark, "untimely"), run
        )
    )
    return table.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return quality gate counts for raw records, per topic and five-minute window."""
    records, run = _replay_all_records(spark, data_dir, batches)
    table = _new_table(spark, live_tables.QUALITY_WINDOW_KEYS)
    await_all(*live_tables.maintain_quality_windows(records, table, run))
    return table.read()


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return records and bytes per second by topic over the trailing minute, every 15 seconds."""
    records, run = _replay_all_records(spark, data_dir, batches)
    table = _new_table(spark, live_tables.THROUGHPUT_KEYS)
    await_all(*live_tables.maintain_throughput(records, table, run))
    return table.read()


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return alerts for users with five or more payments within ten minutes."""
    payments, run = _replay_payments(spark, data_dir, batches)
    table = _new_table(spark, alerts.VELOCITY_ALERT_KEYS)
    await_all(*alerts.alert_on_velocity(payments, table, run))
    return table.read()


def stream_card_testing_alerts(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return alerts for IP addresses that paid for five or more accounts within ten minutes."""
    payments, run = _replay_payments(spark, data_dir, batches)
    table = _new_table(spark, alerts.CARD_TESTING_ALERT_KEYS)
    await_all(alerts.alert_on_card_testing(payments, table, run))
    return table.read()


def stream_labelled_payments(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return each reviewed payment with its latest verdict, from the payment and review streams."""
    payments, run = _replay_payments(spark, data_dir, batches)
    reviews = replay_dataset(spark, data_dir, "fraud_reviews", batches)
    table = _new_table(spark, TRANSACTION_KEYS)
    await_all(maintain_labelled_payments(payments, reviews, table, run))
    return table.read()


def stream_double_charges(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return pairs of payments for the same purchase made within a minute of each other."""
    payments, run = _replay_payments(spark, data_dir, batches)
    output_path = new_folder(spark, "alerts")
    await_all(*alerts.alert_on_double_charges(payments, output_path, run))
    return spark.read.schema(alerts.DOUBLE_CHARGE_SCHEMA).parquet(output_path)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return each user's spending sessions, using a 30-minute inactivity gap."""
    payments, run = _replay_payments(spark, data_dir, batches)
    table = _new_table(spark, sessions.SESSION_KEYS)
    await_all(sessions.upsert_sessions(payments, table, run))
    return table.read()


def stream_history_screening(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return live records that deviate from the user's payment history."""
    records, run = _replay_live_records(spark, data_dir, batches)
    history = load(spark, data_dir, "payments")
    output_path = new_folder(spark, "alerts")
    await_all(screening.screen_against_history(records, history, output_path, run))
    return read_batches(spark, output_path, screening.SCREENING_ALERT_SCHEMA)


def stream_out_of_order(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return live records that arrived out of event-time order for their key."""
    live_records = FolderTopic(dataset_path(data_dir, "broker_records")).read(spark)
    run = StreamRun(new_folder(spark, "checkpoint"))
    progress_table = _new_table(spark, ordering.PROGRESS_KEYS)
    output_path = new_folder(spark, "behind")
    for records in replay_by_offset(live_records, batches):
        await_all(
            ordering.report_out_of_order(records, progress_table, output_path, run)
        )
    return read_batches(spark, output_path, ordering.OUT_OF_ORDER_SCHEMA)


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Train and save a model on the stored payments and return fraud scores for the live topic."""
    model_path = new_folder(spark, "model")
    output_path = new_folder(spark, "scores")
    payments = load(spark, data_dir, "payments")
    reviews = load(spark, data_dir, "fraud_reviews")
    FraudModel.train(payments, reviews, model_path)
    records, run = _replay_live_records(spark, data_dir, batches)
    await_all(scoring.score_records(records, model_path, output_path, run))
    return read_batches(spark, output_path, scoring.SCORE_SCHEMA)
