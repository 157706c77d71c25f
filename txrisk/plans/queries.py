"""Batch job entry points. Each runs against a data directory and returns a DataFrame.

All output is written to new directories in the shared scratch space, so these functions are
safe for dry runs and audits. The CLI runs the same jobs against permanent locations.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.times import event_time
from txrisk.operators import (
    audit,
    changes,
    cleansing,
    parsing,
    profiling,
    quality,
    risk,
)
from txrisk.operators.lookups import Lookup
from txrisk.plans import (
    backfill,
    bronze,
    erasure,
    gate,
    gold,
    publishing,
    runs,
    silver,
    staging,
)
from txrisk.schema import LIVE_TOPIC, PAYLOAD_COLUMN, TRANSACTION_KEYS
from txrisk.session import run_concurrently
from txrisk.sources.datasets import dataset_path, load, register, create_status_df
from txrisk.sources.files import Location
from txrisk.sources.scratch import new_folder, unique_name
from txrisk.sources.tables import ParquetTable
from txrisk.sources.topics import FolderTopic

EARLIER_VERSION_AS_OF = datetime(2026, 3, 8, tzinfo=UTC)
FIRST_REPLAY_UNTIL = datetime(2026, 2, 1, tzinfo=UTC)


def _new_silver_table(spark: SparkSession) -> ParquetTable:
    folder = new_folder(spark, "transactions")
    name = unique_name("transactions")
    return ParquetTable(spark, folder, TRANSACTION_KEYS, name, temporary=True)


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid gateway events to a folder topic, then read back and parse the messages."""
    topic = FolderTopic(new_folder(spark, "topic"))
    publishing.publish_events(load(spark, data_dir, "gateway_events"), topic)
    messages = topic.read(spark).withColumn("message_key", F.col("key").cast("string"))
    return parsing.parse_records(messages, keep=["message_key"])


def ordered_topic_replay(
    spark: SparkSession,
    data_dir: str,
    partitions: int = 12,
    until: datetime = FIRST_REPLAY_UNTIL,
) -> DataFrame:
    """Replay payments to a topic in two runs: those before ``until``, then the rest."""
    payments = load(spark, data_dir, "payments")
    topic = FolderTopic(new_folder(spark, "topic"), partitions=partitions)
    is_before_cutoff = (event_time() < until).eqNullSafe(True)
    for run_number, predicate in enumerate(
        [is_before_cutoff, ~is_before_cutoff], start=1
    ):
        publishing.replay_payments(payments.filter(predicate), topic, run_number)
    return publishing.read_replay(spark, topic)


def event_contract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid gateway events and return the rejected ones."""
    topic = FolderTopic(new_folder(spark, "topic"))
    rejects_folder = new_folder(spark, "rejects")
    publishing.publish_events(
        load(spark, data_dir, "gateway_events"), topic, rejects_folder
    )
    return spark.read.parquet(rejects_folder)


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for each gateway event field."""
    return profiling.profile_fields(load(spark, data_dir, "gateway_events"))


def event_gate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality gate violations in the gateway events, before cleansing can mask any."""
    return quality.violations(load(spark, data_dir, "gateway_events"))


def event_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse typed gateway events directly, for loads that bypass the broker."""
    return cleansing.cleanse(load(spark, data_dir, "gateway_events"))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw payload, including malformed ones, into seven typed fields."""
    return parsing.parse_payloads(load(spark, data_dir, "bronze_payloads"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in the raw payloads."""
    return profiling.schema_drift(load(spark, data_dir, "bronze_payloads"))


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats in the raw payloads and the unparseable count for each."""
    raw = load(spark, data_dir, "bronze_payloads")
    return profiling.profile_timestamp_formats(
        parsing.parse_payloads(raw, fields=["timestamp"])
    )


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and flag those with conflicting records."""
    return cleansing.find_duplicate_ids(parse_payloads(spark, data_dir))


def bronze_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Write the raw payloads as small files to simulate ingestion, compact them, and count the
    occurrences of each payload in the output."""
    landing_folder = new_folder(spark, "landed")
    compacted_folder = new_folder(spark, "compacted")
    total_bytes = Location(spark, dataset_path(data_dir, "bronze_payloads")).size()
    num_files = 16 * (total_bytes // file_bytes + 1)
    load(spark, data_dir, "bronze_payloads").repartition(num_files).write.parquet(
        landing_folder
    )

    bronze.compact_raw(spark, landing_folder, compacted_folder, file_bytes)
    return (
        bronze.read_raw(spark, compacted_folder)
        .groupBy(PAYLOAD_COLUMN)
        .agg(F.count("*").alias("copies"))
    )


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Silver table from all raw payloads and return it."""
    table = _new_silver_table(spark)
    silver.full_refresh(
        bronze.read_raw(spark, dataset_path(data_dir, "bronze_payloads")), table
    )
    return table.read()


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Silver table and return raw row counts by cleansing outcome."""
    raw = load(spark, data_dir, "bronze_payloads")
    return silver.refresh_with_accounting(raw, _new_silver_table(spark))


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Silver table and return the dropped payloads with their rejection reasons."""
    raw = load(spark, data_dir, "bronze_payloads")
    quarantine_folder = new_folder(spark, "quarantine")
    return silver.refresh_with_quarantine(
        raw, _new_silver_table(spark), quarantine_folder
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw payloads into the payments table and return all rows with ``merge_action``."""
    table = _new_silver_table(spark)
    table.replace(load(spark, data_dir, "payments"))
    batch = silver.cleanse_batch_for_merge(load(spark, data_dir, "bronze_payloads"))
    actions = silver.merge_batch(batch, table)
    merged = Lookup(actions, TRANSACTION_KEYS).sparse_join(table.read())
    return merged.fillna({"merge_action": "unchanged"})


def silver_snapshot_diff(
    spark: SparkSession, data_dir: str, as_of: datetime = EARLIER_VERSION_AS_OF
) -> DataFrame:
    """Diff the live topic's Silver snapshot at ``as_of`` against its latest snapshot."""
    live_records = FolderTopic(dataset_path(data_dir, "broker_records")).read(spark)
    table = _new_silver_table(spark)
    for records in (live_records.filter(F.col("record_ts") < as_of), live_records):
        table.replace(cleansing.cleanse(parsing.parse_records(records)))
    return changes.diff_versions(table.read(version=1), table.read(version=2))


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality gate results for the stored payments and the uncleansed gateway events."""

    def check_dataset(name: str) -> gate.GateVerdict:
        return replace(
            gate.check_table(spark, register(spark, data_dir, name)), table_name=name
        )

    return create_status_df(
        spark, run_concurrently(spark, check_dataset, ["payments", "gateway_events"])
    )


def gate_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the raw payloads and return one row per record and violated quality rule."""
    return quality.violations(
        cleansing.cleanse_payloads(load(spark, data_dir, "bronze_payloads"))
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine cleansed rows that fail the quality gate, readmit those whose only defect is a
    misspelled currency, and return each row's outcome."""
    table = _new_silver_table(spark)
    quarantine_folder = new_folder(spark, "quarantine")
    table.replace(cleansing.cleanse_payloads(load(spark, data_dir, "bronze_payloads")))
    silver.quarantine_violations(table, quarantine_folder)
    return silver.readmit_repairable(table, quarantine_folder)


def gold_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user risk report from the stored payments."""
    table_name = register(spark, data_dir, "payments")
    return gold.write_report(spark, table_name, new_folder(spark, "report"))


def hourly_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user risk report from the stored payments, grouped by event-time hour."""
    table_name = register(spark, data_dir, "payments")
    return gold.write_report(
        spark, table_name, new_folder(spark, "report"), hourly=True
    )


def gold_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rows of the risk report by volume."""
    return risk.get_top_spenders(risk.user_risk(load(spark, data_dir, "payments")))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored risk report with newly ingested transactions and return it."""
    payments = load(spark, data_dir, "payments")
    report = ParquetTable(spark, new_folder(spark, "report"), risk.REPORT_KEYS)
    report.replace(risk.user_risk(payments))
    batch = silver.cleanse_batch_for_merge(load(spark, data_dir, "bronze_payloads"))
    new_rows = gold.refresh_report(report, payments, batch)
    new_counts = new_rows.groupBy(*risk.REPORT_KEYS).agg(
        F.count("*").alias("new_transactions")
    )
    refreshed = Lookup.store(new_counts, risk.REPORT_KEYS).join(
        report.read(), nulls_match=True
    )
    return refreshed.fillna({"new_transactions": 0})


def gold_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stale the risk report is after merging raw payloads into the payments table."""
    table = _new_silver_table(spark)
    table.replace(load(spark, data_dir, "payments"))
    report = gold.write_report(spark, table.name, new_folder(spark, "report"))
    table.merge(
        silver.cleanse_batch_for_merge(load(spark, data_dir, "bronze_payloads"))
    )
    return audit.audit_report(report, table.read())


def gated_report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gated publish on payments, then gateway events; return the last published report."""
    payments_table_name = register(spark, data_dir, "payments")
    events_table = _new_silver_table(spark)
    events_table.replace(cleansing.cleanse(load(spark, data_dir, "gateway_events")))
    report_folder = new_folder(spark, "report")
    verdicts_folder = new_folder(spark, "verdicts")
    Location(spark, report_folder).make_folder()
    for run_number, table_name in enumerate(
        [payments_table_name, events_table.name], start=1
    ):
        gold.publish_if_gate_passes(
            spark, table_name, report_folder, verdicts_folder, run_number
        )
    return spark.read.schema(f"{risk.REPORT_SCHEMA}, run_number int").parquet(
        report_folder
    )


def hourly_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanse, gate and report stages on the raw payloads and return their outcomes."""
    raw_folder = dataset_path(data_dir, "bronze_payloads")
    report_folder = new_folder(spark, "report")
    try:
        outcomes = runs.run_batch(
            spark, raw_folder, _new_silver_table(spark), report_folder
        )
    except runs.GateHalted as error:
        outcomes = error.outcomes
    return create_status_df(spark, outcomes)


def quarantine_and_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk report from raw payloads, quarantining rows that fail the quality gate."""
    raw_folder = dataset_path(data_dir, "bronze_payloads")
    report_folder = new_folder(spark, "report")
    runs.run_batch(
        spark,
        raw_folder,
        _new_silver_table(spark),
        report_folder,
        new_folder(spark, "quarantine"),
    )
    return gold.read_report(spark, report_folder)


def topic_to_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the live topic and return its risk report, empty if the gate fails."""
    topic = FolderTopic(dataset_path(data_dir, "broker_records"), LIVE_TOPIC)
    raw_folder, checkpoint, report_folder = (
        new_folder(spark, name) for name in ("raw", "checkpoint", "report")
    )
    try:
        runs.run_from_topic(
            spark,
            topic,
            raw_folder,
            checkpoint,
            _new_silver_table(spark),
            report_folder,
        )
    except runs.GateHalted:
        Location(spark, report_folder).make_folder()
    return gold.read_report(spark, report_folder)


def staged_batch_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, validate and publish each topic's hourly batches, and return per-batch counts."""
    published_table, rejected_table = (
        ParquetTable(spark, new_folder(spark, name), staging.PUBLISHED_KEYS)
        for name in ("published", "held_back")
    )
    records = load(spark, data_dir, "broker_records")
    return staging.publish_hourly_batches(records, published_table, rejected_table)


def hourly_volume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly payment volume report and backfill it with late and corrected raw rows."""
    payments = load(spark, data_dir, "payments")
    folder = new_folder(spark, "hourly_volume")
    backfill.write_volume_report(payments, folder)
    batch = silver.cleanse_batch_for_merge(load(spark, data_dir, "bronze_payloads"))
    backfill.backfill_volume_report(batch, folder)
    return backfill.read_volume_report(spark, folder)


def bronze_erasure_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the raw payloads of users who requested erasure and return the remaining payloads."""
    folder = new_folder(spark, "raw")
    num_files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    load(spark, data_dir, "bronze_payloads").repartition(
        max(num_files, 2)
    ).write.parquet(folder)
    erasure.purge_raw(folder, load(spark, data_dir, "erasure_requests"))
    return bronze.read_raw(spark, folder)


def user_erasure_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete users who requested erasure from the table and return the three updated reports."""
    table = _new_silver_table(spark)
    requests = load(spark, data_dir, "erasure_requests")
    table.replace(load(spark, data_dir, "payments"))
    reports = {
        name: ParquetTable(spark, new_folder(spark, name), report.keys)
        for name, report in erasure.REPORTS.items()
    }
    erasure.store_reports(table, reports)
    receipts = ParquetTable(spark, new_folder(spark, "receipts"), erasure.RECEIPT_KEYS)
    erasure.erase_users(table, reports, receipts, requests)
    return erasure.read_reports(reports)
