"""Commands for incremental updates and table maintenance."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from txrisk.analytics.adjustments import reconcile_and_write_exceptions
from txrisk.cli.options import (
    OUTPUT_OPTION,
    RAW_OPTION,
    REPORT_OPTION,
    CommandRegistry,
    write_or_show,
    folder,
    instant,
    int_option,
    option,
    optional_folder,
    table_from_args,
    table_options,
    read_transactions_from_args,
)
from txrisk.monitoring import consumers
from txrisk.operators.audit import audit_report
from txrisk.operators.changes import diff_versions
from txrisk.operators.risk import REPORT_KEYS
from txrisk.plans import backfill, bronze, gold, publishing, silver, staging
from txrisk.schema import (
    ADJUSTMENT_SCHEMA,
    BROKER_RECORD_SCHEMA,
    CONSUMER_COMMIT_SCHEMA,
)
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import ParquetTable
from txrisk.sources.topics import FolderTopic

commands = CommandRegistry()

_NEW_PAYLOADS_OPTION = folder("--raw", "the newly landed payloads")
_RECORDS_OPTION = folder("--records", "broker records as Parquet files")


@commands.add("merge", _NEW_PAYLOADS_OPTION, table_options)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert newly landed payloads into the cleansed table."""
    batch = silver.cleanse_batch_for_merge(bronze.read_raw(spark, args.raw))
    silver.merge_batch(batch, table_from_args(spark, args)).groupBy(
        "merge_action"
    ).count().show()


@commands.add(
    "readmit", folder("--quarantine", "the rows that failed the gate"), table_options
)
def readmit(spark: SparkSession, args: Namespace) -> None:
    """Restore quarantined rows whose only defect is case or whitespace in the currency code."""
    outcomes = silver.readmit_repairable(table_from_args(spark, args), args.quarantine)
    outcomes.groupBy("outcome").count().show()


@commands.add(
    "extend-report",
    _NEW_PAYLOADS_OPTION,
    table_options,
    option("--report-table", "the stored risk report", metavar="NAME", required=True),
)
def extend_report(spark: SparkSession, args: Namespace) -> None:
    """Add new, valid transactions to the stored risk report and to the cleansed table."""
    report = table_from_args(spark, args, REPORT_KEYS, args.report_table)
    batch = silver.cleanse_batch_for_merge(bronze.read_raw(spark, args.raw))
    gold.extend_report_and_table(report, table_from_args(spark, args), batch)


@commands.add("audit-report", table_options, REPORT_OPTION, OUTPUT_OPTION)
def audit_stored_report(spark: SparkSession, args: Namespace) -> int:
    """Compare the stored risk report with its table. Exits with 1 if the report is out of date."""
    report = gold.read_report(spark, args.report)
    findings = materialize(
        audit_report(report, read_transactions_from_args(spark, args)), "audit"
    )
    write_or_show(findings, args)
    return 0 if findings.filter("NOT is_current").isEmpty() else 1


@commands.add("backfill", _NEW_PAYLOADS_OPTION, table_options, REPORT_OPTION)
def backfill_volume(spark: SparkSession, args: Namespace) -> None:
    """Restate the hourly volume for late and corrected payloads, then merge them into the table."""
    batch = silver.cleanse_batch_for_merge(bronze.read_raw(spark, args.raw))
    backfill.restate_and_merge(table_from_args(spark, args), batch, args.report)


@commands.add(
    "stage",
    _RECORDS_OPTION,
    table_options,
    option(
        "--held-back", "the table for batches that fail", metavar="NAME", required=True
    ),
    instant(
        "--complete-until", "leave out the hour that holds this time, and later ones"
    ),
    OUTPUT_OPTION,
)
def stage(spark: SparkSession, args: Namespace) -> None:
    """Cleanse and validate each topic's hourly batches separately, and publish those that pass."""
    records = spark.read.schema(BROKER_RECORD_SCHEMA).parquet(args.records)
    published_table = table_from_args(spark, args, staging.PUBLISHED_KEYS)
    quarantine_table = table_from_args(
        spark, args, staging.PUBLISHED_KEYS, args.held_back
    )
    batches = staging.publish_hourly_batches(
        records, published_table, quarantine_table, args.complete_until
    )
    write_or_show(batches, args)


@commands.add(
    "diff",
    table_options,
    option("--old", "the earlier version", type=int, required=True),
    option("--new", "the later version (default: the current one)", type=int),
    OUTPUT_OPTION,
)
def diff(spark: SparkSession, args: Namespace) -> None:
    """List the transactions that changed between two versions of the cleansed table."""
    table = table_from_args(spark, args)
    write_or_show(diff_versions(table.read(args.old), table.read(args.new)), args)


@commands.add(
    "expired",
    folder("--table-folder", "the folder of a Parquet table"),
    int_option("--keep", "versions that are to stay readable", 24),
)
def expired(spark: SparkSession, args: Namespace) -> None:
    """Print the data folders referenced only by expired table versions. Nothing is deleted."""
    for path in ParquetTable(spark, args.table_folder, keys=()).expired_folders(
        args.keep
    ):
        print(path)


@commands.add(
    "compact",
    RAW_OPTION,
    folder("--target", "the new, compacted folder"),
    int_option("--file-mb", "size to aim for", bronze.DEFAULT_FILE_BYTES // 2**20),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw folder's small files into a new folder, and verify the copy."""
    bronze.compact_raw(spark, args.raw, args.target, args.file_mb * 2**20)


@commands.add(
    "replay-payments",
    table_options,
    folder("--topic-folder", "the topic to append to"),
    int_option("--partitions", "partitions of the topic; the same in every run", 12),
    option(
        "--run-number", "a run that is repeated adds nothing", type=int, required=True
    ),
)
def replay_payments(spark: SparkSession, args: Namespace) -> None:
    """Publish a table's payments with offsets that preserve per-user ordering for consumers."""
    topic = FolderTopic(args.topic_folder, partitions=args.partitions)
    publishing.replay_payments(
        read_transactions_from_args(spark, args), topic, args.run_number
    )


@commands.add(
    "reconcile",
    table_options,
    folder("--adjustments", "the bank's refunds and chargebacks"),
    folder("--exceptions", "a new folder for those that do not match their payment"),
)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile refunds and chargebacks against their payments, and write out the exceptions."""
    adjustments = spark.read.schema(ADJUSTMENT_SCHEMA).parquet(args.adjustments)
    statuses = reconcile_and_write_exceptions(
        adjustments, read_transactions_from_args(spark, args), args.exceptions
    )
    statuses.groupBy("status").count().show()


def _start_options(parser: ArgumentParser) -> None:
    start_group = parser.add_mutually_exclusive_group(required=True)
    optional_folder("--commits", "start from the positions that the readers committed")(
        start_group
    )
    optional_folder(
        "--after", "start from the positions that an earlier replay stored"
    )(start_group)


@commands.add(
    "replay-backlog",
    _RECORDS_OPTION,
    _start_options,
    folder("--backlog", "a new folder for the unread records"),
    folder("--positions", "a new folder for the positions after the delivery"),
)
def replay_backlog(spark: SparkSession, args: Namespace) -> None:
    """Replay the unconsumed broker records for each stopped consumer."""
    records = spark.read.schema(BROKER_RECORD_SCHEMA).parquet(args.records)
    if args.after:
        start_offsets = consumers.get_offsets_after_replay(
            spark.read.parquet(args.after)
        )
    else:
        commits = spark.read.schema(CONSUMER_COMMIT_SCHEMA).parquet(args.commits)
        start_offsets = consumers.get_resume_offsets(commits)
    consumers.replay_backlog(start_offsets, records, args.backlog, args.positions).show(
        truncate=False
    )
