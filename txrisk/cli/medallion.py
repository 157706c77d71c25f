"""Commands for the medallion pipeline: publish, land, cleanse, validate and report."""

from argparse import Namespace

from pyspark.sql import SparkSession

from txrisk.cli.options import (
    RAW_OPTION,
    REPORT_OPTION,
    CommandRegistry,
    folder,
    int_option,
    option,
    optional_folder,
    read_stream_from_args,
    stream_run_from_args,
    stream_options,
    bool_option,
    table_from_args,
    table_options,
    topic_from_args,
    topic_options,
)
from txrisk.operators.quality import violations
from txrisk.operators.risk import get_top_spenders
from txrisk.plans import gold, publishing, runs, silver
from txrisk.plans.bronze import read_raw
from txrisk.plans.gate import check_table
from txrisk.schema import TRANSACTION_SCHEMA
from txrisk.streaming import landing
from txrisk.streaming.runner import await_all

commands = CommandRegistry()

_RUN_OPTIONS = (
    RAW_OPTION,
    table_options,
    REPORT_OPTION,
    optional_folder(
        "--quarantine", "move rows that fail the gate here and report on the rest"
    ),
    int_option("--retries", "further attempts for a stage that raises", 1),
    int_option("--retry-seconds", "pause before a further attempt", 300),
)


@commands.add(
    "publish",
    folder("--events", "the gateway's typed events"),
    topic_options,
    optional_folder(
        "--rejects", "add the rejected events here, with the fields at fault"
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Validate events and publish the accepted ones as JSON, keyed by user."""
    events = spark.read.schema(TRANSACTION_SCHEMA).parquet(args.events)
    publishing.publish_events(events, topic_from_args(args), args.rejects)


@commands.add(
    "land",
    topic_options,
    RAW_OPTION,
    stream_options,
    bool_option(
        "--keep-position", "also store each record's partition, offset and broker time"
    ),
)
def land(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's values to the raw folder, unchanged and exactly once."""
    metadata_columns = landing.broker_position_columns() if args.keep_position else ()
    await_all(
        landing.land_records(
            read_stream_from_args(spark, args),
            args.raw,
            stream_run_from_args(args),
            metadata_columns,
        )
    )


@commands.add(
    "cleanse",
    RAW_OPTION,
    table_options,
    optional_folder(
        "--dropped", "a new folder for the dropped payloads and the reasons"
    ),
)
def cleanse(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cleansed table from all raw payloads."""
    raw_df = read_raw(spark, args.raw)
    table = table_from_args(spark, args)
    if args.dropped:
        silver.refresh_with_quarantine(raw_df, table, args.dropped).groupBy(
            "reason"
        ).count().show()
    else:
        silver.full_refresh(raw_df, table)


@commands.add("cleanse-and-count", RAW_OPTION, table_options)
def cleanse_and_count(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cleansed table and show how many rows each step dropped."""
    silver.refresh_with_accounting(
        read_raw(spark, args.raw), table_from_args(spark, args)
    ).show()


@commands.add(
    "gate",
    table_options,
    optional_folder(
        "--violations", "a new folder for the offending rows, if there are any"
    ),
)
def gate(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks. Exits with 1 if a rule is violated or the table is unreadable."""
    gate_result = check_table(spark, table_from_args(spark, args).name)
    if args.violations and not gate_result.passed:
        violations(spark.table(args.table)).write.parquet(args.violations)
    return 0 if gate_result.passed else 1


@commands.add(
    "report",
    table_options,
    REPORT_OPTION,
    bool_option("--hourly", "split by hour of event time"),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the risk report and show its top five rows by spend."""
    report_df = gold.write_report(
        spark, table_from_args(spark, args).name, args.report, args.hourly
    )
    get_top_spenders(report_df).show(truncate=False)


@commands.add(
    "gated-report",
    table_options,
    REPORT_OPTION,
    folder("--verdicts", "the log of all runs' verdicts"),
    option(
        "--run-number",
        "stored with the verdict and the report",
        type=int,
        required=True,
    ),
)
def gated_report(spark: SparkSession, args: Namespace) -> int:
    """Run the quality gate and log the result; replace the report only if the table passes."""
    table_name = table_from_args(spark, args).name
    gate_result = gold.publish_if_gate_passes(
        spark, table_name, args.report, args.verdicts, args.run_number
    )
    return 0 if gate_result.passed else 1


@commands.add("run", *_RUN_OPTIONS)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run the hourly pipeline: cleanse, validate and report, halting if the quality gate fails."""
    retry_policy = runs.RetryPolicy(args.retries, args.retry_seconds)
    runs.run_batch(
        spark,
        args.raw,
        table_from_args(spark, args),
        args.report,
        args.quarantine,
        retry_policy,
    )


@commands.add(
    "land-and-run",
    topic_options,
    folder("--checkpoint", "the landing's progress"),
    *_RUN_OPTIONS
)
def land_and_run(spark: SparkSession, args: Namespace) -> None:
    """Ingest new records from the topic, then cleanse, validate and report."""
    runs.run_from_topic(
        spark,
        topic_from_args(args),
        args.raw,
        args.checkpoint,
        table_from_args(spark, args),
        args.report,
        args.quarantine,
        runs.RetryPolicy(args.retries, args.retry_seconds),
    )
