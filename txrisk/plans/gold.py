"""Jobs that write the risk (Gold) report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.changes import filter_by_batch_ids
from txrisk.operators.lookups import build_key_filter
from txrisk.operators.quality import violates_gate_rules
from txrisk.operators.risk import (
    REPORT_COLUMNS,
    REPORT_KEYS,
    REPORT_SCHEMA,
    hourly_user_risk,
    user_risk,
)
from txrisk.plans.gate import GateVerdict, check_table
from txrisk.sources.datasets import create_status_df
from txrisk.sources.files import Location
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import Table


def _overwrite_report(report: DataFrame, folder: str) -> DataFrame:
    """Replace the existing report once the new one is fully written.

    Raises ``FileExistsError`` if the folder contains anything else, as the path is likely wrong.
    """
    spark = report.sparkSession
    target = Location(spark, folder)
    if (visible_count := target.count("[!_.]*")) and not (
        visible_count == target.count("part-*")
        and set(REPORT_COLUMNS) <= set(spark.read.parquet(folder).columns)
    ):
        raise FileExistsError(f"{folder} holds something other than a risk report")
    target.replace_parquet(report.write)
    return spark.read.schema(report.schema).parquet(folder)


def write_report(
    spark: SparkSession, table_name: str, report_folder: str, hourly: bool = False
) -> DataFrame:
    """Overwrite the report folder and read it back, so a preview doesn't rerun the aggregation."""
    build_report = hourly_user_risk if hourly else user_risk
    return _overwrite_report(build_report(spark.table(table_name)), report_folder)


def read_report(spark: SparkSession, report_folder: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(report_folder)


def publish_if_gate_passes(
    spark: SparkSession,
    table_name: str,
    report_folder: str,
    verdicts_folder: str,
    run_number: int,
) -> GateVerdict:
    """Run the quality gate, record the verdict, and overwrite the report only if it passes."""
    verdict = check_table(spark, table_name)
    verdict_df = create_status_df(spark, [verdict]).withColumn(
        "run_number", F.lit(run_number)
    )
    verdict_df.write.mode("append").parquet(verdicts_folder)
    if verdict.passed:
        report_df = user_risk(spark.table(table_name)).withColumn(
            "run_number", F.lit(run_number)
        )
        _overwrite_report(report_df, report_folder)
    return verdict


def refresh_report(
    report: Table, existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Incrementally apply a cleansed batch to a stored report built from ``existing_df``.

    Rows that violate the gate rules or whose id already exists are ignored. Distinct counts and
    rounded sums are not additive, so the affected groups are recomputed from their source rows,
    which also makes the refresh idempotent. Returns the new rows, which must be added to
    ``existing_df`` before the next batch.
    """
    valid_df = materialize(batch_df.filter(~violates_gate_rules()), "batch")
    existing_ids_df = filter_by_batch_ids(
        existing_df.select("transaction_id"), valid_df
    )
    new_df = materialize(
        valid_df.join(existing_ids_df, "transaction_id", "anti"), "new"
    )
    filter_affected_groups = build_key_filter(new_df, REPORT_KEYS)
    report.merge(user_risk(filter_affected_groups(existing_df).unionByName(new_df)))
    return new_df


def extend_report_and_table(report: Table, table: Table, batch_df: DataFrame) -> None:
    """Add a batch's new transactions to the cleansed table and its report.

    The report is updated first, so after a failure between the writes the rows still count as new
    and the run can be retried. A missing report is built from the table.
    """
    if not report.exists():
        report.replace(user_risk(table.read()))
    table.merge(refresh_report(report, table.read(), batch_df))
