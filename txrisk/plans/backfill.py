"""Build and backfill the hourly volume report, partitioned by event date.

The report folder also stores the parsed source columns, partitioned the same way. Restating a date
therefore reads that date's partition, and only the transaction ids from the others.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import utc_date
from txrisk.operators.lookups import Lookup
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.volume import HOURLY_VOLUME_SCHEMA, hourly_volume
from txrisk.plans.silver import merge_batch
from txrisk.schema import TRANSACTION_KEYS
from txrisk.sources.files import Location
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import Table

log = logging.getLogger(__name__)

# The leading underscore hides this subfolder from readers of the report.
_COUNTED_FOLDER = "_counted"
_COUNTED_SCHEMA = (
    "transaction_id string, amount double, currency string, event_time timestamp"
)


def write_volume_report(payments: DataFrame, folder: str) -> None:
    """Write the full report to a new folder, which appears only if the build completes."""
    with Location(payments.sparkSession, folder).creating() as staging:
        _by_day(_select_countable_payments(payments)).parquet(
            f"{staging}/{_COUNTED_FOLDER}/days"
        )
        report_df = _compute_volume_with_date(
            _read_counted_payments(payments.sparkSession, str(staging))
        )
        _by_day(report_df).mode("append").parquet(str(staging))


def read_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    report_df = spark.read.schema(f"{HOURLY_VOLUME_SCHEMA}, event_date date").parquet(
        folder
    )
    return report_df.drop("event_date")


def backfill_volume_report(batch_df: DataFrame, folder: str) -> list[date]:
    """Restate the stored report for a cleansed batch of upserts and return the affected dates.

    Only date partitions that gain a row or lose a replaced one are rewritten. They are recomputed
    from their payments, so the backfill is idempotent.
    """
    existing_df = _read_counted_payments(batch_df.sparkSession, folder)
    batch_df = materialize(
        batch_df.select("transaction_id", "amount", "currency", "timestamp"), "batch"
    )
    id_lookup = Lookup.store(batch_df.select("transaction_id"), TRANSACTION_KEYS)
    incoming_df = _select_countable_payments(batch_df)

    replaced_df = id_lookup.join(
        _filter_by_dates(
            _collect_event_dates(id_lookup.join(existing_df, "semi")), existing_df
        ),
        "semi",
    )
    # A payment redelivered unchanged appears on both sides of the union and affects no partition.
    occurrences_df = (
        replaced_df.unionByName(incoming_df).groupBy(*existing_df.columns).count()
    )
    affected_dates = _collect_event_dates(occurrences_df.filter("count = 1"))
    if affected_dates:
        unchanged_df = id_lookup.join(
            _filter_by_dates(affected_dates, existing_df), "anti"
        )
        restated_df = materialize(
            unchanged_df.unionByName(_filter_by_dates(affected_dates, incoming_df)),
            "restated",
        )
        empty_dates = sorted(
            set(affected_dates).difference(_collect_event_dates(restated_df))
        )
        # Write the report first, so a retry after a failure between writes detects the same dates.
        _overwrite_date_partitions(
            _compute_volume_with_date(restated_df), empty_dates, folder
        )
        _overwrite_date_partitions(
            restated_df, empty_dates, f"{folder}/{_COUNTED_FOLDER}/days"
        )
    log.info("restated %d days in %s", len(affected_dates), folder)
    return affected_dates


def restate_and_merge(table: Table, batch_df: DataFrame, folder: str) -> list[date]:
    """Apply a cleansed batch to the report, building it if missing, then upsert into the table.

    Both steps are idempotent, so a run that fails between them can be retried.
    """
    if not Location(table.spark, folder).exists():
        write_volume_report(table.read(), folder)
    batch_df = materialize(batch_df, "batch")
    affected_dates = backfill_volume_report(batch_df, folder)
    merge_batch(batch_df, table)
    return affected_dates


def _select_countable_payments(payments: DataFrame) -> DataFrame:
    valid_df = filter_with_event_time(payments.filter(is_finite("amount")))
    event_date = utc_date("event_time").alias("event_date")
    return valid_df.select(
        "transaction_id", "amount", "currency", "event_time", event_date
    )


def _read_counted_payments(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(f"{_COUNTED_SCHEMA}, event_date date")
    return reader.parquet(f"{folder}/{_COUNTED_FOLDER}/days")


def _compute_volume_with_date(payments_df: DataFrame) -> DataFrame:
    return hourly_volume(payments_df).withColumn("event_date", utc_date("hour_start"))


def _collect_event_dates(rows: DataFrame) -> list[date]:
    return sorted(
        row.event_date for row in rows.select("event_date").distinct().collect()
    )


def _filter_by_dates(days: Sequence[date], rows: DataFrame) -> DataFrame:
    """Filter by event date, using literals to enable partition pruning."""
    return rows.filter(F.col("event_date").isin(days))


def _by_day(rows: DataFrame) -> DataFrameWriter:
    """Return a date-partitioned writer, rebalanced to limit small files and split large dates."""
    return rows.hint("rebalance", "event_date").write.partitionBy("event_date")


def _overwrite_date_partitions(
    rows: DataFrame, empty_dates: Sequence[date], folder: str
) -> None:
    _by_day(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        folder
    )
    # Dynamic partition overwrite skips dates with no remaining rows, so clear those explicitly.
    empty_df = rows.drop("event_date").limit(0)
    for event_date in empty_dates:
        empty_df.write.mode("overwrite").parquet(f"{folder}/event_date={event_date}")
