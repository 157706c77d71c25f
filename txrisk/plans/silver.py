"""Jobs that write the cleansed (Silver) table.

Exceptions always propagate, and a failed job leaves the table at its previous version.
"""

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators import cleansing
from txrisk.operators.changes import compute_upserts, filter_by_batch_ids
from txrisk.operators.parsing import parse_payloads
from txrisk.operators.quality import violates_gate_rules, with_repaired_currency
from txrisk.schema import TRANSACTION_FIELDS
from txrisk.sources.files import Location
from txrisk.sources.scratch import materialize, write_and_read
from txrisk.sources.tables import Table, require_same_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshCounts:
    loaded: int
    retained: int


def full_refresh(raw: DataFrame, table: Table) -> RefreshCounts:
    """Rebuild the table from all raw payloads, parsing and shuffling them only once.

    Row counts come from the file footers. Unlike metrics observed during the write,
    they stay exact when tasks are retried after an executor is lost.
    """
    table.replace(cleansing.cleanse_payloads(raw))
    counts = RefreshCounts(loaded=raw.count(), retained=table.read().count())
    log.info("loaded %d raw rows and retained %d", counts.loaded, counts.retained)
    return counts


def refresh_with_accounting(raw: DataFrame, table: Table) -> DataFrame:
    """Rebuild the table and return a one-row summary of raw row counts by cleansing outcome."""
    copy_count = F.count("*").alias("copies")
    deduplicated = materialize(
        cleansing.deduplicate_with_aggregates(parse_payloads(raw), copy_count), "lowest"
    )
    table.replace(deduplicated.filter(cleansing.is_valid()).select(*TRANSACTION_FIELDS))
    return cleansing.reconcile_row_counts(deduplicated)


def refresh_with_quarantine(
    raw: DataFrame, table: Table, quarantine_folder: str
) -> DataFrame:
    """Rebuild the table and write dropped payloads, with rejection reasons, to a new folder."""
    retained, dropped = cleansing.split_dropped(raw)
    quarantined = write_and_read(dropped, quarantine_folder)
    table.replace(retained)
    return quarantined


def quarantine_violations(table: Table, quarantine_folder: str) -> None:
    """Move rows that fail the quality gate from the table to quarantine.

    The quarantine is written first, so a failure between the two writes loses no data. Rows that
    are already quarantined are not appended again, although every refresh reloads them.
    """
    df = table.read()
    invalid_rows = df.filter(violates_gate_rules())
    if Location(table.spark, quarantine_folder).exists():
        quarantined = table.spark.read.schema(df.schema).parquet(quarantine_folder)
        invalid_rows = invalid_rows.subtract(quarantined)
    invalid_rows.write.mode("append").parquet(quarantine_folder)
    table.replace(df.filter(~violates_gate_rules()))


def readmit_repairable(table: Table, quarantine_folder: str) -> DataFrame:
    """Merge repairable rows back into the table and return each quarantined row with its outcome.

    The quarantine is left unchanged as an audit trail. If an ID is already in the table, from a
    producer's correction or an earlier run, the existing row is kept and the outcome is
    ``already_present``. Repairable rows after an ID's first in ``DEDUP_ORDER`` are ``duplicate``.
    """
    existing = table.read()
    classified = with_repaired_currency(
        table.spark.read.schema(existing.schema).parquet(quarantine_folder)
    )
    existing_ids = filter_by_batch_ids(
        existing.select("transaction_id", F.lit(True).alias("is_known")), classified
    )
    dedup_window = Window.partitionBy("transaction_id", "outcome")
    row_number = F.row_number().over(
        dedup_window.orderBy(*map(F.asc_nulls_last, cleansing.DEDUP_ORDER))
    )
    outcome = (
        F.when(F.col("outcome") != "readmitted", F.col("outcome"))
        .when(F.col("is_known"), "already_present")
        .when(row_number > 1, "duplicate")
        .otherwise("readmitted")
    )
    joined = classified.join(existing_ids, "transaction_id", "left").withColumn(
        "outcome", outcome
    )
    outcomes = materialize(joined.drop("is_known"), "outcomes")
    readmitted = outcomes.filter("outcome = 'readmitted'")
    repaired = readmitted.withColumn("currency", F.col("repaired_currency"))
    table.merge(repaired.select(*existing.columns))
    return outcomes


def cleanse_batch_for_merge(raw: DataFrame) -> DataFrame:
    """Parse and cleanse new payloads, dropping rows with a null ID, which a merge cannot match."""
    return cleansing.cleanse(
        parse_payloads(raw).filter(F.col("transaction_id").isNotNull())
    )


def merge_batch(batch: DataFrame, table: Table) -> DataFrame:
    """Upsert cleansed rows by ID and return the changed IDs with their ``merge_action``.

    Only new or changed rows are written, so the merge is idempotent. A batch whose column names
    or types differ from the table's is rejected.
    """
    require_same_schema(batch, table.read().dtypes)
    # Cleansing has already partitioned the batch by ID. Unlike writing to files, persisting to
    # executor disk preserves that partitioning, so the comparison avoids another shuffle.
    keyed_batch = batch.dropna(subset="transaction_id").persist(StorageLevel.DISK_ONLY)
    try:
        existing = filter_by_batch_ids(table.read(), keyed_batch)
        upserts = materialize(compute_upserts(existing, keyed_batch), "changed")
    finally:
        keyed_batch.unpersist()
    is_update = F.col("replaces.transaction_id").isNotNull()
    if not upserts.isEmpty():
        table.merge(
            upserts.select(*TRANSACTION_FIELDS), matched=upserts.filter(is_update)
        )
    action = F.when(is_update, "updated").otherwise("inserted")
    return upserts.select("transaction_id", action.alias("merge_action"))
