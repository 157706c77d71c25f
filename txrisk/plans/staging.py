"""Write, audit, publish: readers only ever see hourly batches that have passed the gate."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.times import HOUR, instant_at, period_start
from txrisk.operators.cleansing import cleanse
from txrisk.operators.lookups import Lookup, lookup_join
from txrisk.operators.parsing import parse_records
from txrisk.operators.quality import compute_gate_counts, total_violations
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import Table

BATCH_KEYS = ("topic", "hour_start")
PUBLISHED_KEYS = (*BATCH_KEYS, "transaction_id")


def publish_hourly_batches(
    records: DataFrame,
    published: Table,
    held_back: Table,
    complete_until: datetime | None = None,
) -> DataFrame:
    """Cleanse and gate each topic's hours on their own; publish a batch whole or not at all.

    All batches are handled in the same few jobs, however many there are. Failed ones are kept in
    ``held_back``. A batch is published only once, so on a live topic pass ``complete_until`` to
    leave out the hour that is still filling. Both tables have the keys ``PUBLISHED_KEYS``.
    Returns one row of counts per batch.
    """
    records = records.withColumn("hour_start", period_start("record_ts", HOUR))
    if complete_until:
        records = records.filter(
            F.col("record_ts") < period_start(F.lit(complete_until), HOUR)
        )

    staged = materialize(
        cleanse(parse_records(records, BATCH_KEYS), BATCH_KEYS), "staged"
    )
    audit = compute_gate_counts(staged, BATCH_KEYS).select(
        *BATCH_KEYS,
        F.col("total_records").alias("staged_rows"),
        total_violations().alias("violations"),
    )
    verdicts = Lookup.store(audit, BATCH_KEYS)
    judged = verdicts.join(staged, "inner")

    # Only published files from the first staged hour on need to be read, not the whole history.
    first_hour = verdicts.rows.agg(F.min(F.unix_micros("hour_start"))).first()[0]
    is_recent = F.col("hour_start") >= instant_at(first_hour)

    passing = judged.filter(F.col("violations") == 0).select(*staged.columns)
    if published.exists():
        already_out = published.read().filter(is_recent).select(*BATCH_KEYS).distinct()
        passing = lookup_join(passing, already_out, BATCH_KEYS, "anti")
    failing = judged.filter(F.col("violations") > 0).select(*staged.columns)
    for table, rows in ((held_back, failing), (published, passing)):
        table.create_if_missing(staged.schema)
        table.merge(rows)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*BATCH_KEYS).agg(F.count("*").alias(name))

    visible = published.read().filter(is_recent)
    return (
        counted(records, "records")
        .join(verdicts.rows, list(BATCH_KEYS), "left")
        .join(counted(visible, "published_rows"), list(BATCH_KEYS), "left")
        .fillna(0)
    )
