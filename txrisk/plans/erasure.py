"""Apply user erasure requests to the raw folder, the cleansed table and the reports.

Each job first publishes the purged data atomically, then cleans up the superseded files. The
library deletes only files created by the current run. Any others are returned as ``leftovers``,
and the erasure is complete only once their owner has removed them. An interrupted job is safe to
retry.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.payloads import parse_payload_struct
from txrisk.operators.lookups import Lookup, lookup_join
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.risk import REPORT_KEYS, merchant_risk, user_risk
from txrisk.operators.volume import HOURLY_VOLUME_KEYS, hourly_volume
from txrisk.schema import PAYLOAD_COLUMN
from txrisk.session import run_concurrently
from txrisk.sources.files import Location
from txrisk.sources.scratch import remove_owned_folders
from txrisk.sources.tables import ParquetTable

log = logging.getLogger(__name__)

RECEIPT_KEYS = ("request_id",)


@dataclass(frozen=True)
class ReportSpec:
    keys: tuple[str, ...]
    of_payments: Callable[[DataFrame], DataFrame]


REPORTS = {
    "user_risk": ReportSpec(REPORT_KEYS, user_risk),
    "merchant_risk": ReportSpec(("merchant_id", "currency"), merchant_risk),
    "hourly_volume": ReportSpec(
        HOURLY_VOLUME_KEYS,
        lambda df: hourly_volume(
            filter_with_event_time(df.filter(is_finite("amount")))
        ),
    ),
}


@dataclass(frozen=True)
class ErasureResult:
    """Counts of erased and retained rows, and the folders that may still contain erased data."""

    erased: int
    kept: int
    leftovers: list[str]


def purge_raw(folder: str, requests: DataFrame) -> ErasureResult:
    """Delete the requesting users' raw payloads so that a full refresh cannot restore them.

    Malformed payloads have no ``user_id``, so any payload with a requested id between two quotes,
    or between a quote and either end, is also deleted. The folder is replaced by a plain Parquet
    folder, so point the ingestion stream at a new folder first.
    """
    spark = requests.sparkSession
    user_lookup = _build_erasure_lookup(requests)
    location = Location(spark, folder)
    payload = F.col(PAYLOAD_COLUMN)
    location.finish_replacing()
    raw_df = spark.read.parquet(folder)
    hashed_df = raw_df.withColumn("_digest", F.unhex(F.sha2(payload, 256)))

    tokens = F.array_append(
        F.split(payload, "[\"']"), parse_payload_struct(payload, ["user_id"]).user_id
    )
    tokens_df = hashed_df.select(
        "_digest", F.explode(F.array_distinct(tokens)).alias("user_id")
    )
    # Most tokens are field names or punctuation and can be ruled out by length before the join.
    id_length = F.octet_length("user_id")
    min_length, max_length = user_lookup.rows.agg(
        F.min(id_length), F.max(id_length)
    ).first()
    candidates_df = tokens_df.filter(id_length.between(min_length, max_length))
    purge_lookup = Lookup.store(
        user_lookup.join(candidates_df, "semi").select("_digest").distinct(),
        ["_digest"],
    )

    total_count = raw_df.count()
    if not purge_lookup.rows.isEmpty():
        location.replace_parquet(
            purge_lookup.join(hashed_df, "anti").drop("_digest").write
        )
    retained_count = spark.read.parquet(folder).count()
    superseded = location.superseded()
    remaining_folders = remove_owned_folders(
        spark, [str(superseded / name) for name in superseded.visible_names()]
    )
    log.info(
        "purged %d payloads from %s and kept %d",
        total_count - retained_count,
        folder,
        retained_count,
    )
    return ErasureResult(
        total_count - retained_count, retained_count, remaining_folders
    )


def erase_users(
    table: ParquetTable,
    reports: Mapping[str, ParquetTable],
    receipts: ParquetTable,
    requests: DataFrame,
) -> ErasureResult:
    """Delete the requesting users' payments from the table and rebuild the named ``REPORTS``.

    Receipts for new requests are written first, while ``erased_payments`` can still be counted.
    """
    user_lookup = _build_erasure_lookup(requests)
    payments_df = table.read()
    counts_df = user_lookup.join(payments_df, "semi").groupBy("user_id").count()
    count_lookup = Lookup.store(
        counts_df.toDF("user_id", "erased_payments"), ["user_id"]
    )
    receipts_df = (
        count_lookup.join(requests.distinct())
        .fillna(0, "erased_payments")
        .drop("user_id")
    )
    receipts.create_if_missing(receipts_df.schema)
    receipts.merge(
        lookup_join(
            receipts_df, receipts.read().select(*RECEIPT_KEYS), RECEIPT_KEYS, "anti"
        )
    )

    erased_count = count_lookup.rows.agg(F.sum("erased_payments")).first()[0] or 0
    if erased_count:
        table.replace(user_lookup.join(payments_df, "anti"))
    store_reports(table, reports)
    superseded = [
        folder
        for target in (table, *reports.values())
        for folder in target.expired_folders(1)
    ]
    log.info("erased %d payments", erased_count)
    return ErasureResult(
        erased_count,
        table.read().count(),
        remove_owned_folders(table.spark, superseded),
    )


def store_reports(table: ParquetTable, reports: Mapping[str, ParquetTable]) -> None:
    """Rebuild any report that was not built from the table's current version.

    An incremental update would not work: distinct counts cannot be decremented, and no old file
    may remain in use.
    """
    payments_df = table.read()
    version = f"version {table.latest_version()}"

    def rebuild_if_stale(name: str) -> None:
        if not reports[name].has_batch(version):
            reports[name].replace(REPORTS[name].of_payments(payments_df), version)

    run_concurrently(table.spark, rebuild_if_stale, reports)


def read_reports(reports: Mapping[str, ParquetTable]) -> DataFrame:
    """Union all ``REPORTS`` into one DataFrame, filling missing columns with nulls."""
    column_mapping = {
        "total_transactions": "transaction_count",
        "unique_merchants_visited": "counterparties",
        "unique_users": "counterparties",
        "total_volume_spent": "volume",
    }
    report_dfs = (
        reports[name]
        .read()
        .withColumnsRenamed(column_mapping)
        .withColumn("report_name", F.lit(name))
        for name in REPORTS
    )
    dimension_cols = ("report_name", "user_id", "merchant_id", "hour_start", "currency")
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    )
    return combined_df.select(
        *dimension_cols, "transaction_count", "counterparties", "volume"
    )


def _build_erasure_lookup(requests: DataFrame) -> Lookup:
    """Build a lookup of ids to erase, skipping null and empty ids to protect anonymous payments."""
    return Lookup.store(
        requests.filter("user_id != ''").select("user_id").distinct(), ["user_id"]
    )
