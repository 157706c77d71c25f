"""Commands that process user data erasure requests."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from txrisk.cli.options import (
    RAW_OPTION,
    CommandRegistry,
    UsageError,
    folder,
    table_from_args,
    table_options,
)
from txrisk.plans import erasure
from txrisk.schema import ERASURE_REQUEST_SCHEMA
from txrisk.sources.tables import ParquetTable

log = logging.getLogger(__name__)

commands = CommandRegistry()

_REQUESTS_OPTION = folder("--requests", "the users' requests for erasure")


@commands.add("purge-raw", RAW_OPTION, _REQUESTS_OPTION)
def purge_raw(spark: SparkSession, args: Namespace) -> int:
    """Remove the requesting users' payloads from a raw folder that no stream writes to any more.

    Prints the superseded folders, and exits with 1 until you have deleted them.
    """
    return _report_outcome(erasure.purge_raw(args.raw, _read_requests(spark, args)))


@commands.add("erase", table_options, _REQUESTS_OPTION)
def erase(spark: SparkSession, args: Namespace) -> int:
    """Remove the requesting users from the cleansed table and restate its reports.

    Reports and erasure receipts are stored in the tables NAME_user_risk, NAME_merchant_risk,
    NAME_hourly_volume and NAME_erasures. Prints the folders of older versions, and exits with 1
    until you have deleted them.
    """
    table = table_from_args(spark, args)
    if not isinstance(table, ParquetTable):
        raise UsageError(
            "erase a catalog table with its own DELETE and expiry of snapshots"
        )
    reports = {
        name: table_from_args(spark, args, report.keys, f"{args.table}_{name}")
        for name, report in erasure.REPORTS.items()
    }
    receipts = table_from_args(
        spark, args, erasure.RECEIPT_KEYS, f"{args.table}_erasures"
    )
    return _report_outcome(
        erasure.erase_users(table, reports, receipts, _read_requests(spark, args))
    )


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(ERASURE_REQUEST_SCHEMA).parquet(args.requests)


def _report_outcome(outcome: erasure.ErasureResult) -> int:
    if not outcome.leftovers:
        return 0
    log.error("the erasure is complete only once the listed folders have been deleted")
    print(*outcome.leftovers, sep="\n")
    return 1
