"""Read the raw (Bronze) folder and compact the small files produced by ingestion."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import RAW_SCHEMA
from txrisk.sources.files import Location
from txrisk.sources.scratch import unique_name, write_and_read

log = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 128 * 1024 * 1024


class CompactionMismatch(RuntimeError):
    """Raised when the compacted files' row count or checksum differs from the source's."""


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw payloads. For streaming output, only committed files are read."""
    return spark.read.schema(RAW_SCHEMA).parquet(folder)


def compute_fingerprint(rows: DataFrame) -> tuple:
    """Return the row count and a checksum to detect missing or duplicated rows.

    Both are independent of row order and file layout.
    """
    row_hash = F.xxhash64(*rows.columns).cast("decimal(20,0)")
    return tuple(rows.agg(F.count("*"), F.sum(row_hash)).first())


def compact_raw(
    spark: SparkSession, folder: str, target: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> None:
    """Compact a raw folder into the new folder ``target``, in files of about ``file_bytes``.

    Files are coalesced without a shuffle. ``target`` appears only after the copy has been
    validated against the source, which is never modified.
    """
    destination = Location(spark, target)
    if destination.exists():
        raise FileExistsError(str(destination))
    source_df = spark.read.parquet(folder)
    num_files = max(1, math.ceil(Location(spark, folder).size() / file_bytes))

    staging_path = f"{destination}.{unique_name('staging')}"
    compacted_df = write_and_read(source_df.coalesce(num_files), staging_path)
    expected = compute_fingerprint(source_df)
    actual = compute_fingerprint(compacted_df)
    if actual != expected:
        raise CompactionMismatch(
            f"{staging_path} has rows and hash sum {actual}, not {expected}"
        )
    Location(spark, staging_path).move_to(destination)
    log.info(
        "compacted %d rows into at most %d files in %s",
        expected[0],
        num_files,
        destination,
    )
