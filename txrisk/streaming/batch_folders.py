"""An append-only sink for micro-batch jobs, with one subdirectory per batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk.sources.datasets import create_empty_df
from txrisk.sources.files import Location


def write_batch(df: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Write a batch atomically and idempotently, so readers see it once even after a replay.

    Returns the batch read back from storage.
    """
    target = Location(df.sparkSession, path) / f"batch_id={batch_id}"
    if not target.exists():
        target.create_parquet(df.write)
    return df.sparkSession.read.schema(df.schema).parquet(str(target))


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read all batches written so far, or return an empty DataFrame if there are none."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")
