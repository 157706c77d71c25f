"""The gateway's datasets, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk import schema
from txrisk.sources.scratch import unique_name

DATASET_SCHEMAS = {
    "gateway_events": schema.TRANSACTION_SCHEMA,
    "broker_records": schema.BROKER_RECORD_SCHEMA,
    "bronze_payloads": schema.RAW_SCHEMA,
    "payments": schema.TRANSACTION_SCHEMA,
    "consumer_commits": schema.CONSUMER_COMMIT_SCHEMA,
    "metric_samples": schema.METRIC_SAMPLE_SCHEMA,
    "fraud_reviews": schema.FRAUD_REVIEW_SCHEMA,
    "fx_rates": schema.FX_RATE_SCHEMA,
    "erasure_requests": schema.ERASURE_REQUEST_SCHEMA,
    "payment_adjustments": schema.ADJUSTMENT_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def register(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a dataset as a uniquely named temp view, for jobs that take a table name."""
    view_name = unique_name(name)
    load(spark, data_dir, name).createOrReplaceTempView(view_name)
    return view_name


def create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema, such as "id string, amount double"."""
    nulls = (
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in StructType.fromDDL(schema_ddl)
    )
    return spark.range(0).select(*nulls)


def create_status_df(spark: SparkSession, records: Sequence[Any]) -> DataFrame:
    """Create a DataFrame from a few job status records (dataclass instances of one type)."""

    def to_literal(value):
        return F.lit(value).cast("bigint") if type(value) is int else F.lit(value)

    structs = [
        F.struct(
            *(to_literal(value).alias(name) for name, value in asdict(record).items())
        )
        for record in records
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
