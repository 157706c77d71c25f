"""Schemas and constants for the payment datasets."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The gateway's settlement currencies. Any other code fails the quality gate.
KNOWN_CURRENCIES = ("USD", "EUR", "GBP", "NPR", "JPY")

# The production payments topic, and the only required column in the raw data.
LIVE_TOPIC = "live_transactions"
PAYLOAD_COLUMN = "json_payload"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Message and storage schema. ``timestamp`` comes from the producer's clock and is kept as a string.
TRANSACTION_SCHEMA = _build_schema(
    transaction_id=StringType(),
    user_id=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    merchant_id=StringType(),
    timestamp=StringType(),
    ip_address=StringType(),
)
TRANSACTION_FIELDS = tuple(TRANSACTION_SCHEMA.fieldNames())
TRANSACTION_KEYS = ("transaction_id",)

RAW_SCHEMA = _build_schema(json_payload=StringType())

BROKER_RECORD_SCHEMA = _build_schema(
    topic=StringType(),
    partition_id=LongType(),
    record_offset=LongType(),
    record_ts=TimestampType(),
    key=BinaryType(),
    value=BinaryType(),
)

CONSUMER_COMMIT_SCHEMA = _build_schema(
    consumer_group=StringType(),
    topic=StringType(),
    partition_id=LongType(),
    committed_offset=LongType(),
    committed_at=TimestampType(),
)

METRIC_SAMPLE_SCHEMA = _build_schema(
    metric_name=StringType(),
    broker_node=StringType(),
    topic=StringType(),
    partition_id=LongType(),
    scraped_at=TimestampType(),
    sample_value=DoubleType(),
)

FRAUD_REVIEW_SCHEMA = _build_schema(
    review_id=LongType(),
    transaction_id=StringType(),
    is_fraud=BooleanType(),
    reviewed_at=TimestampType(),
)

FX_RATE_SCHEMA = _build_schema(
    currency=StringType(),
    valid_from=TimestampType(),
    usd_per_unit=DoubleType(),
)

ERASURE_REQUEST_SCHEMA = _build_schema(
    request_id=LongType(),
    user_id=StringType(),
    requested_at=TimestampType(),
)

ADJUSTMENT_SCHEMA = _build_schema(
    adjustment_id=LongType(),
    transaction_id=StringType(),
    kind=StringType(),
    amount=DoubleType(),
    booked_at=TimestampType(),
)
