"""Validate events against the data contract before publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.payloads import encode_payload
from txrisk.schema import TRANSACTION_FIELDS


def has_valid_amount() -> Column:
    """Return true if the amount is finite and above 0. Never null."""
    return is_finite("amount") & (F.col("amount") > 0)


def _is_field_valid(field: str) -> Column:
    return has_valid_amount() if field == "amount" else F.col(field).isNotNull()


def _meets_contract() -> Column:
    all_valid = F.lit(True)
    for field in TRANSACTION_FIELDS:
        all_valid &= _is_field_valid(field)
    return all_valid


def split_by_contract(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into accepted and rejected, listing each rejected event's ``faulty_fields``.

    Every field must be non-null, and the amount must be finite and positive. The predicate is never
    null, so each event appears in exactly one output.
    """
    events = events.select(*TRANSACTION_FIELDS)
    invalid_fields = F.concat_ws(
        ",", *(F.when(~_is_field_valid(name), name) for name in TRANSACTION_FIELDS)
    )
    rejected = events.filter(~_meets_contract()).withColumn(
        "faulty_fields", invalid_fields
    )
    return events.filter(_meets_contract()), rejected


def to_messages(events: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Serialize events as broker messages, keyed by user so a user's events share a partition."""
    key = F.col("user_id").cast("binary")
    return events.select(
        key.alias("key"), encode_payload().alias("value"), *passthrough_cols
    )
