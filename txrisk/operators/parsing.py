"""Decode broker records into raw payloads and parse them into typed transaction fields."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.payloads import (
    validate_parsed_amount,
    decode_text,
    parse_payload_struct,
)
from txrisk.functions.times import event_time
from txrisk.operators.spreading import repartition_small_input
from txrisk.schema import PAYLOAD_COLUMN, TRANSACTION_FIELDS


def _expand_without_inlining(struct_col: Column) -> Column:
    """Expand a struct into columns that downstream filters and projections cannot inline.

    Otherwise Catalyst duplicates the parsing expression in every predicate it pushes down.
    """
    return F.inline(F.array(struct_col))


def decode_records(records: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Decode each record's value to a ``json_payload`` string, followed by the ``keep`` columns."""
    return records.select(decode_text(F.col("value")).alias(PAYLOAD_COLUMN), *keep)


def parse_payloads(
    raw: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = TRANSACTION_FIELDS
) -> DataFrame:
    """Parse each payload into a row of typed ``fields``, all null if the payload is malformed."""
    payload = F.col(PAYLOAD_COLUMN)
    parsed = repartition_small_input(raw).select(
        "*", _expand_without_inlining(parse_payload_struct(payload, fields))
    )
    if "amount" in fields:
        parsed = parsed.withColumn(
            "amount", validate_parsed_amount(payload, F.col("amount"))
        )
    return parsed.select(*keep, *fields)


def parse_records(
    records: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] = TRANSACTION_FIELDS,
) -> DataFrame:
    """Decode and parse broker records from a batch or streaming DataFrame."""
    return parse_payloads(decode_records(records, keep), keep, fields)


def has_no_fields() -> Column:
    """Return true if every parsed transaction field is null."""
    return reduce(and_, (F.col(name).isNull() for name in TRANSACTION_FIELDS))


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null if ``timestamp`` cannot be parsed as an instant."""
    return transactions.select(
        "*", _expand_without_inlining(F.struct(event_time().alias("event_time")))
    )


def filter_with_event_time(transactions: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop the transactions where it is null."""
    return with_event_time(transactions).filter(F.col("event_time").isNotNull())
