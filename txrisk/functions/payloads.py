"""Encode and parse the wire format: one UTF-8 JSON object per transaction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.schema import TRANSACTION_FIELDS, TRANSACTION_SCHEMA

# Matches a valid amount from ``parse_type_tagged_values``: a number, "NaN", "Infinity" or "-Infinity".
_TAGGED_AMOUNT_PATTERN = r"^(?:[^ {\[tf]| (?:NaN|-?Infinity)\z)"


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def encode_payload() -> Column:
    """Serialize the row's transaction fields to a UTF-8 encoded JSON object."""
    return F.to_json(F.struct(*TRANSACTION_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def parse_payload_struct(
    payload: Column, fields: Sequence[str] = TRANSACTION_FIELDS
) -> Column:
    """Parse the given transaction fields into a struct; a type mismatch nulls only that field."""
    return F.from_json(
        payload, StructType([TRANSACTION_SCHEMA[name] for name in fields])
    )


def parse_payload_entries(payload: Column) -> Column:
    """Parse top-level entries into a string map, keeping duplicate keys; null if malformed."""
    return F.from_json(payload, "map<string, string>")


def parse_type_tagged_values(payload: Column) -> Column:
    """Return the top-level values as text, tagging JSON strings with a leading space.

    Parsed as text, 12 and "12" are indistinguishable, so a space is first inserted after every
    quote. It becomes the first character of each string and is ignored between tokens.
    """
    for quote in ('"', "'"):
        payload = F.replace(payload, F.lit(quote), F.lit(f"{quote} "))
    return F.map_values(parse_payload_entries(payload))


def value_kind(marked: Column) -> Column:
    """Return the JSON type of a value from ``parse_type_tagged_values``."""
    first_char = F.left(marked, F.lit(1))
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def validate_parsed_amount(payload: Column, parsed_amount: Column) -> Column:
    """Validate the amount, reparsing the payload in the rare cases where ``from_json`` is lenient.

    ``from_json`` keeps an earlier number when the last duplicate ``amount`` key has the wrong type,
    and it parses strings such as "+INF" as infinity. Both cases must return null.
    """
    may_have_duplicate_key = F.octet_length(
        F.substring_index(payload, "amount", 2)
    ) < F.octet_length(payload)
    # The "amount" key can also be written with Unicode escapes.
    may_have_escaped_key = payload.contains("\\u006") | payload.contains("\\u007")
    is_infinite = F.abs(parsed_amount) == float("inf")

    position_from_end = F.array_position(
        F.reverse(F.map_keys(parse_payload_entries(payload))), "amount"
    )
    last_amount = F.get(
        F.reverse(parse_type_tagged_values(payload)),
        (position_from_end - 1).cast("int"),
    )
    is_valid = F.when(
        may_have_duplicate_key | may_have_escaped_key | is_infinite,
        last_amount.rlike(_TAGGED_AMOUNT_PATTERN),
    ).otherwise(True)
    return F.when(is_valid, parsed_amount)
