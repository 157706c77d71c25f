"""Profile incoming data, including issues that the quality gate cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.payloads import (
    parse_type_tagged_values,
    parse_payload_entries,
    value_kind,
)
from txrisk.operators.parsing import with_event_time
from txrisk.schema import PAYLOAD_COLUMN, TRANSACTION_FIELDS
from txrisk.sources.scratch import materialize


def schema_drift(raw: DataFrame) -> DataFrame:
    """Count parseable payloads by top-level key and value type.

    This reveals new, misnamed and wrongly typed fields that parsing ignores or turns into nulls.
    Payloads are grouped by schema first, so only the distinct schemas are exploded.
    """
    payload = F.col(PAYLOAD_COLUMN)
    field_name = F.col("field_name")
    index = F.col("index")
    # A duplicate key's last value takes precedence, so reverse both arrays to find it first.
    by_schema = raw.groupBy(
        F.reverse(F.map_keys(parse_payload_entries(payload))).alias("keys"),
        F.reverse(F.transform(parse_type_tagged_values(payload), value_kind)).alias(
            "kinds"
        ),
    )
    schema_counts = materialize(by_schema.count(), "shapes").dropna(subset="keys")
    total_parseable = schema_counts.select(F.sum("count")).scalar()
    return (
        schema_counts.select("*", F.posexplode("keys").alias("index", "field_name"))
        .filter(F.array_position("keys", field_name) == index + 1)
        .groupBy(field_name, F.get("kinds", index).alias("value_kind"))
        .agg(F.sum("count").alias("payloads"))
        .withColumn("share", F.col("payloads") / total_parseable)
        .withColumn("in_schema", field_name.isin(*TRANSACTION_FIELDS))
    )


def profile_fields(events: DataFrame) -> DataFrame:
    """Compute each field's null, blank, non-finite and distinct counts and its maximum length."""

    def pack_field(name: str) -> Column:
        text, number = (None, F.col(name)) if name == "amount" else (F.col(name), None)
        return F.struct(
            F.lit(name).alias("field_name"),
            F.lit(text).cast("string").alias("text"),
            F.lit(number).cast("double").alias("number"),
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    unpivoted = events.select(F.inline(F.array(*map(pack_field, TRANSACTION_FIELDS))))
    value_counts = unpivoted.groupBy("field_name", "text", "number").count()
    # Seed each field with a count of 0 so it is reported even when the input is empty.
    zero_counts = events.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(TRANSACTION_FIELDS))).alias("field_name"),
        F.col("id").alias("count"),
    )
    text, number = F.col("text"), F.col("number")
    is_null = text.isNull() & number.isNull()
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.sum("count").alias("total_rows"),
            count_rows_where(is_null).alias("null_rows"),
            count_rows_where(F.trim(text) == "").alias("blank_rows"),
            count_rows_where(number.isNotNull() & ~is_finite(number)).alias(
                "non_finite_rows"
            ),
            F.count_if(~is_null).alias("distinct_values"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def profile_timestamp_formats(transactions: DataFrame) -> DataFrame:
    """Profile the ``timestamp`` formats that producers send, masking every digit as 9.

    Rows without an event time pass the quality gate but are missing from all time-based reports.
    This shows which formats are responsible, each with an unparseable ``example``.
    """
    format_pattern = F.translate("timestamp", "012345678", "9" * 9).alias("layout")
    is_unparseable = F.col("event_time").isNull()
    return (
        with_event_time(transactions)
        .groupBy(format_pattern)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_unparseable).alias("unreadable_rows"),
            F.min(F.when(is_unparseable, F.col("timestamp"))).alias("example"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
    )
