"""Helpers for building small inputs and comparing results."""

import json
import math
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from txrisk.schema import (
    BROKER_RECORD_SCHEMA,
    FRAUD_REVIEW_SCHEMA,
    RAW_SCHEMA,
    TRANSACTION_SCHEMA,
)

NOON = datetime(2026, 3, 2, 12, tzinfo=UTC)


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def payment(transaction_id, seconds: float = 0, **fields) -> dict:
    """Build a valid payment at ``seconds`` after noon, with optional field overrides."""
    defaults = {
        "transaction_id": transaction_id,
        "user_id": "u",
        "amount": 10.0,
        "currency": "USD",
        "merchant_id": "m",
        "timestamp": seconds_after_noon(seconds).isoformat(),
        "ip_address": "10.0.0.1",
    }
    return {**defaults, **fields}


def make_broker_record(offset: int, event, seconds: float = 0, **fields) -> dict:
    """Build a record for the live topic whose value is a JSON payment, raw bytes or null."""
    defaults = {
        "topic": "live_transactions",
        "partition_id": 0,
        "record_offset": offset,
        "record_ts": seconds_after_noon(seconds),
        "key": b"u",
        "value": json.dumps(event).encode() if isinstance(event, dict) else event,
    }
    return {**defaults, **fields}


def arrow_table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark, rows: list[dict], schema=TRANSACTION_SCHEMA) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_reviews_df(spark, *reviews: tuple[str, bool | None, float]) -> DataFrame:
    """Create a reviews DataFrame from (transaction_id, is_fraud, seconds after noon) tuples."""
    rows = [
        (i, txn_id, is_fraud, seconds_after_noon(seconds))
        for i, (txn_id, is_fraud, seconds) in enumerate(reviews)
    ]
    return create_df_from_tuples(spark, FRAUD_REVIEW_SCHEMA, rows)


def create_df_from_tuples(spark, schema, rows: list[tuple]) -> DataFrame:
    return frame(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_raw_rows(payloads: list) -> list[dict]:
    """Build raw rows, serializing dicts to JSON and passing other payloads through unchanged."""
    serialized = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return [{"json_payload": text} for text in serialized]


def create_raw_df(spark, payloads: list) -> DataFrame:
    return frame(spark, make_raw_rows(payloads), RAW_SCHEMA)


def write_parquet_file(
    output_dir: Path, rows: list[dict], schema=TRANSACTION_SCHEMA
) -> str:
    """Add a Parquet file to ``output_dir``, as an upstream job would, and return the directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(rows, schema), output_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(output_dir)


def write_payloads(output_dir: Path, payloads: list) -> str:
    return write_parquet_file(output_dir, make_raw_rows(payloads), RAW_SCHEMA)


def write_broker_records(output_dir: Path, records: list[dict]) -> str:
    return write_parquet_file(output_dir, records, BROKER_RECORD_SCHEMA)


def get_parquet_mtimes(root_dir: Path) -> dict[Path, int]:
    """Map each Parquet file under ``root_dir`` to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in Path(root_dir).rglob("*.parquet")}


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL on DuckDB over the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for dataset in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {dataset.stem} AS FROM '{dataset}'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = (
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that rounding errors cannot reorder rows."""
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(v), 0.0 if math.isnan(v) else v)
        for v in row
        if isinstance(v, float)
    ]
    return non_float_keys, float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual, expected = (
        (
            sorted(result, key=_sort_key)
            if isinstance(result, list)
            else collect_sorted_rows(result)
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
