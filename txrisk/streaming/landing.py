"""Bronze ingestion: write a topic's record values, unchanged, to the raw directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.parsing import decode_records
from txrisk.streaming.runner import StreamRun


def broker_position_columns() -> list[Column]:
    """Return the metadata columns needed to reconcile the raw data against the topic."""
    payload_bytes = F.octet_length("value").cast("bigint").alias("payload_bytes")
    return [
        F.col("partition_id"),
        F.col("record_offset"),
        F.col("record_ts"),
        payload_bytes,
    ]


def land_records(
    records: DataFrame,
    output_path: str,
    run: StreamRun,
    extra_columns: Sequence[Column] = (),
) -> StreamingQuery:
    """Append each record's value as unparsed text, so malformed records cannot fail the stream."""
    return run.append(decode_records(records, extra_columns), output_path)
