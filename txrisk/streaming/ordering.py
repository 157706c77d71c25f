"""Out-of-order detection, to verify that keying by user preserves per-user event order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txrisk.operators.lookups import build_key_filter
from txrisk.operators.parsing import parse_records, filter_with_event_time
from txrisk.operators.running import MAX, before, with_running_aggregates
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import ParquetTable
from txrisk.streaming.batch_folders import write_batch
from txrisk.streaming.runner import StreamRun

PROGRESS_KEYS = ("partition_id", "key")
_PROGRESS_SCHEMA = (
    "partition_id bigint, key binary, record_offset bigint, event_time timestamp"
)
OUT_OF_ORDER_SCHEMA = (
    "partition_id bigint, record_offset bigint, transaction_id string, event_time timestamp, "
    "latest_seen timestamp"
)


class OffsetsOutOfOrder(ValueError):
    """Raised when offsets are missing or out of order, so event order cannot be verified."""


def report_out_of_order(
    records: DataFrame, progress_table: ParquetTable, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Append each record whose event time precedes one seen at a lower offset for the same key.

    Batches must follow offset order within each partition, as they do from a broker. The stream
    fails if a record's offset is missing or not above its key's last processed offset. Events dated
    after their broker timestamp are ignored, since one skewed clock would otherwise flag every
    later record. Per-key progress is stored in a table rather than in keyed state, so a hot key's
    records can be checked by multiple tasks.
    """

    def compute_high_water_marks(events: DataFrame) -> DataFrame:
        return events.groupBy(*PROGRESS_KEYS).agg(
            F.max("record_offset").alias("record_offset"),
            F.max("event_time").alias("event_time"),
        )

    def check_batch(batch: DataFrame, batch_id: str) -> None:
        if progress_table.has_batch(batch_id):
            return
        incoming = materialize(batch, "batch")
        progress = materialize(
            build_key_filter(incoming, PROGRESS_KEYS)(progress_table.read()), "progress"
        )
        _require_increasing_offsets(incoming, progress)
        # Include each key's progress as an extra event. It sorts first, so it is never flagged.
        events = incoming.unionByName(progress, allowMissingColumns=True)
        with_latest_seen = with_running_aggregates(
            events,
            PROGRESS_KEYS,
            ["record_offset"],
            latest_seen=before(MAX, "event_time"),
        )
        out_of_order = with_latest_seen.filter(
            F.col("event_time") < F.col("latest_seen")
        )
        write_batch(out_of_order.drop("key"), output_path, batch_id)
        progress_table.merge(compute_high_water_marks(events), batch_id=batch_id)

    progress_table.create_if_missing(StructType.fromDDL(_PROGRESS_SCHEMA))
    keyed = records.filter(F.col("key").isNotNull())
    position_cols = [*PROGRESS_KEYS, "record_offset"]
    parsed = filter_with_event_time(
        parse_records(
            keyed, [*position_cols, "record_ts"], ["transaction_id", "timestamp"]
        )
    )
    valid = parsed.filter(F.col("event_time") <= F.col("record_ts"))
    return run.each_batch(
        valid.select(*position_cols, "transaction_id", "event_time"), check_batch
    )


def _require_increasing_offsets(incoming: DataFrame, progress: DataFrame) -> None:
    start_offsets = incoming.groupBy(*PROGRESS_KEYS).agg(
        F.min("record_offset").alias("start"),
        F.bool_or(F.isnull("record_offset")).alias("lacks"),
    )
    joined = start_offsets.join(progress, list(PROGRESS_KEYS), "left")
    if violation := joined.filter("lacks OR start <= record_offset").first():
        detail = (
            "no offset"
            if violation.lacks
            else f"offset {violation.start} after {violation.record_offset}"
        )
        raise OffsetsOutOfOrder(
            f"a record of partition {violation.partition_id} has {detail}"
        )
