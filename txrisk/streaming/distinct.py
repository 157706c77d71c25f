"""Exact deduplication and distinct counts on a stream."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.streaming.retention import UNBOUNDED_RETENTION, WatermarkPolicy


def deduplicate_map_side(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, before any shuffle.

    A streaming ``dropDuplicates`` has no map-side step, so all duplicates of a heavily redelivered
    key would be shuffled to one task. This reduces them to one in every few thousand.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = batch.select(keys).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            groups = pa.table(indexed_keys).group_by(keys, use_threads=False)
            yield batch.take(
                groups.aggregate([("_row", "min")])["_row_min"].combine_chunks()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    retention: WatermarkPolicy = UNBOUNDED_RETENTION,
) -> DataFrame:
    """Deduplicate by key. With bounded ``retention``, a key can reappear once its state expires."""
    partially_deduplicated = retention.applied_to(deduplicate_map_side(stream, keys))
    if retention.horizon is None or retention.column in keys:
        return partially_deduplicated.dropDuplicates(list(keys))
    return partially_deduplicated.dropDuplicatesWithinWatermark(list(keys))


def with_first_seen_markers(
    stream: DataFrame,
    keys: Sequence[str],
    column: str,
    retention: WatermarkPolicy = UNBOUNDED_RETENTION,
) -> DataFrame:
    """Add a marker row, with ``is_sighting`` true, for each distinct non-null value per key.

    Streaming does not support distinct counts, and a set per key would grow unbounded in one state
    row. Counting the markers gives an exact distinct count with state partitioned by key and value.
    """
    values = stream.select(*keys, column).filter(F.col(column).isNotNull())
    markers = deduplicate_stream(values, values.columns, retention)
    events = retention.applied_to(stream).withColumn("is_sighting", F.lit(False))
    return events.unionByName(markers.withColumn("is_sighting", F.lit(True)), True)
