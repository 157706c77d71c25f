"""State retention for streams. It is unbounded by default, so late rows are never dropped.

With a horizon, a watermark bounds the state. Spark silently drops rows older than the watermark, so
an upstream query quarantines them and forwards only the remaining rows to the stateful query.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import MINUTE, SECOND, instant_at
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import ParquetTable
from txrisk.sources.topics import stream_parquet
from txrisk.streaming.batch_folders import write_batch
from txrisk.streaming.runner import StreamRun

# A stream with a horizon rejects rows dated further in the future than this.
MAX_FUTURE_SKEW = 10 * MINUTE


@dataclass(frozen=True)
class RetentionHorizon:
    """Expire state once it is ``length`` (such as "30 days") behind the stream's latest timestamp.

    Rows that arrive later than that are written to ``late_folder`` instead of being processed. So
    are future-dated rows, because one skewed clock would otherwise expire all state.
    """

    length: str
    late_folder: str


@dataclass(frozen=True)
class WatermarkPolicy:
    """Watermark settings for a timestamp ``column``.

    ``slack`` is how far the column may differ from the timestamp used by the horizon filter.
    """

    column: str = "event_time"
    horizon: RetentionHorizon | None = None
    slack: int = 0

    def applied_to(self, stream: DataFrame) -> DataFrame:
        if self.horizon is None:
            return stream
        delay = f"{self.horizon.length} {self.slack // SECOND + 1} seconds"
        return stream.withWatermark(self.column, delay)


UNBOUNDED_RETENTION = WatermarkPolicy()


def filter_within_horizon(
    stream: DataFrame, time_col: str, horizon: RetentionHorizon | None, run: StreamRun
) -> tuple[DataFrame, list[StreamingQuery]]:
    """Return the rows whose ``time_col`` is within the horizon, and the filter query, if any.

    Other rows are appended to ``horizon.late_folder`` with a ``reason`` of "late" or "postdated".
    """
    if horizon is None:
        return stream, []
    spark = stream.sparkSession
    accepted_path = f"{run.checkpoint}/admitted"
    time_micros = F.unix_micros(time_col)
    max_time_table = ParquetTable(spark, f"{run.checkpoint}/newest", keys=())
    max_time_table.create_if_missing(stream.select(time_col).schema)

    def route_batch(batch: DataFrame, batch_id: str) -> None:
        max_time = instant_at(max_time_table.read().agg(F.max(time_micros)).first()[0])
        cutoff = max_time - F.lit(horizon.length).cast("interval")
        is_future_dated = (
            time_micros > F.unix_micros(F.current_timestamp()) + MAX_FUTURE_SKEW
        )
        reason = F.when(is_future_dated, "postdated").when(
            F.col(time_col) < cutoff, "late"
        )
        classified = materialize(batch.withColumn("reason", reason), "batch")
        accepted = classified.filter("reason IS NULL").drop("reason")
        write_batch(
            classified.filter("reason IS NOT NULL"), horizon.late_folder, batch_id
        )
        write_batch(accepted, accepted_path, batch_id)
        max_time_table.replace(
            max_time_table.read()
            .union(accepted.select(time_col))
            .agg(F.max(time_col).alias(time_col))
        )

    filter_query = run.branch("admission").each_batch(stream, route_batch)
    if run.interval is None:
        filter_query.awaitTermination()
    return stream_parquet(spark, f"{accepted_path}/batch_id=*", stream.schema), [
        filter_query
    ]
