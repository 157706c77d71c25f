"""Streaming query setup: checkpoints, triggers, state store settings and sinks."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txrisk.session import session_settings
from txrisk.sources.files import Location
from txrisk.sources.scratch import clearing_intermediates, unique_name
from txrisk.sources.tables import Table

# State grows with the number of keys, so by default it is kept on disk and only its changelog is
# uploaded to the checkpoint. Values set on the session take precedence over these.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Run settings for a streaming query. Restarting on the same ``checkpoint`` resumes the query.

    Without a trigger ``interval`` (such as "30 seconds"), the query processes the available data
    and terminates. ``state_partitions`` is fixed by a checkpoint's first run and defaults to the
    session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def branch(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for jobs with multiple queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def append(self, df: DataFrame, output_path: str) -> StreamingQuery:
        """Append to a Parquet directory exactly once: readers see only committed files."""
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", output_path)
        )
        return self._start(df.sparkSession, writer)

    def upsert(
        self, df: DataFrame, table: Table, deleted: Column | None = None
    ) -> StreamingQuery:
        """Upsert the groups updated by each micro-batch into a table.

        The merge is idempotent: rows are totals from the state store rather than increments, and a
        batch replayed after a restart begins from the same state and merges the same values.
        """
        table.create_if_missing(df.schema)
        return self.each_batch(
            df, lambda updates, _: table.merge(updates, deleted), "update"
        )

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its id.

        The handler must tolerate a replay of the last batch. Spark numbers batches from 0 for every
        checkpoint, so the id is prefixed with a unique stream name. This lets a stream with a new
        checkpoint write to the output of an earlier one.
        """
        stream_name = self._first_value(
            df.sparkSession, "stream_name", unique_name("stream")
        )

        def process_batch(batch: DataFrame, batch_number: int) -> None:
            with clearing_intermediates():
                handler(batch, f"{stream_name}_{batch_number}")

        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, writer)

    def pin(self, spark: SparkSession, name: str, settings: str) -> None:
        """Store ``settings`` in the checkpoint, and raise if they differ from the first run's.

        Spark only detects type changes. Otherwise it would resume and silently miss stored state.
        """
        stored_settings = self._first_value(spark, name, settings)
        if stored_settings != settings:
            raise ValueError(
                f"{self.checkpoint} was started with {stored_settings}, not with {settings}"
            )

    def _first_value(self, spark: SparkSession, name: str, value: str) -> str:
        """Return the value stored in the checkpoint under ``name``, writing ``value`` if absent."""
        file = Location(spark, self.checkpoint) / name
        if not file.exists():
            file.create_text(value)
        return file.read_text()

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        settings = {
            k: v
            for k, v in ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(k, None) is None
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    pending = list(queries)
    try:
        while pending:
            pending = [query for query in pending if not query.awaitTermination(1)]
    finally:
        for query in pending:
            query.stop()
