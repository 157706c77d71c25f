"""Topics backed by a Kafka-compatible broker or by a directory of Parquet files.

Both produce streams with the columns of ``BROKER_RECORD_SCHEMA`` and accept messages with a binary
``key`` and ``value``, so jobs can use them interchangeably. For reads, ``name`` may be a
comma-separated list of topics.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.operators.lookups import lookup_join
from txrisk.operators.running import running_row_count, with_running_aggregates
from txrisk.schema import BROKER_RECORD_SCHEMA, LIVE_TOPIC
from txrisk.sources.files import Location


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = Location(spark, path)
    if location.is_file():
        # The file source accepts only directories and globs, so match a single file with a glob.
        parent, name = str(location).rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match ``BROKER_RECORD_SCHEMA``."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        "key",
        "value",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``options``, such as security settings or ``maxOffsetsPerTrigger``, are passed to the connector.
    """

    servers: str
    name: str = LIVE_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the source options. On restart, the checkpoint overrides ``startingOffsets``."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_columns(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def publish(self, messages: DataFrame) -> None:
        messages.select("key", "value").write.save(
            format="kafka", **self.writer_options()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files: an export of a broker's log, or a substitute for a broker.

    ``publish`` assigns each message a partition and a timestamp, but no offset;
    ``publish_in_order`` assigns all three. Do not mix the two on the same directory.
    """

    path: str
    name: str = LIVE_TOPIC
    partitions: int = 8
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        records = stream_parquet(
            spark, self.path, BROKER_RECORD_SCHEMA, self.files_per_batch
        )
        return records.filter(F.col("topic").isin(self.name.split(",")))

    def read(self, spark: SparkSession) -> DataFrame:
        records = spark.read.schema(BROKER_RECORD_SCHEMA).parquet(self.path)
        return records.filter(F.col("topic").isin(self.name.split(",")))

    def publish(self, messages: DataFrame) -> None:
        """Append messages, hash-partitioned by key.

        Each partition is a subdirectory that many tasks write to, so hot keys cause no task skew.
        """
        records = self._addressed(messages.select("key", "value"))
        records.write.mode("append").partitionBy("partition_id").parquet(self.path)

    def publish_in_order(
        self, messages: DataFrame, order_cols: Sequence[str], run_number: int
    ) -> None:
        """Append messages at the next offsets of their partitions, ordered by ``order_cols``.

        The sort key must be unique and non-null. Writes are atomic and idempotent per run number.
        Offsets are running counts, so many tasks can assign a partition's offsets in parallel.
        """
        spark = messages.sparkSession
        partition_cols = ["partition_id"]
        run_dir = Location(spark, self.path) / f"run_number={run_number}"
        if run_dir.exists():
            return
        Location(spark, self.path).make_folder()
        last_offsets = (
            self.read(spark)
            .groupBy(*partition_cols)
            .agg(F.max("record_offset").alias("last"))
        )
        numbered = with_running_aggregates(
            self._addressed(messages),
            partition_cols,
            order_cols,
            place=running_row_count(),
        )
        offset = F.coalesce("last", F.lit(-1)) + F.col("place")
        records = lookup_join(numbered, last_offsets, partition_cols).withColumn(
            "record_offset", offset
        )
        writer = records.select(*BROKER_RECORD_SCHEMA.names).write.partitionBy(
            *partition_cols
        )
        run_dir.create_parquet(writer)

    def _addressed(self, messages: DataFrame) -> DataFrame:
        return messages.withColumns(
            {
                "topic": F.lit(self.name),
                "partition_id": F.pmod(F.xxhash64("key"), F.lit(self.partitions)),
                "record_ts": F.current_timestamp(),
            }
        )


Topic = KafkaTopic | FolderTopic
