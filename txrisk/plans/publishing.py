"""Publish gateway events that satisfy the data contract, and replay stored payments."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.times import event_time
from txrisk.operators.contract import split_by_contract, to_messages
from txrisk.operators.parsing import parse_records
from txrisk.operators.running import running_row_count, with_running_aggregates
from txrisk.schema import BROKER_RECORD_SCHEMA, TRANSACTION_FIELDS
from txrisk.sources.topics import FolderTopic, Topic

_MAX_TIME_SENTINEL = 2**63 - 1


def publish_events(
    events_df: DataFrame, topic: Topic, rejects_folder: str | None = None
) -> None:
    """Publish accepted events keyed by user, and append the rest to ``rejects_folder`` if set."""
    accepted_df, rejected_df = split_by_contract(events_df)
    topic.publish(to_messages(accepted_df))
    if rejects_folder:
        rejected_df.write.mode("append").parquet(rejects_folder)


def replay_payments(
    payments_df: DataFrame, topic: FolderTopic, run_number: int
) -> None:
    """Publish payments with a non-null ``user_id`` so that consumers get them in order per user.

    Payments are ordered by event time (nulls last), then by transaction id.
    """
    event_micros = F.coalesce(
        F.unix_micros(event_time()), F.lit(_MAX_TIME_SENTINEL)
    ).alias("at")
    # Row numbering takes up to three passes. Persist to executor disk so that the source is
    # scanned, filtered and parsed only once.
    replay_df = payments_df.dropna(subset="user_id").select(
        *TRANSACTION_FIELDS, event_micros
    )
    replay_df.persist(StorageLevel.DISK_ONLY)
    try:
        order_cols = ["at", "transaction_id"]
        topic.publish_in_order(
            to_messages(replay_df, *order_cols), order_cols, run_number
        )
    finally:
        replay_df.unpersist()


def read_replay(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Return each replayed payment's partition, offset and consumer-visible ``user_sequence``."""
    reader = spark.read.schema(f"{BROKER_RECORD_SCHEMA.toDDL()}, run_number int")
    records_df = reader.parquet(topic.path).withColumn(
        "message_key", F.col("key").cast("string")
    )
    metadata_cols = ["partition_id", "record_offset", "message_key"]
    parsed_df = parse_records(
        records_df, [*metadata_cols, "run_number"], ["transaction_id"]
    )
    messages_df = parsed_df.select(*metadata_cols, "transaction_id", "run_number")
    return with_running_aggregates(
        messages_df,
        ["message_key"],
        ["record_offset"],
        records_df,
        user_sequence=running_row_count(),
    )
