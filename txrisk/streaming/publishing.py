"""Long-running streaming job that publishes events to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.contract import split_by_contract, to_messages
from txrisk.sources.topics import Topic
from txrisk.streaming.batch_folders import write_batch
from txrisk.streaming.runner import StreamRun


def publish_stream(
    events: DataFrame, topic: Topic, quarantine_path: str, run: StreamRun
) -> StreamingQuery:
    """Publish incoming events that satisfy the data contract and quarantine the rest.

    Delivery is at-least-once: an interrupted batch is resent, and downstream cleansing deduplicates
    by transaction id.
    """

    def publish_batch(batch: DataFrame, batch_id: str) -> None:
        accepted, rejected = split_by_contract(batch)
        write_batch(rejected, quarantine_path, batch_id)
        topic.publish(to_messages(accepted))

    return run.each_batch(events, publish_batch)
