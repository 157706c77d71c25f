"""Fraud scoring for live transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.models.fraud import FraudModel
from txrisk.operators.cleansing import has_currency
from txrisk.operators.contract import has_valid_amount
from txrisk.operators.parsing import parse_records, with_event_time
from txrisk.streaming.batch_folders import write_batch
from txrisk.streaming.enrichment import enrich_batch
from txrisk.streaming.runner import StreamRun

SCORE_SCHEMA = "partition_id bigint, record_offset bigint, transaction_id string, fraud_score double"


def score_records(
    records: DataFrame, model_path: str, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Append a fraud score for each record with a transaction id, a currency and a valid amount.

    A score depends only on the record and the saved model, so it is unaffected by other records,
    batching or restarts. A missing event time falls back to the broker timestamp.
    """
    model = FraudModel.load(records.sparkSession, model_path)

    def score_batch(batch: DataFrame, batch_id: str) -> None:
        scored = model.score_enriched(enrich_batch(batch, model.history.lookups))
        columns = ["partition_id", "record_offset", "transaction_id", "fraud_score"]
        write_batch(scored.select(*columns), output_path, batch_id)

    parsed = parse_records(records, keep=["partition_id", "record_offset", "record_ts"])
    is_valid = F.col("transaction_id").isNotNull() & has_currency() & has_valid_amount()
    events = with_event_time(parsed.filter(is_valid))
    effective_time = F.coalesce("event_time", "record_ts")
    return run.each_batch(events.withColumn("event_time", effective_time), score_batch)
