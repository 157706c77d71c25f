"""Screen live transactions against each user's payment history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.numbers import is_finite
from txrisk.operators.cleansing import has_currency
from txrisk.operators.contract import has_valid_amount
from txrisk.operators.lookups import Lookup, store_lookups
from txrisk.operators.parsing import parse_records
from txrisk.streaming.batch_folders import write_batch
from txrisk.streaming.enrichment import enrich_batch
from txrisk.streaming.runner import StreamRun

SCREENING_ALERT_SCHEMA = (
    "partition_id bigint, record_offset bigint, transaction_id string, user_id string, "
    "unknown_user boolean, new_address boolean, above_max boolean"
)

_RECORD_KEYS = ("partition_id", "record_offset")


def build_history_lookups(payments: DataFrame) -> list[Lookup]:
    """Precompute lookups of known users, their IP addresses and maximum amounts per currency."""
    history = payments.filter(F.col("user_id").isNotNull())

    def build_flag_lookup(
        flag_col: str, *join_keys: str
    ) -> tuple[DataFrame, tuple[str, ...]]:
        return (
            history.select(*join_keys).distinct().withColumn(flag_col, F.lit(True)),
            join_keys,
        )

    finite = history.filter(is_finite("amount"))
    max_amounts = finite.groupBy("user_id", "currency").agg(
        F.max("amount").alias("max_amount")
    )
    return store_lookups(
        build_flag_lookup("is_known_user", "user_id"),
        build_flag_lookup("is_known_address", "user_id", "ip_address"),
        (max_amounts, ["user_id", "currency"]),
    )


def screen_against_history(
    records: DataFrame, payments: DataFrame, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Append alerts for unknown users, new IP addresses, or amounts above the user's maximum.

    All batches use a snapshot of the payment history taken when the stream starts.
    """
    lookups = build_history_lookups(payments)
    flags = {
        "unknown_user": F.col("is_known_user").isNull(),
        "new_address": F.col("ip_address").isNotNull()
        & F.col("is_known_address").isNull(),
        "above_max": F.col("max_amount").isNotNull()
        & (F.col("amount") > F.col("max_amount")),
    }

    def screen_batch(batch: DataFrame, batch_id: str) -> None:
        flagged = (
            enrich_batch(batch, lookups).withColumns(flags).filter(F.greatest(*flags))
        )
        alerts = flagged.select(*_RECORD_KEYS, "transaction_id", "user_id", *flags)
        write_batch(alerts, output_path, batch_id)

    fields = ["transaction_id", "user_id", "amount", "currency", "ip_address"]
    parsed = parse_records(records, _RECORD_KEYS, fields)
    is_valid = F.col("user_id").isNotNull() & has_currency() & has_valid_amount()
    return run.each_batch(parsed.filter(is_valid), screen_batch)
