"""Payment volume per hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURLY_VOLUME_KEYS = ("hour_start", "currency")
HOURLY_VOLUME_SCHEMA = (
    "hour_start timestamp, currency string, transaction_count bigint, volume double"
)


def hourly_volume(payments_df: DataFrame) -> DataFrame:
    """Count and sum payments per UTC hour of ``event_time`` and currency, in batch or streaming."""
    hourly_df = payments_df.groupBy(F.window("event_time", "1 hour"), "currency").agg(
        F.count("*").alias("transaction_count"), F.sum("amount").alias("volume")
    )
    return hourly_df.select(
        F.col("window.start").alias("hour_start"), *hourly_df.columns[1:]
    )
