"""Risk report: transaction count, distinct merchants and total spend per user and currency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite, round_money
from txrisk.functions.times import HOUR, period_start
from txrisk.operators.parsing import with_event_time

REPORT_KEYS = ("user_id", "currency")
REPORT_COLUMNS = {
    "user_id": "string",
    "total_transactions": "bigint",
    "unique_merchants_visited": "bigint",
    "total_volume_spent": "double",
    "currency": "string",
}
REPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_COLUMNS.items())


def user_risk(transactions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate risk metrics by user, currency and any additional ``per`` columns.

    Currencies are not converted. The distinct count first groups by merchant as well, so a hot user
    key is distributed across the cluster and reaches the final stage as one partial row per task.
    """
    metrics = transactions.groupBy(*per, *REPORT_KEYS).agg(
        F.count("transaction_id").alias("total_transactions"),
        F.count_distinct("merchant_id").alias("unique_merchants_visited"),
        round_money(F.sum("amount")).alias("total_volume_spent"),
    )
    return metrics.select(*per, *REPORT_COLUMNS)


def merchant_risk(transactions: DataFrame) -> DataFrame:
    """Aggregate risk metrics by merchant and currency, over transactions with finite amounts."""
    finite_df = transactions.filter(is_finite("amount"))
    return finite_df.groupBy("merchant_id", "currency").agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("amount").alias("volume"),
    )


def hourly_user_risk(transactions: DataFrame) -> DataFrame:
    """Compute user risk per UTC event-time hour; null event times share a null ``hour_start``."""
    with_hour = with_event_time(transactions).withColumn(
        "hour_start", period_start("event_time", HOUR)
    )
    return user_risk(with_hour, per=["hour_start"])


def get_top_spenders(report: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` report rows by total spend, ranked in ``spend_rank``."""
    order_by = [F.desc("total_volume_spent"), *map(F.asc_nulls_last, REPORT_KEYS)]
    top_spenders = report.orderBy(*order_by).limit(n)
    return top_spenders.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("spend_rank"), "*"
    )
