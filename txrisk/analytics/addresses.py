"""Fraud signals based on payment IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.addresses import client_address, has_address, ipv4_subnet, is_ipv4
from txrisk.functions.times import MINUTE
from txrisk.operators.lookups import lookup_join
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.running import (
    MAX,
    MIN,
    SUM,
    after,
    before,
    overall,
    running_row_count,
    with_running_aggregates,
)
from txrisk.operators.sessions import spans, with_session_start, with_time_bucket
from txrisk.sources.scratch import materialize


def subnet_activity(payments: DataFrame) -> DataFrame:
    """Count payments, distinct IP addresses and distinct users per IPv4 /24 subnet."""
    address = client_address()
    address_user_counts = (
        payments.filter(is_ipv4(address))
        .groupBy(address.alias("address"), "user_id")
        .count()
        .withColumn("subnet", ipv4_subnet(F.col("address")))
    )
    # Grouping sets produce one row per (subnet, address) and per (subnet, user) in a single pass.
    grouped_counts = address_user_counts.groupingSets(
        [["subnet", "address"], ["subnet", "user_id"]], "subnet", "address", "user_id"
    ).agg(F.sum("count").alias("payments"), F.count("user_id").alias("users"))
    is_address_row = F.col("address").isNotNull()
    return grouped_counts.groupBy("subnet").agg(
        F.sum(F.when(is_address_row, F.col("payments"))).alias("transaction_count"),
        F.count("address").alias("unique_addresses"),
        F.count("user_id").alias("unique_users"),
        F.max(F.when(is_address_row, F.col("users"))).alias("max_users_per_address"),
    )


def card_testing_bursts(
    payments: DataFrame, gap: int = 2 * MINUTE, min_users: int = 5
) -> DataFrame:
    """Find bursts of payments from one IP address with at least ``min_users`` distinct users.

    A burst is a session that ends after inactivity longer than ``gap``. Sessions with too few
    payments are filtered out first to reduce the input to the distinct counts.
    """
    events = filter_with_event_time(payments.filter(has_address()))
    events = events.select("ip_address", "event_time", "user_id", "merchant_id")
    time_buckets = spans(events, ["ip_address"], gap, F.count("*").alias("payments"))
    burst_size = F.sum("payments").over(
        Window.partitionBy("ip_address", "session_start")
    )
    candidates = (
        with_session_start(time_buckets, ["ip_address"], gap)
        .withColumn("payments", burst_size)
        .filter(F.col("payments") >= min_users)
        .select("ip_address", "slot", F.col("session_start").alias("burst_start"))
    )
    return (
        lookup_join(
            with_time_bucket(events, gap), candidates, ["ip_address", "slot"], "inner"
        )
        .groupBy("ip_address", "burst_start")
        .agg(
            F.max("event_time").alias("burst_end"),
            F.count("*").alias("transaction_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("merchant_id").alias("unique_merchants"),
        )
        .filter(F.col("unique_users") >= min_users)
    )


def address_history(payments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's IP address, with one ``version`` per change.

    A version is valid from its first payment until the next payment from a different address. The
    current version has a null ``valid_until``. Payments without an address do not close a version.
    """
    order_cols = ["event_time", "transaction_id"]
    events = filter_with_event_time(
        payments.filter(F.col("user_id").isNotNull() & has_address())
    )
    numbered_events = with_running_aggregates(
        events.select("user_id", "ip_address", *order_cols),
        ["user_id"],
        order_cols,
        number=running_row_count(),
        payments=overall(SUM, F.lit(1)),
        previous=before(MAX, F.struct(*order_cols, "ip_address")),
    )
    address_changed = ~F.col("ip_address").eqNullSafe(F.col("previous.ip_address"))
    changes = materialize(
        numbered_events.filter(address_changed).drop("transaction_id", "previous"),
        "moves",
    )
    next_change = after(MIN, F.struct("number", "event_time"))
    end_row_number = F.coalesce("following.number", F.col("payments") + 1)
    return with_running_aggregates(
        changes,
        ["user_id"],
        ["number"],
        version=running_row_count(),
        following=next_change,
    ).select(
        "user_id",
        "version",
        "ip_address",
        F.col("event_time").alias("valid_from"),
        F.col("following.event_time").alias("valid_until"),
        (end_row_number - F.col("number")).alias("transaction_count"),
    )
