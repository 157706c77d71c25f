"""Link accounts that paid from the same IP address.

Users are connected through the shared address, so pairwise links are never enumerated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.addresses import has_address
from txrisk.graphs.components import connected_components
from txrisk.operators.lookups import lookup_join
from txrisk.operators.parsing import with_event_time
from txrisk.operators.ranking import top_per_key
from txrisk.operators.reviews import with_verdict
from txrisk.operators.skew import SaltedRows

# Addresses with more users than this are treated as public (e.g. a carrier gateway) and ignored.
MAX_USERS_PER_ADDRESS = 25


def shared_addresses(
    payments: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Return the users of each shared, non-public address, with its lowest user id as ``first_user``.

    At most ``max_users + 1`` users per address are shuffled, which is enough to classify it as public.
    """
    valid_payments = payments.filter(F.col("user_id").isNotNull() & has_address())
    address_users = valid_payments.select("ip_address", "user_id").distinct()
    capped_users = top_per_key(
        address_users, ["ip_address"], [F.asc("user_id")], max_users + 1, "number"
    )
    address_window = Window.partitionBy("ip_address")
    with_address_stats = capped_users.withColumns(
        {
            "users": F.count("*").over(address_window),
            "first_user": F.min("user_id").over(address_window),
        }
    )
    return with_address_stats.filter(F.col("users").between(2, max_users)).drop(
        "number", "users"
    )


def account_rings(
    payments: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Assign each linked user to a ring: a connected component identified by its lowest user id."""
    edges = shared_addresses(payments, max_users).select("user_id", "first_user")
    members = connected_components(edges).toDF("user_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return SaltedRows(members, ["ring_id"]).join(ring_sizes)


def ring_case_files(
    payments: DataFrame, reviews: DataFrame, min_size: int = 3
) -> DataFrame:
    """Summarize activity and confirmed fraud for each ring of at least ``min_size`` users.

    Households and fraud rings have similar graph structure, so these metrics help prioritize cases.
    """
    rings = account_rings(payments).filter(F.col("ring_size") >= min_size)
    events = with_event_time(payments).select("transaction_id", "user_id", "event_time")
    member_payments = with_verdict(
        lookup_join(events, rings, ["user_id"], "inner"), reviews
    )
    member_stats = member_payments.groupBy("ring_id", "ring_size", "user_id").agg(
        F.count("*").alias("payments"),
        F.count_if("verdict").alias("frauds"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return member_stats.groupBy("ring_id", "ring_size").agg(
        F.sum("payments").alias("transaction_count"),
        F.sum("frauds").alias("fraud_count"),
        F.count_if(F.col("frauds") > 0).alias("fraud_users"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
