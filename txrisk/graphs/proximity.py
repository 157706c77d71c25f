"""Compute each account's distance from confirmed fraud in shared-address hops.

Uses a multi-source breadth-first search with one pass of joins per hop. Each address is expanded
only once and then dropped along with its users' rows, so every pass processes only the unvisited
part of the graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.graphs.accounts import MAX_USERS_PER_ADDRESS, shared_addresses
from txrisk.operators.lookups import Lookup
from txrisk.operators.reviews import get_confirmed_frauds
from txrisk.sources.scratch import intermediate_folder, iterate

_REACHED_SCHEMA = "user_id string, hops int, nearest_source string"


def fraud_proximity(
    payments: DataFrame, reviews: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Return each reachable user's ``hops`` from its ``nearest_source``, breaking ties by lowest id."""
    spark = payments.sparkSession
    hop_counter = count()
    visited_dir = intermediate_folder(spark, "reached")

    def visit_level(users: DataFrame, address_users: DataFrame) -> DataFrame:
        """Write the next BFS level's users and mark their rows with their ``nearest_source``."""
        hops = next(hop_counter)
        level_lookup = Lookup.store(
            users.withColumn("hops", F.lit(hops)), ["user_id"], f"{visited_dir}/{hops}"
        )
        return level_lookup.join(address_users).drop("hops")

    def expand_frontier(address_users: DataFrame) -> DataFrame:
        frontier = address_users.filter("nearest_source IS NOT NULL")
        address_lookup = Lookup.store(
            _min_source_by_key(frontier, "ip_address"), ["ip_address"]
        )
        unvisited = address_users.filter("nearest_source IS NULL").drop(
            "nearest_source"
        )
        neighbours = _min_source_by_key(
            address_lookup.join(unvisited, "inner"), "user_id"
        )
        return visit_level(neighbours, address_lookup.join(unvisited, "anti"))

    sources = (
        get_confirmed_frauds(payments, reviews).select("user_id").dropna().distinct()
    )
    initial_state = visit_level(
        sources.withColumn("nearest_source", F.col("user_id")),
        shared_addresses(payments, max_users).drop("first_user"),
    )
    for remaining in iterate(initial_state, expand_frontier, "members"):
        if remaining.filter("nearest_source IS NOT NULL").isEmpty():
            break
    return spark.read.schema(_REACHED_SCHEMA).parquet(
        visited_dir, recursiveFileLookup=True
    )


def _min_source_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("nearest_source").alias("nearest_source"))
