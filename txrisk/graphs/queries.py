"""Graph queries that load their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.graphs import accounts, communities, network, proximity
from txrisk.sources.datasets import load


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts linked directly or transitively by shared IP addresses."""
    return accounts.account_rings(load(spark, data_dir, "payments"))


def ring_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity and confirmed fraud for each ring of three or more accounts."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return accounts.ring_case_files(load(spark, data_dir, "payments"), reviews)


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance from confirmed fraud in shared-address hops."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return proximity.fraud_proximity(load(spark, data_dir, "payments"), reviews)


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users and merchants by propagating risk from confirmed fraud through the payment graph."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return network.propagate_risk(load(spark, data_dir, "payments"), reviews)


def repeat_payment_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core of users and merchants connected by repeat payments."""
    return network.repeat_payment_core(load(spark, data_dir, "payments"))


def payment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users and merchants that mostly transact with each other."""
    return communities.find_communities(load(spark, data_dir, "payments"))
