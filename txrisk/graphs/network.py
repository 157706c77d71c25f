"""Build and analyse the bipartite user-merchant payment graph."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.lookups import Lookup
from txrisk.operators.reviews import with_verdict
from txrisk.operators.skew import SaltedRows
from txrisk.sources.scratch import iterate, materialize

NODE_TYPES = ("user", "merchant")

# Iterations between materializations; they share one query plan and one shuffle of the edges.
_ITERATIONS_PER_PLAN = 5


def build_weighted_edges(payments: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate payments into one edge per user-merchant pair, with the payment count as ``weight``."""
    valid_payments = payments.dropna(subset=["user_id", "merchant_id"])
    return valid_payments.groupBy("user_id", "merchant_id").agg(
        F.count("*").alias("weight"), *aggregates
    )


def _explode_endpoints() -> Column:
    """Explode an edge into one row per endpoint, with ``node_type`` and ``node_id``."""
    endpoints = (
        F.struct(
            F.lit(node_type).alias("node_type"),
            F.col(f"{node_type}_id").alias("node_id"),
        )
        for node_type in NODE_TYPES
    )
    return F.inline(F.array(*endpoints))


@dataclass(frozen=True)
class Network:
    """A graph with surrogate node keys, so iterations shuffle compact integers instead of string ids.

    ``nodes`` has node, node_type, node_id and degree, the sum of the node's edge weights. ``edges``
    has the node keys user and merchant, user_degree, merchant_degree and the other input columns.
    ``edges_by`` holds the edges prepared for salted joins on each node type.
    """

    nodes: DataFrame
    edges: DataFrame
    edges_by: Mapping[str, SaltedRows]

    @classmethod
    def of(cls, weighted_edges: DataFrame) -> "Network":
        input_edges = materialize(weighted_edges, "ties")
        by_node = input_edges.select(_explode_endpoints(), "weight").groupBy(
            "node_type", "node_id"
        )
        degrees = by_node.agg(F.sum("weight").alias("degree"))
        nodes = materialize(
            degrees.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

        def get_node_mapping(node_type: str) -> DataFrame:
            renames = {
                "node_id": f"{node_type}_id",
                "node": node_type,
                "degree": f"{node_type}_degree",
            }
            nodes_of_type = nodes.filter(F.col("node_type") == node_type).drop(
                "node_type"
            )
            return nodes_of_type.withColumnsRenamed(renames)

        # Join the smaller merchant side first, so its long ids can usually be dropped before a shuffle.
        edges = Lookup(get_node_mapping("merchant"), ["merchant_id"]).join(
            input_edges, "inner"
        )
        by_user = SaltedRows(
            edges.drop("merchant_id"), ["user_id"], sample_from=input_edges
        )
        edges = materialize(
            by_user.join(get_node_mapping("user")).drop("user_id"), "edges"
        )
        return cls(
            nodes,
            edges,
            {node_type: SaltedRows(edges, [node_type]) for node_type in NODE_TYPES},
        )


def propagate_risk(
    payments: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    prior_weight: float = 0.15,
) -> DataFrame:
    """Propagate risk from users with confirmed fraud to their merchants and on to other users.

    In each iteration every node blends its prior (1 for such a user, else 0) with the mean risk of
    its neighbours, weighted by payment count. The graph is bipartite, so each join propagates two
    iterations, ``risk`` and ``next_risk``, from one side to the other, alternating direction.
    """
    fraud_flag = F.max(F.when(F.col("verdict"), 1.0).otherwise(0.0)).alias("fraud")
    network = Network.of(
        build_weighted_edges(with_verdict(payments, reviews), fraud_flag)
    )
    priors = {"user": F.max("fraud"), "merchant": F.lit(0.0)}

    def blend_with_prior(node_type: str, column: str) -> Column:
        neighbour_risk = F.sum(F.col("weight") * F.col(column)) / F.sum("weight")
        return (
            prior_weight * priors[node_type] + (1 - prior_weight) * neighbour_risk
        ).alias(column)

    src_type, dst_type = NODE_TYPES
    current = network.edges.groupBy(src_type).agg(
        priors[src_type].alias("risk"),
        (prior_weight * priors[src_type]).alias("next_risk"),
    )
    previous = network.edges.groupBy(dst_type).agg(priors[dst_type].alias("next_risk"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            current = materialize(current, "risk")
        aggregates = blend_with_prior(dst_type, "risk"), blend_with_prior(
            dst_type, "next_risk"
        )
        previous = current
        current = (
            network.edges_by[src_type].join(previous).groupBy(dst_type).agg(*aggregates)
        )
        src_type, dst_type = dst_type, src_type

    risk_scores = current.select(src_type, "risk").union(
        previous.select(dst_type, "next_risk")
    )
    scored_nodes = network.nodes.join(risk_scores.toDF("node", "risk"), "node")
    return scored_nodes.select("node_type", "node_id", "risk")


def repeat_payment_core(
    payments: DataFrame, min_payments: int = 2, min_partners: int = 3
) -> DataFrame:
    """Return the nodes in the k-core of the repeat-payment graph, where k is ``min_partners``.

    Users and merchants with too few partners are pruned alternately until neither side changes.
    """

    def prune_low_degree_nodes(edges: DataFrame, key: str) -> DataFrame:
        low_degree_nodes = (
            edges.groupBy(key).count().filter(F.col("count") < min_partners)
        )
        return SaltedRows(edges, [key]).join(low_degree_nodes, "anti")

    repeat_edges = (
        build_weighted_edges(payments)
        .filter(F.col("weight") >= min_payments)
        .drop("weight")
    )
    key_cycle = cycle(["user_id", "merchant_id"])
    edge_counts = []
    for core in iterate(
        repeat_edges,
        lambda edges: prune_low_degree_nodes(edges, next(key_cycle)),
        "core",
    ):
        edge_counts.append(core.count())
        both_sides_pruned = len(edge_counts) > 2
        if both_sides_pruned and edge_counts[-1] == edge_counts[-2]:
            break
    by_node = core.select(_explode_endpoints()).groupBy("node_type", "node_id")
    return by_node.agg(F.count("*").alias("core_partners"))
