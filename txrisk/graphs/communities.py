"""Community detection on the bipartite user-merchant payment graph.

The algorithm optimizes bipartite modularity (Barber, 2007): intra-community payments minus those
expected by chance. The second term stops large merchants and the guest account from collapsing
the graph into one community, as they do in plain label propagation.

Each pass assigns all users, then all merchants, to their best community. Nodes on the same side
share no edges, so they can be updated in parallel. Closely connected communities are then merged,
which would take many passes of single-node moves. Iteration ends when modularity stops improving.

Edges are partitioned by user once and cached. As long as the merchant labels can be broadcast, a
pass shuffles only node labels and each merchant's weight totals by community.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.graphs.network import NODE_TYPES, Network, build_weighted_edges
from txrisk.operators.lookups import Lookup, lookup_join
from txrisk.operators.ranking import first_per_key
from txrisk.operators.skew import SaltedRows, get_min_slice_rows
from txrisk.sources.scratch import materialize

# Modularity is at most 1; improvements below this tolerance are treated as rounding error.
_EPSILON = 1e-9

_EDGES_PER_PARTITION = 500_000


def find_communities(payments: DataFrame) -> DataFrame:
    """Return one row per user and merchant with its community and intra-community payment share.

    ``community_id`` is the community's lowest merchant id. ``inside_share`` is the fraction of the
    node's ``payments`` within its community; ``community_inside_share`` is the same fraction over
    all ``community_size`` members.
    """
    network = Network.of(build_weighted_edges(payments))
    # Label by id hash rather than node number so that tie-breaking is independent of partitioning.
    merchants = network.nodes.filter(F.col("node_type") == "merchant").select(
        "node", "degree", F.xxhash64("node_id").alias("label")
    )
    with _partition_edges_by_user(network) as edges:
        best = _assign_user_labels(edges, merchants)
        # Merging whole clusters of communities is fast but can over-merge; merging pairs cannot.
        for merge_clusters in (True, False):
            while (candidate := _run_next_pass(best, merge_clusters)).beats(best):
                best = candidate
        return _summarize_communities(network, best)


@dataclass(frozen=True)
class _Edges:
    """Graph edges split by user degree, with the ``total`` payment count.

    ``ordinary`` edges are partitioned by user. Users with degree ``hub_degree`` or higher could
    cause partition skew, so their edges are stored separately in ``hubs``.
    """

    ordinary: DataFrame
    hubs: DataFrame | None
    hub_degree: int
    total: int

    def with_labels_of(self, users: DataFrame) -> DataFrame:
        """Join each edge to its user's ``label``."""
        label_columns = F.col("node").alias("user"), "label"
        labelled_edges = self.ordinary.join(
            users.select(*label_columns).hint("merge"), "user"
        )
        if self.hubs is None:
            return labelled_edges
        hub_labels = users.filter(F.col("degree") >= self.hub_degree).select(
            *label_columns
        )
        return labelled_edges.unionByName(
            Lookup(hub_labels, ["user"]).join(self.hubs, "inner")
        )


@contextmanager
def _partition_edges_by_user(network: Network) -> Iterator[_Edges]:
    """Partition edges by user and cache them within the context; rereading files loses partitioning."""
    edges = network.edges
    spark = network.edges.sparkSession
    edge_count, total_weight, max_degree = edges.agg(
        F.count("*"), F.sum("weight"), F.max("user_degree")
    ).first()
    hub_degree = 2 * get_min_slice_rows(spark)
    is_hub = F.col("user_degree") >= hub_degree
    hub_edges = (
        materialize(edges.filter(is_hub), "hubs")
        if edge_count and max_degree >= hub_degree
        else None
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, edge_count // _EDGES_PER_PARTITION
    )
    non_hub_edges = (
        edges.filter(~is_hub)
        .repartition(num_partitions, "user")
        .sortWithinPartitions("user")
    )
    try:
        # Populate the cache eagerly; later plans only reuse the partitioning once it is loaded.
        non_hub_edges.persist().count()
        yield _Edges(non_hub_edges, hub_edges, hub_degree, total_weight or 1)
    finally:
        non_hub_edges.unpersist()


@dataclass(frozen=True)
class _Partition:
    edges: _Edges
    users: DataFrame
    merchants: DataFrame
    modularity: float

    def beats(self, other: "_Partition") -> bool:
        return self.modularity > other.modularity + _EPSILON

    @cached_property
    def received(self) -> DataFrame:
        """Candidate labels for each merchant, weighted by payments from users with that label."""
        return materialize(
            _get_candidate_labels(self.edges.with_labels_of(self.users), "merchant"),
            "options",
        )


def _assign_user_labels(edges: _Edges, merchants: DataFrame) -> _Partition:
    """Assign each user its best label. Each payment has one user, so user gains sum to the modularity."""
    merchant_volumes = SaltedRows(merchants, ["label"]).join(
        _compute_volumes(merchants)
    )
    merchant_volumes = merchant_volumes.select(
        F.col("node").alias("merchant"), "label", "volume"
    )
    merchant_lookup = Lookup.store(merchant_volumes, ["merchant"])

    def select_user_labels(edge_subset: DataFrame) -> DataFrame:
        return _select_best_labels(
            _get_candidate_labels(
                merchant_lookup.join(edge_subset, "inner"), "user", "volume"
            ),
            edges.total,
        )

    user_labels = select_user_labels(edges.ordinary)
    if edges.hubs is not None:
        user_labels = user_labels.union(select_user_labels(edges.hubs))
    users = materialize(user_labels, "labels")
    modularity = (users.agg(F.sum("gain")).first()[0] or 0) / edges.total
    merchant_labels = merchant_lookup.rows.select(
        F.col("merchant").alias("node"), "label"
    )
    return _Partition(edges, users, merchant_labels, modularity)


def _run_next_pass(current: _Partition, merge_clusters: bool) -> _Partition:
    total_weight = current.edges.total
    candidates = lookup_join(
        current.received, _compute_volumes(current.users), ["label"], "inner"
    )
    merchants = materialize(_select_best_labels(candidates, total_weight), "labels")
    merges = _select_merges(
        _compute_community_weights(current.received, merchants),
        total_weight,
        merge_clusters,
    )
    with_merge_targets = SaltedRows(merchants, ["label"]).join(merges, "left")
    merged = with_merge_targets.select(
        "node", "degree", F.coalesce("into", "label").alias("label")
    )
    return _assign_user_labels(current.edges, merged)


def _compute_volumes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("label").agg(F.sum("degree").alias("volume"))


def _get_candidate_labels(
    labelled_edges: DataFrame, node_type: str, *extra_columns: str
) -> DataFrame:
    """Return the neighbour labels of each ``node_type`` node, with the total edge ``weight`` for
    each label."""
    node = F.col(node_type).alias("node")
    degree = F.col(f"{node_type}_degree").alias("degree")
    return labelled_edges.groupBy(node, degree, "label", *extra_columns).agg(
        F.sum("weight").alias("weight")
    )


def _select_best_labels(candidates: DataFrame, total_weight: int) -> DataFrame:
    """Select each node's label with the highest modularity ``gain``, given its opposite-side ``volume``."""
    gain = F.col("weight") - F.col("degree") * (F.col("volume") / total_weight)
    order_by = [F.desc("gain"), F.asc("label")]
    best_labels = first_per_key(candidates.withColumn("gain", gain), ["node"], order_by)
    return best_labels.select("node", "degree", "label", "weight", "gain")


def _compute_community_weights(
    candidates: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Sum edge weights by user community and merchant community.

    The merchant candidates are already aggregated by user label, which avoids rescanning the edges.
    """
    incoming_weights = candidates.select(
        "node", F.col("label").alias("user_label"), "weight"
    )
    merchant_labels = merchants.select("node", F.col("label").alias("merchant_label"))
    labelled_weights = Lookup(merchant_labels, ["node"]).join(incoming_weights, "inner")
    return labelled_weights.groupBy("user_label", "merchant_label").agg(
        F.sum("weight").alias("weight")
    )


def _select_merges(
    community_weights: DataFrame, total_weight: int, merge_clusters: bool
) -> DataFrame:
    """Map the ``label`` of each community to be merged to its target label, ``into``.

    Two communities merge if they are mutual best partners. With ``merge_clusters``, communities
    whose best partner is in such a pair also join it. Longer chains are deferred to a later pass.
    """
    weight = F.col("weight").cast("double")
    zero = F.lit(0.0)

    def build_directed_edge(
        src_type: str, dst_type: str, out_weight: Column, in_weight: Column
    ) -> Column:
        label_columns = F.col(f"{src_type}_label").alias("label"), F.col(
            f"{dst_type}_label"
        ).alias("partner")
        return F.struct(
            *label_columns, out_weight.alias("paid"), in_weight.alias("taken")
        )

    both_directions = build_directed_edge(
        *NODE_TYPES, weight, zero
    ), build_directed_edge(*reversed(NODE_TYPES), zero, weight)
    edges = materialize(community_weights, "flows").select(
        F.inline(F.array(*both_directions))
    )
    volumes = edges.groupBy("label").agg(
        F.sum("paid").alias("paid"), F.sum("taken").alias("taken")
    )
    volumes = materialize(volumes, "volumes")
    inter_community_edges = (
        edges.filter(F.col("label") != F.col("partner"))
        .groupBy("label", "partner")
        .agg(F.sum(F.col("paid") + F.col("taken")).alias("weight"))
    )
    partner_volumes = volumes.toDF("partner", "partner_paid", "partner_taken")
    with_own_volumes = Lookup(volumes, ["label"]).join(
        inter_community_edges, "inner", sample_from=edges
    )
    with_both_volumes = Lookup(partner_volumes, ["partner"]).join(
        with_own_volumes, "inner", sample_from=edges
    )
    null_model_term = F.col("paid") * F.col("partner_taken") + F.col(
        "partner_paid"
    ) * F.col("taken")
    candidates = with_both_volumes.withColumn(
        "gain", F.col("weight") - null_model_term / total_weight
    ).filter("gain > 0")
    best_candidates = first_per_key(
        candidates, ["label"], [F.desc("gain"), F.asc("partner")]
    )
    best_partners = materialize(best_candidates.select("label", "partner"), "choices")

    reversed_pairs = best_partners.select(
        F.col("partner").alias("label"), F.col("label").alias("partner")
    )
    mutual_pairs = best_partners.join(reversed_pairs, ["label", "partner"], "semi")
    merge_targets = mutual_pairs.select(
        "partner", F.least("label", "partner").alias("into")
    )
    if not merge_clusters:
        return materialize(merge_targets.toDF("label", "into"), "merges")
    return materialize(
        SaltedRows(best_partners, ["partner"]).join(merge_targets).drop("partner"),
        "merges",
    )


def _summarize_communities(network: Network, assignment: _Partition) -> DataFrame:
    merchants = assignment.merchants.join(
        assignment.received, ["node", "label"], "left"
    )
    columns = "node", "label", F.zeroifnull("weight").alias("inside")
    node_labels = assignment.users.select(*columns).union(merchants.select(*columns))
    members = materialize(network.nodes.join(node_labels, "node"), "members")
    community_stats = members.groupBy("label").agg(
        F.min(F.when(F.col("node_type") == "merchant", F.col("node_id"))).alias(
            "community_id"
        ),
        F.count("*").alias("community_size"),
        (F.sum("inside") / F.sum("degree")).alias("community_inside_share"),
    )
    with_community_stats = SaltedRows(members, ["label"]).join(community_stats)
    return with_community_stats.select(
        "node_type",
        "node_id",
        "community_id",
        "community_size",
        F.col("degree").alias("payments"),
        (F.col("inside") / F.col("degree")).alias("inside_share"),
        "community_inside_share",
    )
