"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), in DataFrame operations.

Linked documents are first distributed evenly. In each iteration, a subset requests a move to the
shard with most of their neighbours. Requests in opposite directions are granted as swaps, and the
rest up to the target's spare capacity, largest gains first. Unlinked documents then fill the
remaining slots, so shard row counts differ by at most one.

Every row gets a shard and a slot. Rows with a null or duplicate id cannot be referenced by a link
and are treated as unlinked. Links to unknown ids, self-loops and duplicate links are ignored.
Ties go to the lower shard index. Empty input produces an empty result.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.corpus import with_row_struct
from txrisk.llm.numbering import with_salted_rank
from txrisk.operators.lookups import lookup_join
from txrisk.operators.skew import SaltedRows
from txrisk.sources.files import Location
from txrisk.sources.scratch import materialize

# Move quotas, one per pair of shards, are computed in driver memory and broadcast.
MAX_SHARDS = 1024

# Stop once this many consecutive iterations reduce the edge cut by less than 1% in total.
_MAX_STALLED_ITERATIONS = 3
_MIN_CUT_IMPROVEMENT = 0.01


def link_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Link documents that share a ``key`` value to the lowest doc_id in their group."""
    groups_df = docs.groupBy(key).agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n")
    )
    hubs_df = groups_df.filter("n > 1").drop("n")
    return lookup_join(docs.select("doc_id", key), hubs_df, [key], "inner").drop(key)


def shard_documents(docs: DataFrame, links_df: DataFrame, n_shards: int) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous, zero-based index in its shard.

    ``links_df`` has doc_id and other_id. ``docs`` is read several times and shuffled once, so pass
    a materialized table, and omit the texts unless they will be written out by shard.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    capacities = _balanced_shard_sizes(docs.count(), n_shards)
    edges_df = materialize(_build_symmetric_edges(docs, links_df), "edges")
    linked_df = _propagate_shard_labels(edges_df, capacities)
    shard_sizes = dict(linked_df.groupBy("shard").count().collect())

    keyed_df = with_row_struct(docs, "doc_id")
    ranked_df = with_salted_rank(
        linked_df.select("doc_id", "shard"), ["shard"], ["doc_id"]
    )
    linked_slots_df = keyed_df.join(
        ranked_df.withColumnRenamed("rank", "slot"), "doc_id"
    )
    used_slots = [shard_sizes.get(shard, 0) for shard in range(n_shards)]
    # Rows are distributed by id, so fall back to a content hash when the id is null.
    fallback_id = F.when(F.isnull("doc_id"), F.xxhash64(F.to_json("row")))
    unlinked_df = keyed_df.join(linked_df, "doc_id", "anti").withColumn(
        "doc_id", F.nvl("doc_id", fallback_id)
    )
    unlinked_slots_df = _assign_free_slots(unlinked_df, used_slots, capacities)
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return (
        linked_slots_df.unionByName(unlinked_slots_df)
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Atomically write sharded rows to a new directory as partitioned Parquet.

    Each ``shard=S/part=P`` partition holds one file, sorted by slot from ``P * rows_per_file``.
    This lets tasks write a shard in parallel and a loader resume at any slot. An existing ``part``
    column is replaced.
    """
    parts_df = sharded_df.withColumn("part", F.expr(f"slot DIV {rows_per_file:d}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    writer = sorted_df.write.partitionBy("shard", "part").option(
        "maxRecordsPerFile", rows_per_file
    )
    Location(sharded_df.sparkSession, output_dir).create_parquet(writer)


def compute_move_quotas(
    requests: Mapping[tuple[int, int], int], spare_capacity: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return the number of move requests that can be granted per (source, target) shard pair."""
    quotas, spare_capacity = {}, list(spare_capacity)
    for (source, target), n_requested in sorted(requests.items()):
        n_swaps = min(n_requested, requests.get((target, source), 0))
        n_one_way = min(n_requested - n_swaps, spare_capacity[target])
        spare_capacity[target] -= n_one_way
        quotas[source, target] = n_swaps + n_one_way
    return quotas


def _balanced_shard_sizes(n_rows: int, n_shards: int) -> list[int]:
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _build_symmetric_edges(docs: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each valid link as one edge in each direction, without duplicates."""
    unique_ids_df = docs.groupBy("doc_id").count().filter("count = 1").select("doc_id")
    valid_df = links_df.join(unique_ids_df, "doc_id", "semi").join(
        unique_ids_df.toDF("other_id"), "other_id", "semi"
    )
    both_directions = F.stack(F.lit(2), "doc_id", "other_id", "other_id", "doc_id")
    edges_df = valid_df.filter("doc_id != other_id").select(
        both_directions.alias("doc_id", "other_id")
    )
    return edges_df.distinct()


def _assign_free_slots(
    df: DataFrame, used_slots: Sequence[int], capacities: Sequence[int]
) -> DataFrame:
    """Assign rows to free slots in pseudo-random order, filling the shards sequentially."""
    starts = [
        0,
        *accumulate(capacity - used for capacity, used in zip(capacities, used_slots)),
    ][:-1]
    ranked_df = with_salted_rank(
        df.withColumn("pool", F.lit("all")), ["pool"], ["doc_id"]
    )
    shard = F.size(F.filter(F.lit(starts), lambda start: start <= F.col("rank"))) - 1
    offset = F.lit([used - start for used, start in zip(used_slots, starts)])[
        F.col("shard")
    ]
    assigned_df = ranked_df.withColumn("shard", shard).withColumn(
        "slot", F.col("rank") + offset
    )
    return assigned_df.drop("pool", "rank")


def _propagate_shard_labels(
    edges_df: DataFrame, capacities: Sequence[int]
) -> DataFrame:
    """Assign each linked document a ``shard``, iterating until the edge cut stops improving."""
    degrees_df = materialize(
        edges_df.groupBy("doc_id").agg(F.count("*").alias("degree")), "degrees"
    )
    shard_sizes = Counter(
        dict(enumerate(_balanced_shard_sizes(degrees_df.count(), len(capacities))))
    )
    nodes_df = materialize(
        _assign_free_slots(
            degrees_df, [0] * len(capacities), list(shard_sizes.values())
        ),
        "nodes",
    )
    salted_edges = SaltedRows(edges_df, ["other_id"])
    cut_sizes = []

    for iteration in count():
        proposals_df = materialize(
            _propose_moves(nodes_df, salted_edges, iteration), "wishes"
        )
        move_target = F.when(F.col("gain") > 0, F.col("target"))
        move_stats = (
            proposals_df.groupBy("shard", move_target)
            .agg(F.count("*"), F.sum("cut"))
            .collect()
        )
        cut_sizes.append(sum(cut for *_, cut in move_stats))
        stalled = (
            iteration >= _MAX_STALLED_ITERATIONS
            and cut_sizes[-1]
            > (1 - _MIN_CUT_IMPROVEMENT) * cut_sizes[-1 - _MAX_STALLED_ITERATIONS]
        )
        if cut_sizes[-1] == 0 or stalled:
            return nodes_df
        requests = {
            (source, target): n
            for source, target, n, _ in move_stats
            if target is not None
        }
        quotas = compute_move_quotas(
            requests,
            [capacity - shard_sizes[s] for s, capacity in enumerate(capacities)],
        )
        for (source, target), n_moves in quotas.items():
            shard_sizes.update({source: -n_moves, target: n_moves})
        if any(quotas.values()):
            nodes_df = materialize(_apply_moves(proposals_df, quotas), "nodes")


def _propose_moves(
    nodes_df: DataFrame, salted_edges: SaltedRows, iteration: int
) -> DataFrame:
    """Compute each node's ``cut`` edge count, best ``target`` shard and ``gain`` from moving there.

    Neighbours that move simultaneously would oscillate, so each iteration pins some nodes, and a
    node can move only to a shard with a pinned neighbour. The first iteration pins the hubs, which
    outrank all their neighbours by degree; later iterations pin a pseudo-random half.
    """
    if iteration == 0:
        nodes_df = _pin_hubs(nodes_df, salted_edges)
    else:
        nodes_df = nodes_df.withColumn(
            "still", F.xxhash64("doc_id", F.lit(iteration)) < 0
        )
    neighbours_df = nodes_df.select(
        F.col("doc_id").alias("other_id"), F.col("shard").alias("there"), "still"
    )
    agg_exprs = (F.count("*").alias("neighbours"), F.bool_or("still").alias("awaited"))
    neighbour_counts_df = (
        salted_edges.join(neighbours_df).groupBy("doc_id", "there").agg(*agg_exprs)
    )

    is_same_shard = F.col("there") == F.col("shard")
    internal_degree = F.sum(F.when(is_same_shard, F.col("neighbours")).otherwise(0))
    # Encode the neighbour count and the tie-breaker (lower shard) in one number to avoid a sort.
    shard_score = (F.col("neighbours") + 1) * MAX_SHARDS - 1 - F.col("there")
    best_score = F.max(
        F.when(F.col("awaited") & ~F.col("still") & ~is_same_shard, shard_score)
    )
    return (
        neighbour_counts_df.join(nodes_df, "doc_id")
        .groupBy("doc_id", "degree", "shard", "still")
        .agg(
            (F.col("degree") - internal_degree).alias("cut"),
            (MAX_SHARDS - 1 - best_score % MAX_SHARDS).cast("int").alias("target"),
            F.zeroifnull(F.floor(best_score / MAX_SHARDS) - internal_degree).alias(
                "gain"
            ),
        )
    )


def _pin_hubs(nodes_df: DataFrame, salted_edges: SaltedRows) -> DataFrame:
    neighbours_df = nodes_df.select(
        F.col("doc_id").alias("other_id"), _node_priority().alias("rival")
    )
    max_priority_df = (
        salted_edges.join(neighbours_df)
        .groupBy("doc_id")
        .agg(F.max("rival").alias("rival"))
    )
    flagged_df = nodes_df.join(max_priority_df, "doc_id").withColumn(
        "still", _node_priority() > F.col("rival")
    )
    return materialize(flagged_df.drop("rival"), "nodes")


def _node_priority() -> Column:
    return F.struct("degree", F.bitwise_not("doc_id").alias("seniority"))


def _apply_moves(
    proposals_df: DataFrame, quotas: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Apply the proposed moves that fit within the quotas and return all nodes."""
    # A single JSON literal adds the quotas to the plan in one call, without a Python worker.
    quotas_json = F.lit(
        str([[*shard_pair, quota] for shard_pair, quota in quotas.items()])
    )
    quotas_df = (
        proposals_df.sparkSession.range(0, 1, 1, 1)
        .select(
            F.explode(F.from_json(quotas_json, "array<array<bigint>>")).alias("flow")
        )
        .selectExpr(
            "int(flow[0]) AS shard", "int(flow[1]) AS target", "flow[2] AS quota"
        )
    )
    move_keys = ["shard", "target"]
    ranked_df = with_salted_rank(
        proposals_df.filter("gain > 0"), move_keys, ["doc_id"], -F.floor(F.log2("gain"))
    )
    new_shard = F.when(F.col("rank") < F.col("quota"), F.col("target")).otherwise(
        F.col("shard")
    )
    updated_df = ranked_df.join(F.broadcast(quotas_df), move_keys).select(
        "doc_id", "degree", new_shard.alias("shard")
    )
    return updated_df.unionByName(
        proposals_df.filter("gain <= 0").select(*updated_df.columns)
    )
