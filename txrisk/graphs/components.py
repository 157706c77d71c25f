"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of passes grows with the logarithm of a component's size, not with its diameter, and
the number of edges never grows. Each step is materialized, which also truncates the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.skew import SaltedRows
from txrisk.sources.scratch import iterate, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the lowest node id in its ``component``."""
    endpoint_columns = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    distinct_edges = oriented_edges.filter(F.col("high") != F.col("low")).distinct()

    def run_star_steps(edges: DataFrame) -> DataFrame:
        # Large-star preserves each edge's higher endpoint, so the same degree bound holds for both steps.
        return _small_star(
            materialize(_large_star(edges, max_degree), "edges"), max_degree
        )

    for stars in iterate(distinct_edges, run_star_steps, "edges"):
        unconverged_count, max_degree = _get_convergence_stats(stars)
        if not unconverged_count:
            break

    leaves = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = leaves.select(F.col("component").alias("node"), "component").distinct()
    return leaves.unionByName(roots)


def _with_lowest_neighbour(
    edges: DataFrame, endpoint: str, max_degree: int
) -> DataFrame:
    """Add a ``lowest`` column with the minimum id among ``endpoint`` and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    joined = SaltedRows(edges, [endpoint], busiest=max_degree).join(
        min_neighbours, "left"
    )
    return joined.withColumn("lowest", F.coalesce("lowest", endpoint))


def _large_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    joined = _with_lowest_neighbour(edges, "low", max_degree)
    return joined.select("high", F.col("lowest").alias("low"))


def _small_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest node in its neighbourhood."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_lowest_neighbour(edges, "high", max_degree)
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _get_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the number of nodes with a lower neighbour and degree above 1, and the maximum degree."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return tuple(
        nodes.selectExpr("count_if(is_high = 1 AND degree > 1)", "max(degree)").first()
    )
