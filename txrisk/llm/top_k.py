"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and a task scores one pair of blocks (a tile)
at a time. The score matrix is never shuffled. Each pass aggregates only histogram counts to find
the bin containing each query's k-th best score, and the next pass subdivides that bin. Once the
k-th score is known, a final pass returns the candidates at or above it, breaking ties by lowest id.

Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded. Other columns are
not read, and the result is empty if there are no queries or no candidates.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from txrisk.llm.batches import run_bounds, distribute_library
from txrisk.operators.skew import get_max_slices
from txrisk.sources.scratch import iterate, materialize

# Doubles represent integers exactly up to 2**53, and score ranges must fit in a bigint.
_EXACT_IN_DOUBLE = 2**53
_MAX_SCORE = 2**61

_QUERIES_PER_PRODUCT = 64

# Vectors are shuffled once per block they are scored against, so use the narrowest type that fits.
_COMPONENT_LIMITS = {
    "tinyint": 2**7,
    "smallint": 2**15,
    "int": 2**31,
    "bigint": math.inf,
}

# Callback that maps one query's search state and the candidates' ids and scores to output columns.
_Report = Callable[[dict, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


class _VectorStats(NamedTuple):
    """Vector count, maximum L2 norm and maximum absolute component."""

    vectors: int
    norm: float
    component: float

    def compact_vector(self) -> Column:
        sql_type = next(
            name for name, limit in _COMPONENT_LIMITS.items() if self.component < limit
        )
        return F.col("vector").cast(f"array<{sql_type}>").alias("vector")


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each valid ``embedding`` to one integer ``vector`` per id, as floor(scale * x)."""
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    valid_rows = embeddings.filter(F.isnotnull("vec_id") & is_finite)
    return materialize(
        valid_rows.groupBy("vec_id").agg(F.min(vector).alias("vector")), "vectors"
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = 1024,
    query_block: int = 8192,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding itself: query_id, rank, vec_id and score.

    Both inputs must be in the format returned by ``quantize``. The block sizes bound task memory.
    Raises ``OverflowError`` instead of returning wrong results if a score could overflow 64 bits.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    query_stats = _compute_extent(queries)
    candidate_stats = _compute_extent(candidates)
    score_bound = math.ceil(query_stats.norm * candidate_stats.norm * (1 + 1e-9))
    if score_bound > _MAX_SCORE:
        raise OverflowError(
            "inner products may exceed 64 bits; quantize with a smaller scale"
        )
    n_blocks = (
        query_stats.vectors // query_block + 1,
        candidate_stats.vectors // candidate_block + 1,
    )
    compact = candidates.select("vec_id", candidate_stats.compact_vector())
    scorer = _BlockScorer(
        compact, *n_blocks, np.float64 if score_bound < _EXACT_IN_DOUBLE else np.int64
    )

    # A query's k-th score lies in [low, high], and "wanted" is its rank within that range.
    initial_state = queries.select(
        F.col("vec_id").alias("query_id"),
        query_stats.compact_vector(),
        F.lit(-score_bound).cast("bigint").alias("low"),
        F.lit(score_bound).cast("bigint").alias("high"),
        F.lit(k).cast("bigint").alias("wanted"),
    )
    passes = iterate(
        initial_state,
        lambda searches: _narrow_score_ranges(searches, scorer, bins),
        "searches",
    )
    converged = next(
        searches for searches in passes if searches.filter("low < high").isEmpty()
    )

    matches = scorer.scan(converged, _filter_by_threshold, ["vec_id", "score"])
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class _BlockScorer:
    """Scores every query against every candidate, one pair of blocks at a time."""

    def __init__(
        self,
        candidates: DataFrame,
        n_query_blocks: int,
        n_candidate_blocks: int,
        dtype: type,
    ):
        self._query_blocks = n_query_blocks
        self._candidate_blocks = n_candidate_blocks
        self._dtype = dtype
        self._candidates = candidates.select(
            "vec_id",
            "vector",
            _explode_block_ids(n_query_blocks).alias("query_block"),
            _block_id("vec_id", n_candidate_blocks).alias("candidate_block"),
        )
        distribute_library(candidates.sparkSession)

    def scan(
        self, searches: DataFrame, callback: _Report, columns: list[str]
    ) -> DataFrame:
        """Run ``callback`` per query and tile; return ``query_id`` and its bigint ``columns``."""
        names, dtype = ["query_id", *columns], self._dtype

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            parts = [np.empty((len(names), 0), np.int64)]
            for search, ids, scores in _iter_query_scores(
                queries, candidates.sort_by("vec_id"), dtype
            ):
                values = callback(search, ids, scores)
                parts.append(
                    np.array([np.full(len(values[0]), search["query_id"]), *values])
                )
            return pa.table(list(np.hstack(parts)), names)

        replicated = searches.select(
            "*",
            _block_id("query_id", self._query_blocks).alias("query_block"),
            _explode_block_ids(self._candidate_blocks).alias("candidate_block"),
        )
        cogrouped = self._by_tile(replicated).cogroup(self._by_tile(self._candidates))
        return cogrouped.applyInArrow(
            score_tile, ", ".join(f"{name} bigint" for name in names)
        )

    def _by_tile(self, df: DataFrame) -> GroupedData:
        """Partition tiles evenly, since Spark would size tasks by bytes, not by compute cost."""
        tile_offset = F.col("query_block").cast("bigint") * self._candidate_blocks
        tiled = df.withColumn("tile", tile_offset + F.col("candidate_block"))
        n_tasks = min(
            self._query_blocks * self._candidate_blocks, get_max_slices(df.sparkSession)
        )
        assigned = tiled.withColumn("task", (F.col("tile") % n_tasks).cast("int"))
        return assigned.repartitionById(n_tasks, "task").groupBy("task", "tile")


def _block_id(id_column: str, n_blocks: int) -> Column:
    return F.pmod(F.hash(id_column), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _compute_extent(vectors: DataFrame) -> _VectorStats:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    max_component = F.greatest(
        F.array_max("vector"), -F.array_min("vector").cast("double")
    )
    maxima = (F.zeroifnull(F.max(metric)) for metric in (norm, max_component))
    return _VectorStats(*vectors.agg(F.count("*"), *maxima).first())


def _narrow_score_ranges(
    searches: DataFrame, scorer: _BlockScorer, bins: int
) -> DataFrame:
    """Narrow each unconverged range to the scores in the bin that contains the k-th score."""
    counts = scorer.scan(
        searches.filter("low < high"),
        lambda search, _, scores: _get_top_bins(search, scores, bins),
        ["bin", "n", "low", "high"],
    )
    histogram = counts.groupBy("query_id", "bin").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    bin_window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    cumulative = histogram.withColumns(
        {
            "above": F.sum("n").over(bin_window) - F.col("n"),
            "is_lowest": F.isnull(F.lead("bin").over(bin_window)),
        }
    )
    joined = cumulative.join(searches.drop("low", "high"), "query_id")
    rank_adjusted = joined.withColumn("wanted", F.col("wanted") - F.col("above"))
    # With fewer than k candidates, the search converges to the minimum score.
    boundary_bins = rank_adjusted.filter("wanted > 0 AND (wanted <= n OR is_lowest)")
    return boundary_bins.select(*searches.columns).unionByName(
        searches.filter("low = high")
    )


def _get_top_bins(
    search: dict, scores: np.ndarray, bins: int
) -> tuple[np.ndarray, ...]:
    """Return a tile's top histogram bins, down to where their total count reaches the target rank.

    The k-th score cannot be in a lower bin, regardless of the scores in other tiles.
    """
    low, high = search["low"], search["high"]
    bin_width = (high - low) // bins + 1
    scores = scores[(scores >= low) & (scores <= high)]
    cumulative_counts = np.cumsum(
        np.bincount((scores - low) // bin_width, minlength=bins)[::-1]
    )
    lowest_bin = max(bins - 1 - np.searchsorted(cumulative_counts, search["wanted"]), 0)
    top_scores = np.sort(scores[scores >= low + lowest_bin * bin_width])
    top_bins = (top_scores - low) // bin_width
    bounds = run_bounds(top_bins)
    return (
        top_bins[bounds[:-1]],
        np.diff(bounds),
        top_scores[bounds[:-1]],
        top_scores[bounds[1:] - 1],
    )


def _filter_by_threshold(
    search: dict, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a tile's candidates above the k-th score, plus its first ``wanted`` ties."""
    ties = np.flatnonzero(scores == search["low"])[: search["wanted"]]
    indices = np.concatenate([np.flatnonzero(scores > search["low"]), ties])
    return ids[indices], scores[indices]


def _iter_query_scores(
    queries: pa.Table, candidates: pa.Table, dtype: type
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each query's search state with the candidate ids and scores, excluding self-matches."""
    left = _to_matrix(queries["vector"])
    right = _to_matrix(candidates["vector"]).astype(dtype)
    n_dims = min(left.shape[1], right.shape[1])
    ids = candidates["vec_id"].to_numpy()
    searches = queries.drop_columns("vector").to_pylist()
    for start in range(0, len(searches), _QUERIES_PER_PRODUCT):
        batch = slice(start, start + _QUERIES_PER_PRODUCT)
        products = (left[batch, :n_dims].astype(dtype) @ right[:, :n_dims].T).astype(
            np.int64
        )
        for search, scores in zip(searches[batch], products):
            is_not_self = ids != search["query_id"]
            yield search, ids[is_not_self], scores[is_not_self]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
