"""Source mixing to target weights by hash-based sampling, using DataFrame operations only.

Each document has a deterministic sampling hash (``draw``). A source is repeated for as many full
epochs as fit in its target, and the remainder is sampled with a threshold on the hash. The
threshold is found from histograms of word counts by hash prefix, refining only the bucket that
crosses the target, so documents are never sorted. All budgets use the same hashes, so the mix for
a smaller budget is a subset of the mix for a larger one.

Null text has no words, and a null source is treated as a regular source. Rows with a null id are
hashed by their text. Rows with the same hash, such as duplicates, are counted individually and
sampled equally often. Other columns are ignored, and empty input produces an empty mix.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.corpus import WORD_PATTERN, sanitized_text, with_row_struct
from txrisk.operators.lookups import Lookup
from txrisk.operators.running import running_row_count, with_running_aggregates
from txrisk.operators.skew import join_on
from txrisk.sources.scratch import materialize

_SAMPLING_HASH_BITS = 60
_BITS_PER_LEVEL = 12

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_keys = {
            "unnamed": F.isnull("source"),
            "name": F.coalesce("source", F.lit("")),
        }
        keyed = sources.withColumns({"corpus": F.lit("all"), **sort_keys})
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
        ranked = with_running_aggregates(
            keyed, ["corpus"], list(sort_keys), place=running_row_count()
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """Document word counts, plus the epochs and sampling threshold for each source and budget."""

    sizes: DataFrame
    thresholds: Lookup
    seed: int

    def decisions(self) -> DataFrame:
        """Return one row per document and ``budget``, with its number of ``copies`` in the mix."""
        columns = (
            "doc_id",
            "source",
            "budget",
            "size",
            "source_size",
            "target",
            "copies",
        )
        return self._with_copies(self.sizes).select(*columns)

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the documents sampled for ``budget``, one row per copy, with all input columns."""
        with_copies = self._with_copies(
            with_row_struct(docs, "source", _sampling_hash(self.seed))
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return (
            with_copies.filter(F.col("budget") == budget)
            .select("row", repeats)
            .select("row.*")
        )

    def _with_copies(self, hashed_docs: DataFrame) -> DataFrame:
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        return self.thresholds.join(hashed_docs, "inner", nulls_match=True).withColumn(
            "copies", copies
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float],
    max_epochs: int,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, source, text) for each budget.

    A budget is a multiple of the corpus word count and is split across sources by weight. Each
    source is capped at ``max_epochs`` epochs, and the excess is redistributed to the others. A
    source's sample deviates from its target by at most half a document.
    """
    word_count = F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("bigint")
    sizes = materialize(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash(seed)),
        "sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(weighting(totals), "sources")

    allocations = (
        _allocate_budget(sources, budget, max_epochs) for budget in sorted(set(budgets))
    )
    epoch_size = F.greatest("source_size", F.lit(1))
    target = F.round("target").cast("bigint")
    targets = reduce(DataFrame.unionByName, allocations).withColumns(
        {
            "epochs": ((target - target % epoch_size) / epoch_size).cast("int"),
            "wanted": target % epoch_size,
        }
    )
    remainder_thresholds = _find_sampling_thresholds(
        sizes, targets.filter("wanted > 0").select("source", "budget", "wanted")
    )
    thresholds = join_on(
        targets, remainder_thresholds, ["source", "budget"], "left"
    ).fillna({"threshold": 0})
    return MixPlan(sizes, Lookup.store(thresholds.drop("wanted"), ["source"]), seed)


def _sampling_hash(seed: int) -> Column:
    fallback_key = F.when(F.isnull("doc_id"), F.col("text"))
    hashed = F.xxhash64(F.lit(seed), "doc_id", fallback_key)
    return F.shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS).alias("draw")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until no more sources are capped."""
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        remaining = budget * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_level = sources.agg(F.try_divide(remaining, uncapped_weight)).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(cap, level * F.col("weight")).alias("target")
    return sources.select(
        "source", F.lit(float(budget)).alias("budget"), "source_size", target
    )


def _find_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` that samples about ``wanted`` words per source and budget."""
    targets = targets.withColumn("prefix", F.lit(0).cast("bigint"))
    resolved = []
    for shift in range(_SAMPLING_HASH_BITS, 0, -_BITS_PER_LEVEL):
        prefixed = sizes.withColumn("prefix", F.shiftright("draw", shift))
        candidates = Lookup.store(targets, ["source", "prefix"]).join(
            prefixed, "inner", nulls_match=True
        )
        boundaries = materialize(
            _find_boundary_buckets(candidates, shift - _BITS_PER_LEVEL), "boundaries"
        )
        resolved.append(boundaries.filter("threshold IS NOT NULL"))
        targets = boundaries.filter("threshold IS NULL").drop("threshold")
        if targets.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved).select(
        "source", "budget", "threshold"
    )


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Find the bucket where the cumulative word count reaches each target.

    A bucket with a single distinct hash resolves the ``threshold`` and ends the search.
    """
    keys = ["source", "budget"]
    histogram = candidates.groupBy(
        *keys, "wanted", F.shiftright("draw", shift).alias("prefix")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    cumulative_words = F.sum("words").over(Window.partitionBy(*keys).orderBy("prefix"))
    remaining = histogram.withColumn(
        "wanted", F.col("wanted") - cumulative_words + F.col("words")
    )
    round_up = (2 * F.col("wanted") >= F.col("words")).cast("int")
    threshold = F.when(F.col("low") == F.col("high"), F.col("low") + round_up)
    boundaries = remaining.filter("wanted > 0 AND wanted <= words")
    return boundaries.select(*keys, "wanted", "prefix", threshold.alias("threshold"))
