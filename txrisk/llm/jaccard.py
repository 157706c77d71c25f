"""An exact Jaccard self-join on word shingles, and the groups of near duplicates that it implies.

Candidates are the sets that share a prefix signature (see ``signatures``), and each candidate is
verified on the sets themselves. Shingles are compared by their 64-bit hashes.

``similar_pairs`` lists every link. ``near_duplicate_groups`` needs only enough links to connect
what is connected, so it does not compare all pairs of a large family of near copies. It first
compares each holder of a signature with one central holder, and then checks all remaining
candidates whose two ends have not been connected by that.

A null text or one without words has the empty set and links with nothing, and neither does a row
without an id, whose component is null. Rows with the same id are one document: each is returned,
and if their texts differ, the one with the lowest hash stands for them. Other columns are not
read, and an empty table gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.graphs.components import connected_components
from txrisk.llm.selection import filter_and_deduplicate
from txrisk.llm.shingle_index import PARITY_WORDS, ShingleIndex
from txrisk.operators.lookups import Lookup
from txrisk.operators.skew import SaltedRows
from txrisk.sources.scratch import materialize

# The holders of one signature are compared in tiles of about this many on either side.
_TILE_SIDE = 256


def find_similar_pairs(index: ShingleIndex) -> DataFrame:
    """All links between representatives: doc_id, the higher other_id, and their ``jaccard``.

    ``index.members`` says which documents each representative stands for.
    """
    entries = _explode_signatures(index.sets.withColumn("component", F.col("doc_id")))
    contested = _filter_cross_component_entries(
        entries, SaltedRows(entries, ["signature"])
    )
    return _verified(_find_cross_component_pairs(contested, index), index)


def find_near_duplicate_groups(index: ShingleIndex) -> DataFrame:
    """The index's members with their ``component_id``: the lowest id that links lead to."""
    entries = _explode_signatures(index.sets.withColumn("component", F.col("doc_id")))
    salted = SaltedRows(entries, ["signature"])
    first = _build_component_lookup(
        _verified(_pair_with_centres(entries, salted), index)
    )

    labelled = materialize(
        _relabel(index.sets.drop("shared"), "doc_id", first), "labelled"
    )
    entries = _explode_signatures(labelled)
    contested = _filter_cross_component_entries(entries, salted.for_rows(entries))
    grouped = _relabel(index.members, "representative", first)
    if not contested.isEmpty():
        rest = _verified(_find_cross_component_pairs(contested, index), index)
        second = _build_component_lookup(
            rest.selectExpr("component AS doc_id", "other_component AS other_id")
        )
        grouped = _relabel(grouped, "component", second)
    return grouped.withColumnRenamed("component", "component_id")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have the lowest id of their group; a repeated id stays once."""
    return filter_and_deduplicate(
        docs, groups, ["doc_id"], F.col("doc_id") == F.col("component_id")
    )


def _explode_signatures(sets: DataFrame) -> DataFrame:
    """A row per set and ``signature``."""
    entry = F.inline(F.arrays_zip("signatures", "largest")).alias(
        "signature", "largest"
    )
    return sets.select("doc_id", "component", "size", entry)


def _build_component_lookup(links: DataFrame) -> Lookup:
    components = connected_components(links.select("doc_id", "other_id"))
    return Lookup.store(
        components.toDF("node", "root").filter("node != root"), ["node"]
    )


def _relabel(rows: DataFrame, node: str, components: Lookup) -> DataFrame:
    """Set ``component`` to that of the id in the column ``node``."""
    joined = components.join(rows.withColumn("node", F.col(node)))
    return joined.withColumn("component", F.coalesce("root", "node")).drop(
        "node", "root"
    )


def _passes_size_filter() -> Column:
    return (F.col("size") <= F.col("other_largest")) & (
        F.col("other_size") <= F.col("largest")
    )


def _passes_parity_filter(percent: int) -> Column:
    """Every parity bit that differs, like every private shingle, proves one that is not in both."""
    own = F.col("parities")
    other = F.col("other_parities")
    bits = (
        F.bit_count(own[word].bitwiseXOR(other[word])) for word in range(PARITY_WORDS)
    )
    unshared = sum(bits, F.col("private") + F.col("other_private"))
    return unshared * (100 + percent) <= (F.col("size") + F.col("other_size")) * (
        100 - percent
    )


def _pair_with_centres(entries: DataFrame, salted: SaltedRows) -> DataFrame:
    """Pair each holder of a signature with the one that differs least before that signature."""
    holder = F.struct(
        (F.col("size") - F.col("largest")).alias("differs"), "doc_id", "size"
    )
    centres = (
        entries.filter("size <= largest")
        .groupBy("signature")
        .agg(F.min(holder).alias("it"))
    )
    others = centres.selectExpr(
        "signature",
        "it.doc_id AS other_id",
        "it.size AS other_size",
        "it.size - it.differs AS other_largest",
    )
    paired = salted.join(others).filter(
        _passes_size_filter() & (F.col("doc_id") != F.col("other_id"))
    )
    ends = ("doc_id", "other_id")
    return paired.select(F.least(*ends), F.greatest(*ends)).toDF(*ends).distinct()


def _filter_cross_component_entries(
    entries: DataFrame, salted: SaltedRows
) -> DataFrame:
    """The entries that may have a partner in another component."""
    fitting = (F.col("size") <= F.col("most_largest")) & (
        F.col("least_size") <= F.col("largest")
    )
    return materialize(
        salted.join(_find_cross_component_signatures(entries)).filter(fitting),
        "contested",
    )


def _find_cross_component_pairs(contested: DataFrame, index: ShingleIndex) -> DataFrame:
    """All pairs from different components that share a signature and that no bound rules out."""
    lanes = F.ceil(F.col("holders") / _TILE_SIDE)
    outsider_lanes = F.ceil(F.col("outsiders") / _TILE_SIDE)
    summaries = index.sets.select("doc_id", "private", "parities")
    contested = SaltedRows(contested, ["doc_id"]).join(summaries)

    # Every such pair has an end outside the signature's main component, so that is never joined
    # with itself, however large it is.
    described = ("doc_id", "component", "size", "largest", "private", "parities")
    holders = contested.select(
        "signature",
        "main",
        _hash_salt(lanes).alias("row"),
        _explode_salts(outsider_lanes).alias("column"),
        *described,
    )
    outsiders = contested.filter("component != main").select(
        "signature", _explode_salts(lanes), _hash_salt(outsider_lanes), *described
    )
    tile = ["signature", "row", "column"]
    outsiders = outsiders.toDF(
        *tile, "other_id", *(f"other_{name}" for name in described[1:])
    )
    paired = holders.join(outsiders, tile).filter(
        F.expr("component = main OR component < other_component")
        & _passes_size_filter()
        & _passes_parity_filter(index.scheme.percent)
    )
    ends = (
        F.struct("doc_id", "component"),
        F.struct(
            F.col("other_id").alias("doc_id"),
            F.col("other_component").alias("component"),
        ),
    )
    ordered = paired.select(
        F.least(*ends).alias("low"), F.greatest(*ends).alias("high")
    )
    names = ("doc_id", "component", "other_id", "other_component")
    return ordered.select("low.*", "high.*").toDF(*names).distinct()


def _find_cross_component_signatures(entries: DataFrame) -> DataFrame:
    """The signatures held in several components, each with its ``main`` one and its extremes."""
    parts = entries.groupBy("signature", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("largest").alias("largest"),
    )
    summed = parts.groupBy("signature").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"),
        F.sum("n").alias("holders"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.min("size").alias("least_size"),
        F.max("largest").alias("most_largest"),
    )
    return summed.filter("outsiders > 0 AND least_size <= most_largest")


def _hash_salt(lanes: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), lanes)


def _explode_salts(lanes: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), lanes - 1))


def _verified(pairs: DataFrame, index: ShingleIndex) -> DataFrame:
    """The pairs whose sets really are similar, with their ``jaccard`` index."""
    sets = index.sets.select("doc_id", "size", "shared")
    others = sets.toDF("other_id", "other_size", "other_shared")
    pairs = materialize(pairs, "candidates")
    with_other = SaltedRows(pairs, ["other_id"]).join(others)
    with_both = SaltedRows(with_other, ["doc_id"], pairs).join(sets)
    # As a generator's output, the intersection is computed once and not once for each use.
    overlap = F.explode(
        F.array(F.size(F.array_intersect("shared", "other_shared")).cast("bigint"))
    )
    measured = with_both.select(
        *pairs.columns, "size", "other_size", overlap.alias("overlap")
    )
    overlap = F.col("overlap")
    union = F.col("size") + F.col("other_size") - F.col("overlap")
    similar = measured.filter(100 * overlap >= index.scheme.percent * union)
    return similar.select(*pairs.columns, (overlap / union).alias("jaccard"))
