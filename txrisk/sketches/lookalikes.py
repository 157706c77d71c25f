"""Set similarity join that finds users with similar merchant sets without comparing all pairs.

MinHash would pair a fixed fraction of all users who share a popular merchant, so the candidate
count would be quadratic in the number of users. This module uses prefix filtering instead
(Bayardo et al., 2007; Wang et al., 2012), which has no false negatives:

1. Sort each user's merchants by ascending popularity. Similar users must share a merchant in
   their prefixes, so users are bucketed only by prefix merchant and set size class.
2. Recursively split oversized buckets by the next shared merchant before generating pairs.
3. Within each bucket, use a 256-bit bitmap of each set to prune most false positives in the join
   (Sandes et al., 2020). Verify the remaining candidates with an exact count of shared merchants.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.lookups import Lookup
from txrisk.operators.running import running_row_count, with_running_aggregates
from txrisk.operators.skew import SaltedRows
from txrisk.sources.scratch import materialize

_BITMAP_COLUMNS = [f"word_{index}" for index in range(4)]
_USER_COLUMNS = ["user_id", "size", *_BITMAP_COLUMNS]


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Similarity thresholds, plus two tuning parameters that affect only work distribution."""

    min_similarity: Fraction = Fraction(1, 2)
    min_merchants: int = 5
    # Split a bucket if doing so saves this many comparisons per added row.
    comparisons_per_row: int = 200
    # Comparison limit per task. Unsplit buckets above it are salted across multiple tasks.
    comparisons_per_task: int = 50_000_000

    def pairs(self, payments: DataFrame) -> DataFrame:
        """Return all pairs meeting the Jaccard ``similarity`` threshold (``user_a < user_b``)."""
        user_merchants = self._ranked_footprints(payments)
        salted_merchants = SaltedRows(
            user_merchants.select("user_id", "merchant_id", "rank"), ["user_id"]
        )

        entries = self._first_entries(user_merchants)
        candidates = []
        max_depth = math.ceil(self._overlap_share * 2 * self.min_merchants)
        for depth in range(1, max_depth + 1):
            buckets = Lookup.store(
                self._buckets(entries, may_split=depth < max_depth), ["bucket"]
            )
            bucketed = buckets.join(entries, "inner")
            candidates.append(self._candidates(bucketed.filter(~F.col("is_crowded"))))
            if buckets.rows.filter("is_crowded").isEmpty():
                break
            entries_to_split = bucketed.filter("is_crowded").select(*entries.columns)
            entries = materialize(
                self._next_entries(entries_to_split, salted_merchants), "entries"
            )
        distinct_candidates = reduce(DataFrame.union, candidates).distinct()
        return self._verified(distinct_candidates, salted_merchants, user_merchants)

    @property
    def _overlap_share(self) -> Fraction:
        """Minimum overlap for a similar pair, as a fraction of the sum of its two set sizes."""
        return self.min_similarity / (1 + self.min_similarity)

    def _ranked_footprints(self, payments: DataFrame) -> DataFrame:
        """Rank each user's distinct merchants by ascending popularity; add set size and bitmap."""
        non_null_pairs = payments.select("user_id", "merchant_id").dropna()
        user_merchants = materialize(non_null_pairs.distinct(), "visits")
        bit_position = F.pmod(F.hash("merchant_id"), F.lit(64 * len(_BITMAP_COLUMNS)))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bit_position % 64
        )
        bitmap_words = (
            F.bit_xor(
                F.when(F.shiftright(bit_position, 6) == index, bit_mask).otherwise(0)
            ).alias(name)
            for index, name in enumerate(_BITMAP_COLUMNS)
        )
        users = user_merchants.groupBy("user_id").agg(
            F.count("*").alias("size"), *bitmap_words
        )
        popularity = user_merchants.groupBy("merchant_id").agg(
            F.count("*").alias("popularity")
        )

        with_popularity = SaltedRows(user_merchants, ["merchant_id"]).join(popularity)
        ranked = with_running_aggregates(
            with_popularity,
            ["user_id"],
            ["popularity", "merchant_id"],
            rank=running_row_count(),
        )
        eligible_users = users.filter(F.col("size") >= self.min_merchants)
        enriched = SaltedRows(ranked, ["user_id"], sample_from=user_merchants).join(
            eligible_users
        )
        return materialize(enriched.drop("popularity"), "footprints")

    def _first_entries(self, user_merchants: DataFrame) -> DataFrame:
        """Build bucket entries for each merchant that could be a pair's rarest shared merchant.

        A user is indexed as the larger side of a pair in its own size class, and as the smaller
        side in that class and the next. ``slack`` is how many more unshared merchants are allowed.
        """
        size = F.col("size")
        size_class = F.floor(F.log(1.001 / self.min_similarity, size))
        min_overlap_as_larger = F.greatest(
            _ceil_fraction(self.min_similarity, size),
            _ceil_fraction(self._overlap_share, size + self.min_merchants),
        )
        min_overlap_as_smaller = _ceil_fraction(self._overlap_share, 2 * size)

        def build_entry(
            is_larger: bool, target_class: Column, min_overlap: Column
        ) -> Column:
            side = F.lit(is_larger).alias("is_larger")
            slack = (size - min_overlap - (F.col("rank") - 1)).alias("slack")
            return F.struct(
                side, F.xxhash64(target_class, "merchant_id").alias("bucket"), slack
            )

        entry_structs = F.array(
            build_entry(True, size_class, min_overlap_as_larger),
            build_entry(False, size_class, min_overlap_as_smaller),
            build_entry(False, size_class + 1, min_overlap_as_smaller),
        )
        entries = user_merchants.select(
            *_USER_COLUMNS, F.col("rank").alias("reached"), F.inline(entry_structs)
        )
        return entries.filter(F.col("slack") >= 0)

    def _next_entries(
        self, entries: DataFrame, salted_merchants: SaltedRows
    ) -> DataFrame:
        """Expand each entry into one sub-bucket entry per possible next shared merchant."""
        num_skipped = F.col("rank") - F.col("reached") - 1
        extended = salted_merchants.join(entries).filter(
            num_skipped.between(0, F.col("slack"))
        )
        updated_columns = {
            "bucket": F.xxhash64("bucket", "merchant_id"),
            "slack": F.col("slack") - num_skipped,
            "reached": F.col("rank"),
        }
        return extended.withColumns(updated_columns).select(*entries.columns)

    def _buckets(self, entries: DataFrame, may_split: bool) -> DataFrame:
        """Return the buckets that can produce a pair, each with a split flag and task count."""
        comparisons = F.col("comparisons")
        bucket_stats = entries.groupBy("bucket").agg(
            (F.count_if("is_larger") * F.count_if(~F.col("is_larger"))).alias(
                "comparisons"
            ),
            F.sum(F.col("slack") + 1).alias("rows_if_split"),
        )
        should_split = comparisons > F.col("rows_if_split") * self.comparisons_per_row
        return bucket_stats.filter(comparisons > 0).select(
            "bucket",
            (should_split & F.lit(may_split)).alias("is_crowded"),
            F.ceil(comparisons / self.comparisons_per_task).cast("int").alias("tasks"),
        )

    def _candidates(self, entries: DataFrame) -> DataFrame:
        """Generate the candidate pairs in each bucket that pass the size and bitmap filters."""

        def build_join_side(alias: str, df: DataFrame, salt: Column) -> DataFrame:
            return df.select(
                "bucket", F.struct(*_USER_COLUMNS).alias(alias), salt.alias("task")
            )

        num_tasks = F.col("tasks")
        is_larger = F.col("is_larger")
        large = build_join_side(
            "large", entries.filter(is_larger), F.pmod(F.hash("user_id"), num_tasks)
        )
        small = build_join_side(
            "small",
            entries.filter(~is_larger),
            F.explode(F.sequence(F.lit(0), num_tasks - 1)),
        )

        a, b = F.col("small"), F.col("large")
        total_size = a["size"] + b["size"]
        min_overlap = _ceil_fraction(self._overlap_share, total_size)
        # Each differing bit implies at least one unshared merchant, so this is a lower bound.
        hamming_distance = sum(
            F.bit_count(a[word].bitwiseXOR(b[word])) for word in _BITMAP_COLUMNS
        )
        is_ordered = F.struct(a["size"], a["user_id"]) < F.struct(
            b["size"], b["user_id"]
        )
        return (
            large.join(small, ["bucket", "task"])
            .filter(
                (hamming_distance <= total_size - 2 * min_overlap)
                & (a["size"] >= min_overlap)
                & is_ordered
            )
            .select(a["user_id"], b["user_id"], total_size)
            .toDF("user_id", "other", "sizes")
        )

    def _verified(
        self,
        candidates: DataFrame,
        salted_merchants: SaltedRows,
        user_merchants: DataFrame,
    ) -> DataFrame:
        other_merchants = user_merchants.select(
            F.col("user_id").alias("other"), "merchant_id"
        )
        overlap = F.col("shared_merchants")
        return (
            salted_merchants.join(candidates)
            .join(other_merchants, ["other", "merchant_id"], "semi")
            .groupBy("user_id", "other", "sizes")
            .agg(F.count("*").alias("shared_merchants"))
            .filter(overlap >= _ceil_fraction(self._overlap_share, F.col("sizes")))
            .select(
                F.least("user_id", "other").alias("user_a"),
                F.greatest("user_id", "other").alias("user_b"),
                overlap,
                (overlap / (F.col("sizes") - overlap)).alias("similarity"),
            )
        )


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Compute ``ceil(fraction * count)`` in integer arithmetic so boundary cases are exact."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator))
