"""Salted joins for skewed data, where one key holds a large share of the rows.

Guest checkouts, large merchants and carrier gateways cause such skew. Adaptive query execution
splits a skewed join only if both sides come directly from a shuffle and nothing downstream needs
its partitioning, which rules out the usual "aggregate, join back, aggregate" pattern. Hot keys are
therefore detected by sampling and salted here. Sampling affects only partitioning, never results.
"""

from collections.abc import Sequence
from copy import copy
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A hot key is split into slices of at least this many rows.
MIN_SLICE_ROWS_SETTING = "spark.txrisk.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 8


def get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def get_max_slices(spark: SparkSession) -> int:
    """Return the approximate limit on slices across all hot keys, regardless of data size."""
    return _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_for_slicing(rows: DataFrame) -> DataFrame:
    """Sample the input at a rate that yields about ``SAMPLES_PER_SLICE`` rows per slice of the
    minimum size."""
    return rows.sample(
        min(1.0, SAMPLES_PER_SLICE / get_min_slice_rows(rows.sparkSession)), seed=1
    )


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = True,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the left side's column order. The comparison is null-safe,
    as in grouping, unless ``nulls_match`` is False."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in key_aliases.items()]
    join_condition = reduce(
        and_, (a.eqNullSafe(b) if nulls_match else a == b for a, b in key_pairs)
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


class SaltedRows:
    """A DataFrame wrapper that salts hot keys and can be reused across joins.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same keys as
    ``sample_from``. If the largest row count per key is known, pass it as ``busiest`` to skip
    sampling when it is below the hot-key threshold.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        sample_from: DataFrame | None = None,
        busiest: int | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._busy_keys = None
        if busiest is None or busiest >= 2 * get_min_slice_rows(rows.sparkSession):
            self._busy_keys = _find_hot_keys(
                rows if sample_from is None else sample_from, keys
            )

    def for_rows(self, rows: DataFrame) -> "SaltedRows":
        """Reuse the salt buckets for rows with a similar key distribution, without resampling."""
        salted = copy(self)
        salted._rows = rows
        return salted

    def join(
        self,
        other_df: DataFrame,
        how: str = "inner",
        nulls_match: bool = False,
        may_broadcast: bool = True,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join with a DataFrame that has few rows per key.

        If ``may_broadcast`` is False, force a sort-merge join regardless of Spark's size estimates.
        """

        def join_with_hint(
            left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
        ) -> DataFrame:
            hinted_df = right_df if may_broadcast else right_df.hint("merge")
            return join_on(left_df, hinted_df, keys, how, nulls_match)

        if self._busy_keys is None:
            return join_with_hint(self._rows, other_df, self._keys)
        num_buckets = F.coalesce("_lanes", F.lit(1))
        # Unlike a random salt, a hash is deterministic across task retries. Including the
        # partition id also distributes exact duplicate rows.
        hashable_cols = (
            name for name, dtype in self._rows.dtypes if "map<" not in dtype
        )
        row_hash = F.hash(F.spark_partition_id(), *hashable_cols)
        salt = F.when(num_buckets > 1, F.pmod(row_hash, num_buckets)).otherwise(0)
        all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
        salted_df = (
            self._with_lanes(self._rows).withColumn("_lane", salt).drop("_lanes")
        )
        replicated_df = (
            self._with_lanes(other_df).withColumn("_lane", all_salts).drop("_lanes")
        )
        return join_with_hint(salted_df, replicated_df, [*self._keys, "_lane"]).drop(
            "_lane"
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        return join_on(df, F.broadcast(self._busy_keys), self._keys, "left")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys that fill multiple slices, with their salt bucket counts (``_lanes``), or None.

    The result is broadcast, so it is limited to the ``get_max_slices()`` most frequent keys. Any
    other key has at most an average slice's share of the rows and is joined without salting.
    """
    sample_df = sample_for_slicing(rows.select(*keys))
    max_slices = get_max_slices(rows.sparkSession)
    num_buckets = F.least(
        F.floor(F.count("*") / SAMPLES_PER_SLICE), F.lit(max_slices)
    ).cast("int")
    bucket_counts_df = (
        sample_df.groupBy(*keys)
        .agg(num_buckets.alias("_lanes"))
        .filter(F.col("_lanes") > 1)
    )
    hot_keys = bucket_counts_df.orderBy(F.desc("_lanes")).limit(max_slices).toArrow()
    return (
        rows.sparkSession.createDataFrame(hot_keys, bucket_counts_df.schema)
        if len(hot_keys)
        else None
    )
