"""Joins with derived lookup tables whose size is only known at runtime."""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.key_filter import MAX_USEFUL_KEYS, KeyBloomFilter
from txrisk.operators.skew import SaltedRows, join_on
from txrisk.session import run_concurrently
from txrisk.sources.files import Location
from txrisk.sources.scratch import intermediate_folder, materialize, write_and_read

# Broadcast threshold: the maximum uncompressed size at which a lookup table is broadcast.
BROADCAST_BYTES_SETTING = "spark.txrisk.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Streams rebroadcast on every micro-batch, so they are limited to this fraction of the threshold.
_PER_BATCH_FRACTION = 1 / 8

# Fixed size of each value in a broadcast row, excluding its variable-length data.
_BYTES_PER_VALUE = 16


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size in bytes. Nested values are measured by their JSON length."""
    row_bytes = F.lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(name)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_size_up_to(threshold: int, df: DataFrame, folder: str | None) -> int:
    """Return the on-disk size if it exceeds ``threshold``, otherwise ``estimate_broadcast_bytes``.

    Small files do not imply a small table, since Parquet stores a long repeated value only once.
    """
    disk_bytes = Location(df.sparkSession, folder).size() if folder else 0
    return disk_bytes if disk_bytes > threshold else estimate_broadcast_bytes(df)


class Lookup:
    """A materialized table with few rows per key, used to enrich or filter a much larger one.

    It is broadcast if its measured size allows; otherwise a salted shuffle join is used.
    """

    def __init__(
        self, materialized_df: DataFrame, keys: Sequence[str], folder: str | None = None
    ):
        self.rows = materialized_df
        self.keys = list(keys)
        conf = materialized_df.sparkSession.conf
        threshold = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
        size_bytes = _estimate_size_up_to(threshold, materialized_df, folder)
        self.is_small = size_bytes <= threshold
        self.is_tiny = size_bytes <= threshold * _PER_BATCH_FRACTION

    @classmethod
    def store(
        cls, rows: DataFrame, keys: Sequence[str], folder: str | None = None
    ) -> "Lookup":
        """Write the table to a new folder, by default in the shared scratch space."""
        folder = folder or intermediate_folder(rows.sparkSession, "lookup")
        return cls(write_and_read(rows, folder), keys, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, keys: Sequence[str]) -> "Lookup":
        return cls(spark.read.parquet(folder), keys, folder)

    def join(
        self,
        facts: DataFrame,
        how: str = "left",
        sample_from: DataFrame | None = None,
        nulls_match: bool = False,
    ) -> DataFrame:
        """Join ``facts`` with this table using an inner, left, semi or anti join."""
        if self.is_small:
            return join_on(facts, F.broadcast(self.rows), self.keys, how, nulls_match)
        return SaltedRows(facts, self.keys, sample_from).join(
            self.rows, how, nulls_match
        )

    def sparse_join(
        self,
        facts: DataFrame,
        how: str = "left",
        sample_from: DataFrame | None = None,
        nulls_match: bool = False,
    ) -> DataFrame:
        """Return the same rows as ``join``, optimized for a table that matches few fact rows.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead,
        and only the fact rows that pass it are shuffled. Left and anti joins read ``facts`` a
        second time for the remaining rows, so it must be deterministic.
        """
        if self.is_small or not self._hashes_like(facts) or self._key_filter is None:
            return self.join(facts, how, sample_from, nulls_match)
        candidates, unmatched = self._key_filter.split(facts)
        # Materialize so the optimizer cannot push a semi or anti join below the Bloom filter.
        joined = self.join(
            materialize(candidates, "passing"), how, nulls_match=nulls_match
        )
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def batch_join(self, facts: DataFrame, batch: DataFrame) -> DataFrame:
        """Left-join ``facts``, whose keys come from a materialized micro-batch, with this table.

        Unless the table fits the per-batch broadcast threshold, only a Bloom filter of the keys in
        ``batch`` is broadcast. It filters the table scan, so only candidate matches are shuffled.
        """
        if self.is_tiny:
            return self.join(facts)
        candidates = self.rows
        if self._hashes_like(batch):
            key_count = batch.agg(
                F.approx_count_distinct(F.xxhash64(*self.keys))
            ).first()[0]
            candidates, _ = KeyBloomFilter(batch, self.keys, key_count).split(self.rows)
        return SaltedRows(facts, self.keys, batch).join(
            candidates, "left", may_broadcast=False
        )

    def _hashes_like(self, facts: DataFrame) -> bool:
        """Check that key types match: equal numbers of other types join but hash differently."""
        return facts.select(*self.keys).dtypes == self.rows.select(*self.keys).dtypes

    @cached_property
    def _key_filter(self) -> KeyBloomFilter | None:
        """Bloom filter of the join keys, or None if a broadcastable filter would be saturated."""
        row_count = self.rows.count()
        return (
            KeyBloomFilter(self.rows, self.keys, row_count)
            if row_count <= MAX_USEFUL_KEYS
            else None
        )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` with a table that has few rows per key; either may be large or skewed."""
    return Lookup.store(lookup, keys).join(facts, how)


def build_key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose key occurs in ``batch``, using null-safe equality."""
    batch_keys = Lookup.store(batch.select(*keys).distinct(), keys)
    return lambda df: batch_keys.sparse_join(df, "semi", nulls_match=True)


def store_lookups(*tables: tuple[DataFrame, Sequence[str]]) -> list[Lookup]:
    """Materialize lookup tables concurrently, each given as a (DataFrame, join keys) pair."""
    return run_concurrently(
        tables[0][0].sparkSession, lambda table: Lookup.store(*table), tables
    )


def enrich(facts: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join ``facts`` with several lookup tables, each with one row per key."""
    return reduce(
        lambda joined, lookup: lookup.join(joined, "left", facts), lookups, facts
    )
