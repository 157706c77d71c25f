"""Build a prefix-signature index of the shingle sets that may have a near-duplicate.

1. The first pass computes the size and digest of every set, so that identical sets can be
   deduplicated. It also finds the shingles that are too common to be counted in one task.
2. The second pass hash-partitions the representatives' shingles into buckets and counts them
   exactly. Most occur once and are dropped, since they cannot contribute to an intersection.
3. The rest are repartitioned by document, and documents with enough shared shingles are indexed.

A corpus has as many shingles as words. They are shuffled as packed arrays, one row per text chunk
and bucket, which takes a fraction of the time and space of one row per shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from txrisk.llm.batches import (
    binary_array,
    lengths_to_bounds,
    map_chunks,
    raw_bytes,
    count_repeated_values,
    run_bounds,
    limit_arrow_batch_size,
    value_counts,
)
from txrisk.llm.selection import filter_and_deduplicate
from txrisk.llm.signatures import PrefixScheme
from txrisk.llm.words import HASH_MULTIPLIER, build_shingle_sets
from txrisk.operators.lookups import lookup_join
from txrisk.operators.skew import get_max_slices
from txrisk.session import session_settings
from txrisk.sources.scratch import materialize

# A shingle is common only if it exceeds 1 / MAX_COMMON_SHINGLES of all occurrences, which caps
# the broadcast table of common shingles at this many rows.
MAX_COMMON_SHINGLES = 2**18

# 64-bit words in each set's parity bitmap. A bit is set if an odd number of shingles hash to it.
PARITY_WORDS = 4

# Counting a bucket takes up to 100 bytes of memory per shingle.
_SHINGLES_PER_BUCKET = 2_000_000

# The shuffle files are twice the size of the corpus, so delete them once the index is stored.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PACKED_COLUMNS = "bucket int, shingles binary, frequencies binary, runs binary"
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "private": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "parities": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.int64()),
        "largest": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShingleIndex:
    """A shingle index. ``members`` has each row's doc_id, text_hash, n_shingles and representative.

    ``sets`` has the representatives that may have a near-duplicate: doc_id, size, the number of
    ``private`` (unshared) shingles, the ``shared`` shingles and their ``parities``, the
    ``signatures``, and the maximum size of a matching set for each signature (``largest``).
    """

    members: DataFrame
    sets: DataFrame
    scheme: PrefixScheme


class _Postings(NamedTuple):
    """Shingle occurrences, each with its document id and set size."""

    shingles: np.ndarray
    doc_ids: np.ndarray
    sizes: np.ndarray
    frequencies: np.ndarray

    def take(self, indices: np.ndarray) -> "_Postings":
        return _Postings(*(column[indices] for column in self))

    def pack(self, bucket_ids: np.ndarray) -> pa.Table:
        """Pack the postings into one row per bucket, run-length encoding doc ids and set sizes."""
        order = np.argsort(bucket_ids, kind="stable")
        postings = self.take(order)
        bucket_ids = bucket_ids[order]
        bounds = run_bounds(bucket_ids)
        starts = value_counts(np.concatenate([bounds, run_bounds(postings.doc_ids)]))[0]
        runs = np.column_stack(
            [
                postings.doc_ids[starts[:-1]],
                postings.sizes[starts[:-1]],
                np.diff(starts),
            ]
        )
        return pa.table(
            {
                "bucket": bucket_ids[bounds[:-1]].astype(np.int32),
                "shingles": binary_array(postings.shingles, bounds),
                "frequencies": binary_array(postings.frequencies, bounds),
                "runs": binary_array(runs.ravel(), 3 * np.searchsorted(starts, bounds)),
            }
        )


class _Bucket(NamedTuple):
    """Run-length encoded postings: ``doc_ids``, ``sizes`` and ``lengths`` have an entry per run."""

    shingles: np.ndarray
    frequencies: np.ndarray
    doc_ids: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def unpack(cls, rows: pa.Table) -> "_Bucket":
        def decode_column(name: str, dtype: type) -> np.ndarray:
            parts = [raw_bytes(part)[0] for part in rows[name].chunks]
            return (parts[0] if len(parts) == 1 else np.concatenate(parts)).view(dtype)

        runs = decode_column("runs", np.int64).reshape(-1, 3).T
        return cls(
            decode_column("shingles", np.int64),
            decode_column("frequencies", np.int32),
            *runs,
        )

    def postings(self, mask: np.ndarray) -> _Postings:
        """Return the postings selected by ``mask``, expanding doc ids and sizes only for those."""
        lengths = np.add.reduceat(
            mask, lengths_to_bounds(self.lengths)[:-1], dtype=np.int32
        )
        doc_ids = self.doc_ids.repeat(lengths)
        sizes = self.sizes.astype(np.int32).repeat(lengths)
        return _Postings(self.shingles[mask], doc_ids, sizes, self.frequencies[mask])


def index_shingles(
    docs: DataFrame, width: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> ShingleIndex:
    """Index the ``width``-word shingles of ``docs`` (doc_id, text). The input is scanned twice."""
    spark = docs.sparkSession
    text_hash = F.xxhash64("text").alias("text_hash")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_hash, "text")
    schema = "doc_id bigint, text_hash bigint, digest binary, n bigint, shingle bigint"
    with limit_arrow_batch_size(spark):
        stats = materialize(
            map_chunks(texts, lambda c: _compute_shingle_stats(c, width), schema),
            "measured",
        )
    members = materialize(
        _assign_representatives(stats.where("shingle IS NULL")), "members"
    )

    total_shingles = (
        members.where("is_indexed").agg(F.sum("n_shingles")).first()[0] or 0
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(-(-total_shingles // _SHINGLES_PER_BUCKET), n_partitions)
    common = spark.sparkContext.broadcast(_find_common_shingles(stats))

    valid_texts = texts.where("doc_id IS NOT NULL")
    indexed = filter_and_deduplicate(
        valid_texts, members, ["doc_id", "text_hash"], F.col("is_indexed")
    )

    def group_by_bucket(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(
            min(n_buckets, get_max_slices(spark)), "bucket"
        ).groupBy("bucket")

    postings = map_chunks(
        indexed,
        lambda c: _partition_postings(c, width, common.value, n_buckets),
        _PACKED_COLUMNS,
    )
    shared = group_by_bucket(postings).applyInArrow(
        lambda b: _filter_shared_shingles(b, n_buckets), _PACKED_COLUMNS
    )
    sets = group_by_bucket(shared).applyInArrow(
        lambda rows: pa.Table.from_pylist(
            list(_build_set_signatures(rows, scheme)), _SET_SCHEMA
        ),
        from_arrow_schema(_SET_SCHEMA),
    )
    with limit_arrow_batch_size(spark), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return ShingleIndex(members, materialize(sets, "sets"), scheme)


def _compute_shingle_stats(chunk: pa.RecordBatch, width: int) -> pa.Table:
    """Return a digest and size row per text, and a count row per shingle found in several sets."""
    sets = build_shingle_sets(chunk["text"], width)
    digests = [xxh3_128_digest(shingles) for shingles in sets]
    per_text = {
        "doc_id": chunk["doc_id"],
        "text_hash": chunk["text_hash"],
        "digest": digests,
        "n": [len(shingles) for shingles in sets],
    }
    shingles, counts = count_repeated_values(
        np.concatenate(list(dict(zip(digests, sets)).values()))
    )
    repeated = {"n": counts, "shingle": shingles}
    return pa.concat_tables(
        [pa.table(per_text), pa.table(repeated)], promote_options="default"
    )


def _assign_representatives(rows: DataFrame) -> DataFrame:
    """Add each row's ``representative`` and flag the representatives' texts with ``is_indexed``."""
    valid_rows = rows.where("doc_id IS NOT NULL AND n > 0")
    # If a doc_id has several different texts, use the one with the lowest hash.
    canonical = F.min(F.struct("text_hash", "digest"))
    documents = valid_rows.groupBy("doc_id").agg(
        canonical["text_hash"].alias("chosen_hash"), canonical["digest"].alias("digest")
    )
    documents = materialize(documents, "documents")
    digest_groups = documents.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicate_groups = digest_groups.where("n > 1").drop("n")
    assignments = lookup_join(documents, duplicate_groups, ["digest"]).drop("digest")
    representative = F.coalesce("first", "doc_id")
    is_indexed = F.expr("text_hash <=> chosen_hash") & (
        representative == F.col("doc_id")
    )
    return rows.join(assignments, "doc_id", "left").select(
        "doc_id",
        "text_hash",
        F.col("n").alias("n_shingles"),
        representative.alias("representative"),
        is_indexed.alias("is_indexed"),
    )


def _find_common_shingles(stats: DataFrame) -> pd.Series:
    """Return the common shingles and their frequencies, counting only chunks where they repeat.

    Any other shingle exceeds the threshold by at most one occurrence per chunk.
    """
    repeated = (
        stats.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    total_shingles = stats.where("shingle IS NULL").agg(F.sum("n")).scalar()
    table = repeated.where(F.col("n") * MAX_COMMON_SHINGLES > total_shingles).toArrow()
    frequencies = (
        table["n"].to_numpy().clip(max=np.iinfo(np.int32).max).astype(np.int32)
    )
    return pd.Series(frequencies, table["shingle"].to_numpy())


def _hash_to_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    hashes = (keys * HASH_MULTIPLIER).view(np.uint64) >> 32
    return (hashes * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))


def _partition_postings(
    chunk: pa.RecordBatch, width: int, common: pd.Series, n_buckets: int
) -> pa.Table:
    """Partition postings by shingle, or by document for common shingles, which need no counting."""
    sets = build_shingle_sets(chunk["text"], width)
    sizes = np.array([len(shingles) for shingles in sets], np.int32)
    shingles = np.concatenate(sets)
    doc_ids = chunk["doc_id"].to_numpy().repeat(sizes)
    frequencies = common.reindex(shingles, fill_value=0).to_numpy(np.int32)
    keys = np.where(frequencies > 0, doc_ids, shingles)
    postings = _Postings(shingles, doc_ids, sizes.repeat(sizes), frequencies)
    return postings.pack(_hash_to_bucket(keys, n_buckets))


def _filter_shared_shingles(rows: pa.Table, n_buckets: int) -> pa.Table:
    """Count a bucket's shingles, keep those in several sets and repartition them by document."""
    bucket = _Bucket.unpack(rows)
    shingles, counts = count_repeated_values(bucket.shingles[bucket.frequencies == 0])
    repeated = pd.Series(counts.astype(np.int32), shingles)
    frequencies = (
        bucket.frequencies + repeated.reindex(bucket.shingles, fill_value=0).to_numpy()
    )
    shared = bucket._replace(frequencies=frequencies).postings(frequencies > 0)
    return shared.pack(_hash_to_bucket(shared.doc_ids, n_buckets))


def _build_set_signatures(rows: pa.Table, scheme: PrefixScheme) -> Iterator[dict]:
    """Yield an index row for each set in a bucket with enough shared shingles to have a match."""
    bucket = _Bucket.unpack(rows)
    doc_indices = np.unique(bucket.doc_ids, return_inverse=True)[1]
    has_min_overlap = np.bincount(doc_indices, bucket.lengths)[
        doc_indices
    ] >= scheme.least_overlap(bucket.sizes)
    postings = bucket.postings(has_min_overlap.repeat(bucket.lengths))
    postings = postings.take(np.argsort(postings.doc_ids, kind="stable"))
    for start, end in pairwise(run_bounds(postings.doc_ids).tolist()):
        size = int(postings.sizes[start])
        shared = postings.shingles[start:end]
        frequencies = postings.frequencies[start:end]
        order = np.lexsort((shared, frequencies))
        signatures, max_match_sizes = scheme.signatures(
            shared[order], frequencies[order], size
        )
        if len(signatures):
            counts = np.bincount(
                (shared >> 32) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
            )
            yield {
                "doc_id": postings.doc_ids[start],
                "size": size,
                "private": size - len(shared),
                "shared": np.sort(shared),
                "parities": np.packbits(counts % 2).view(np.int64),
                "signatures": signatures,
                "largest": max_match_sizes,
            }
