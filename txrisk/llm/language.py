"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are stored by slot, one bit per language, so a few lookups return a bitmask of all languages
that contain an n-gram. The predicted language is the one with the most hits after correcting for
the false positives expected from its filter's fill ratio.

Text is lowercased and only letters are used. Null text and text without letters are labelled
``und`` with score 0, as is all text if the model has no languages. Ties go to the language with
more training text. Each row is scored independently on its full text, so duplicate rows get the
same prediction.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.batches import (
    lengths_to_bounds,
    chunk_slices,
    map_chunks,
    text_column,
    value_counts,
)
from txrisk.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_LENGTHS = (3, 5)

# With the default number of slots, the filters for this many languages use 64 MiB.
MAX_LANGUAGES = 256

# Odd multipliers: one for the rolling n-gram hash and one per Bloom filter hash function.
_ROLLING_HASH_PRIME = np.uint32(0x01000193)
_BLOOM_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_COUNTING_CHUNK_BYTES = 32 * 1024 * 1024
_SCORING_CHUNK_BYTES = 128 * 1024


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``planes[i // 8, slot]`` stores that slot of the filter for ``languages[i]``.
    """

    languages: Sequence[str]
    planes: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        set_bits = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.planes
        ]
        fill_ratios = (
            np.concatenate(set_bits)[: len(self.languages)] / self.planes.shape[1]
        )
        return fill_ratios ** len(_BLOOM_HASH_MULTIPLIERS)

    def hit_shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's false-positive-corrected hit rates by language and n-gram count."""
        slot_bits = self.planes.shape[1].bit_length() - 1
        mask_counts = np.zeros((len(self.planes), len(texts) * 256))
        for hashes, text_indices in _hash_ngrams(texts):
            slots = _get_bloom_slots(hashes, slot_bits)
            for plane, counts in zip(self.planes, mask_counts):
                masks = np.bitwise_and.reduce(plane.take(slots))
                counts += np.bincount(text_indices * 256 + masks, minlength=len(counts))
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256)
        hits = np.hstack(mask_counts @ _BITS_OF_BYTE)[:, : len(self.languages)]
        ngram_counts = mask_counts[0].sum(axis=1)
        fpr = self.false_positive_rates
        hit_rates = (hits / np.maximum(ngram_counts, 1)[:, None] - fpr) / np.maximum(
            1 - fpr, 1e-9
        )
        return hit_rates.clip(0, 1), ngram_counts

    def predict(self, texts: pa.Array) -> pa.StructArray:
        hit_rates, ngram_counts = self.hit_shares(texts)
        second_best, best = np.sort(np.pad(hit_rates, ((0, 0), (1, 0))))[:, -2:].T
        labels = np.array(self.languages, object)[hit_rates.argmax(axis=1)]
        labels[ngram_counts == 0] = UNDETERMINED
        columns = [pa.array(labels, pa.string()), pa.array(best - second_best / 2)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_filters(
    examples: DataFrame,
    min_rate: float = 2e-6,
    max_rate_ratio: float = 4.0,
    slot_bits: int = 21,
) -> LanguageFilters:
    """Fit the filters on all rows of ``examples`` (text, lang) with a non-null language.

    Each filter contains the n-grams with a relative frequency of at least ``min_rate`` in its
    language, so it has at most ``1 / min_rate`` entries regardless of corpus size. N-grams more
    than ``max_rate_ratio`` times as frequent in another language, such as those from quotations
    and boilerplate, are excluded.
    """
    labelled = examples.select("lang", "text").filter("lang IS NOT NULL")
    partial_counts = map_chunks(
        labelled,
        _count_ngrams,
        "lang string, gram int, n bigint",
        _COUNTING_CHUNK_BYTES,
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
    )
    sorted_totals = (
        counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang")
    )
    totals = dict(sorted_totals.take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    languages = list(totals)
    planes = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    if not languages:
        return LanguageFilters(languages, planes)

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        bits[_get_bloom_slots(ngrams["gram"].to_numpy().view(np.uint32), slot_bits)] = (
            True
        )
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    total = F.map_from_arrays(F.lit(languages), F.lit(list(totals.values())))[
        F.col("lang")
    ]
    frequent = counts.withColumn("rate", F.col("n") / total).filter(
        F.col("rate") >= min_rate
    )
    with_top_rate = frequent.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    selected = with_top_rate.filter(
        F.col("rate") * max_rate_ratio >= F.col("top_rate")
    ).select("lang", "gram")
    filters = selected.groupBy("lang").applyInArrow(
        build_bloom_filter, "lang string, bits binary"
    )
    for language, bits in filters.collect():
        plane, bit = divmod(languages.index(language), 8)
        planes[plane] |= np.unpackbits(np.frombuffer(bits, np.uint8)) << bit
    return LanguageFilters(languages, planes)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, computed from ``text`` only.

    The score is the top language's n-gram hit rate minus half that of the runner-up: near 1 for
    a clear match, 0.5 or less for a tie and near 0 for an unknown language.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    prediction = text_column(
        docs.sparkSession,
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
        _SCORING_CHUNK_BYTES,
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else _SPACE for c in characters], np.uint32
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram hashes and the indices of their source texts."""
    padded = [f" {text} " for text in texts.to_pylist()]
    starts = lengths_to_bounds([len(text) for text in padded])[:-1]
    codes = _build_lowercase_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    # Collapse each run of non-letters, including leading and trailing padding, to a single space.
    mask = codes != _SPACE
    mask[1:] |= mask[:-1].copy()
    mask[starts] = True
    lengths = np.add.reduceat(mask, starts, dtype=np.int32)
    codes = codes[mask]
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)

    hashes = codes
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = hashes[:-1] * _ROLLING_HASH_PRIME + codes[length - 1 :]
        if length in NGRAM_LENGTHS:
            start_text_indices = text_indices[: len(hashes)]
            in_same_text = start_text_indices == text_indices[length - 1 :]
            yield hashes[in_same_text], start_text_indices[in_same_text]


def _get_bloom_slots(hashes: np.ndarray, slot_bits: int) -> np.ndarray:
    return (_BLOOM_HASH_MULTIPLIERS[:, None] * (hashes ^ (hashes >> 15))) >> (
        32 - slot_bits
    )


def _count_ngrams(examples: pa.RecordBatch) -> pa.Table:
    tables = []
    for language in examples["lang"].unique():
        texts = examples["text"].filter(pc.equal(examples["lang"], language))
        partial_counts = [
            value_counts(hashes.view(np.int32))
            for chunk in chunk_slices(texts)
            for hashes, _ in _hash_ngrams(texts[chunk])
        ]
        hashes, counts = map(np.concatenate, zip(*partial_counts))
        distinct, inverse = np.unique(hashes, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        tables.append(
            pa.table(
                {
                    "lang": pa.repeat(language, len(distinct)),
                    "gram": distinct,
                    "n": totals,
                }
            )
        )
    return pa.concat_tables(tables)
