"""Byte-level BPE tokenization by *span*: a word together with its leading whitespace.

No pre-token extends from a word into the whitespace after it or depends on anything past that
point. A text's token ids are therefore the concatenation of its spans' ids, each distinct span
needs to be encoded only once, and an edit changes only the ids of the spans it touches.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txrisk.llm.batches import binary_array, lengths_to_bounds, raw_bytes
from txrisk.sources.files import Location

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each worker caches encoded spans and their token ids, and evicts entries above this size.
_MEMO_BYTES = 24 * 1024 * 1024

# Encoding a span costs as much as scanning this many cache entries, so small inputs skip the cache.
_LOOKUPS_PER_ENCODING = 200

_SPANS_PER_CALL = 64

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# The last two bytes of each non-ASCII whitespace character. A span never ends after these.
_ENDS_WIDE_SPACE = np.isin(
    np.arange(2**16),
    [
        int.from_bytes(c.encode()[-2:])
        for c in map(chr, range(0x80, 0x3001))
        if c.isspace()
    ],
)


@dataclass(frozen=True)
class EncodedTexts:
    """A chunk of texts as UTF-8 ``data`` and as token ``ids``.

    Text i has the spans from ``text_bounds[i]`` to ``text_bounds[i + 1]``. The bytes and ids of
    span j are delimited in the same way by ``byte_bounds`` and ``id_bounds``.
    """

    data: np.ndarray
    ids: np.ndarray
    text_bounds: np.ndarray
    byte_bounds: np.ndarray
    id_bounds: np.ndarray


class SpanEncoder:
    """Caching encoder that returns the same ids as the tokenizer, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        # Each character of a byte-level token represents one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._spans = self._ids = pa.array([], pa.binary())
        self._was_reused = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        data, bounds = raw_bytes(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[bounds] = True
        byte_bounds = np.flatnonzero(is_boundary)
        spans = binary_array(data, byte_bounds).dictionary_encode()
        packed, packed_bounds = raw_bytes(
            self._ids_of(spans.dictionary).take(spans.indices)
        )
        text_bounds = np.searchsorted(byte_bounds, bounds)
        return EncodedTexts(
            data, packed.view("<u4"), text_bounds, byte_bounds, packed_bounds // 4
        )

    def _ids_of(self, distinct_spans: pa.Array) -> pa.Array:
        """Return each span's ids, cached in two Arrow arrays to use far less memory than a dict."""
        if len(distinct_spans) * _LOOKUPS_PER_ENCODING < len(self._spans):
            return self._encode_each(distinct_spans)
        if self._spans.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._spans, self._ids = (
                a.filter(self._was_reused) for a in (self._spans, self._ids)
            )
            self._was_reused = np.zeros(len(self._spans), bool)
        input_indices = (
            pc.index_in(self._spans, distinct_spans).fill_null(-1).to_numpy()
        )
        is_hit = input_indices >= 0
        cache_indices = np.full(len(distinct_spans), -1)
        cache_indices[input_indices[is_hit]] = np.flatnonzero(is_hit)

        cache_misses = distinct_spans.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._spans) + np.arange(
            len(cache_misses)
        )
        self._spans = pa.concat_arrays([self._spans, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(cache_misses)])
        self._was_reused = np.pad(self._was_reused | is_hit, (0, len(cache_misses)))
        return self._ids.take(cache_indices)

    def _encode_each(self, spans: pa.Array) -> pa.Array:
        """Encode spans in batches, concatenating them only where they would be split again."""
        data, bounds = raw_bytes(spans)
        starts_batch = ~_find_word_ends(data)[bounds]
        starts_batch[::_SPANS_PER_CALL] = True
        batches = (
            data[a:b].tobytes().decode()
            for a, b in pairwise(bounds[starts_batch].tolist())
        )
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([text], add_special_tokens=False)[0].ids for text in batches
        )
        ids = np.fromiter(chain.from_iterable(encodings), "<u4")
        return binary_array(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors. Each worker builds its encoder once."""

    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load any Spark-readable path, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
        if path is None:
            path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        definition = Location(spark, path).read_text()
        if not _splits_at_word_ends(json.loads(definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(spark.sparkContext.broadcast(definition))

    def encode(self, texts: pa.Array) -> EncodedTexts:
        return _encoder(self.definition.value).encode(texts)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> SpanEncoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return SpanEncoder(definition)


def _splits_at_word_ends(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens_are_plain = all(
        all("!" <= c <= "~" for c in token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            definition.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and added_tokens_are_plain
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask over the n + 1 byte offsets, true where ASCII whitespace follows a word."""
    is_space = _IS_ASCII_SPACE.take(data)
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = is_space[1:] & ~is_space[:-1]
    non_ascii = np.flatnonzero(is_end[1:] & (data >= 0x80))
    is_end[non_ascii + 1] = ~_ENDS_WIDE_SPACE[
        data[non_ascii - 1].astype(np.int32) << 8 | data[non_ascii]
    ]
    return is_end
