"""Tokenize batches of text and compute 64-bit token and n-gram hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from txrisk.llm.batches import lengths_to_bounds, value_counts

# An odd multiplier with well-mixed bits, which makes an n-gram's hash depend on token order.
HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened token arrays, where text i occupies the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, hashing each distinct token in the batch only once."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    ).view(np.int64)
    lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    # Leading or trailing whitespace produces an empty token.
    is_nonempty = lengths > 0
    bounds = lengths_to_bounds(is_nonempty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(hashes[codes[is_nonempty]], lengths[is_nonempty], bounds)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``ngram_size`` consecutive values."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return ngram_hashes


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_size`` tokens yields a single shingle containing all of them.
    A text with no tokens yields no shingles.
    """
    tokens = tokenize(pc.ascii_lower(texts))
    ngram_hashes = hash_ngrams(tokens.hashes, shingle_size)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_size:
            return hash_ngrams(tokens.hashes[start:end], max(end - start, 1))
        return value_counts(ngram_hashes[start : end - shingle_size + 1])[0]

    return [get_shingles(start, end) for start, end in pairwise(tokens.bounds.tolist())]
