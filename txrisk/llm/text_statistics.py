"""Text quality statistics for any language with space-delimited words."""

import math
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from txrisk.llm.batches import raw_bytes, value_counts
from txrisk.llm.words import tokenize, hash_ngrams

# Each class yields one statistic: the fraction of the text's bytes that belong to it.
_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "pause_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#*$%&|<>{}[]\\^~=_+",
}
_WORD_STATISTICS = (
    "log_words",
    "log_mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_window_share",
)
_LINE_STATISTICS = ("repeated_line_share", "unfinished_line_share")
STATISTICS = (*_CHARACTER_CLASSES, *_WORD_STATISTICS, *_LINE_STATISTICS)

_IS_IN_CLASS = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_SENTENCE_ENDS = (".", "!", "?", '"', "。")
_MAX_SHORT_WORD_LENGTH = 3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text. Empty texts get all zeros."""
    data, bounds = raw_bytes(texts)
    byte_counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(bounds)]
    )
    # The square root spreads out small fractions, where prose and low-quality text differ.
    char_stats = np.sqrt(
        byte_counts @ _IS_IN_CLASS / np.maximum(np.diff(bounds), 1)[:, None]
    )
    words = tokenize(texts)
    word_stats = [
        _compute_word_statistics(words.hashes[a:b], words.lengths[a:b])
        for a, b in pairwise(words.bounds)
    ]
    return np.hstack(
        [
            char_stats,
            word_stats,
            [_compute_line_statistics(text) for text in texts.to_pylist()],
        ]
    )


def _compute_word_statistics(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[float, ...]:
    n = len(hashes)
    if n == 0:
        return (0.0,) * len(_WORD_STATISTICS)
    _, word_counts = value_counts(hashes)
    trigrams = np.sort(hash_ngrams(hashes, 3))
    return (
        math.log1p(n),
        math.log(lengths.sum() / n),
        np.count_nonzero(lengths <= _MAX_SHORT_WORD_LENGTH) / n,
        len(word_counts) / n,
        word_counts.max() / n,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n,
    )


def _compute_line_statistics(text: str) -> tuple[float, float]:
    """Return duplicate and unterminated line shares, length-weighted to discount short headers."""
    lines = [line.strip() for line in text.split("\n")]
    total_chars = sum(map(len, lines))
    if total_chars == 0:
        return 0.0, 0.0
    unterminated_chars = sum(
        len(line) for line in lines if not line.endswith(_SENTENCE_ENDS)
    )
    return 1 - sum(map(len, set(lines))) / total_chars, unterminated_chars / total_chars
