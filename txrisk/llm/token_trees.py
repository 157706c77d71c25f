"""Update token counts incrementally after edits, without re-encoding the whole document.

A document is split at pre-token boundaries into segments of a few hundred bytes. These are the
leaves of two segment trees, summing code points and tokens, which are stored alongside the
documents. The code point tree locates the segments affected by an edit, including one character
of context on either side, since that is all a boundary depends on. Only those segments are
re-encoded, and only their ancestors' sums are updated.

A tree is keyed by ``doc_id`` and text hash, so it is never applied to another version. Null text
is treated as empty and has no tokens. Edits apply to every text with their id, so duplicate rows
get the same edits, and rows with a null id are counted but cannot be edited. Other columns are not
read, and empty inputs produce empty results.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.batches import lengths_to_bounds, map_chunks
from txrisk.llm.corpus import sanitized_text
from txrisk.llm.tokens import EncodedTexts, Vocabulary
from txrisk.operators.lookups import Lookup, lookup_join

SEGMENT_BYTES = 256

# A tree is rebuilt when a leaf would have to hold more segments than this.
_MAX_SEGMENTS_PER_LEAF = 4

VERSION_KEYS = ["doc_id", "text_hash"]
_TREE_COLUMNS = "doc_id bigint, text_hash bigint, n_tokens bigint, char_sums array<int>, token_sums array<int>"

Encode = Callable[[pa.Array], EncodedTexts]


class Edit(NamedTuple):
    """Replaces code points ``[start, end)`` of the original text with ``replacement``."""

    start: int
    end: int
    replacement: str


@dataclass
class SegmentTree:
    """Code point (row 0) and token (row 1) sums. The root is 1; n has children 2n and 2n + 1."""

    sums: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * width), np.int32))
        tree.set_leaves(0, leaves)
        return tree

    @property
    def width(self) -> int:
        return self.sums.shape[1] // 2

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at or nearest to a code point position."""
        char_sums, node, start = self.sums[0], 1, 0
        position = max(min(position, char_sums[1] - 1), 0)
        while node < self.width:
            node *= 2
            if position >= start + char_sums[node]:
                start = start + int(char_sums[node])
                node = node + 1
        return node - self.width, start, start + int(char_sums[node])

    def set_leaves(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute their ancestors' sums."""
        low = self.width + first_leaf
        high = self.width + first_leaf + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[:, 2 * low : 2 * high]
            self.sums[:, low:high] = children[:, ::2] + children[:, 1::2]


@dataclass
class _Region:
    """A range of consecutive leaves, the text range they cover, and the edits within it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


def build_trees(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``text_hash``, ``n_tokens`` and the trees for each row of ``docs`` (doc_id, text)."""

    def build_chunk_trees(chunk: pa.RecordBatch) -> pa.Table:
        return _trees_to_table(
            chunk, build_segment_trees(chunk["text"], vocabulary.encode)
        )

    return map_chunks(_with_text_hash(docs), build_chunk_trees, _TREE_COLUMNS)


def apply_edits(
    docs: DataFrame, trees: DataFrame, edits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the updated ``text`` and trees for only the document versions that have ``edits``.

    ``edits`` has doc_id, start, end and replacement, as interpreted by ``normalize_edits``. The
    result can be used as both ``docs`` and ``trees`` for later edits. It also has the previous
    text's hash (``parent_hash``), ``n_edits`` and the re-encoded length (``encoded_chars``).
    """
    doc_edits = edits.groupBy("doc_id").agg(
        F.collect_set(F.struct(*Edit._fields)).alias("edits")
    )
    pending = Lookup.store(doc_edits.filter("doc_id IS NOT NULL"), ["doc_id"])
    texts = pending.sparse_join(_with_text_hash(docs), "inner").dropDuplicates(
        VERSION_KEYS
    )
    sums = pending.sparse_join(
        trees.select(*VERSION_KEYS, "char_sums", "token_sums"), "semi"
    )
    affected = texts.join(sums.dropDuplicates(VERSION_KEYS), VERSION_KEYS)

    def edit_chunk(chunk: pa.RecordBatch) -> pa.Table:
        results = []
        for row in chunk.to_pylist():
            tree = SegmentTree(
                np.array([row["char_sums"], row["token_sums"]], np.int32)
            )
            changes = normalize_edits(
                (Edit(**edit) for edit in row["edits"]), len(row["text"])
            )
            encoded_chars = edit_tree(tree, row["text"], changes, vocabulary.encode)
            results.append(
                (
                    tree,
                    apply_text_edits(row["text"], changes),
                    len(changes),
                    encoded_chars,
                )
            )
        new_trees, *columns = zip(*results)
        table = _trees_to_table(chunk, new_trees)
        for name, values in zip(("text", "n_edits", "encoded_chars"), columns):
            table = table.append_column(name, pa.array(values))
        return table

    schema = f"{_TREE_COLUMNS}, text string, n_edits bigint, encoded_chars bigint"
    edited = map_chunks(affected, edit_chunk, schema).withColumnRenamed(
        "text_hash", "parent_hash"
    )
    return edited.withColumn("text_hash", F.xxhash64("text"))


def counts_before_and_after(trees: DataFrame, edited: DataFrame) -> DataFrame:
    """Return each tree's ``n_tokens`` before ``apply_edits`` and ``n_tokens_edited`` after it."""
    metrics = ["n_edits", "encoded_chars"]
    updates = edited.selectExpr(
        "doc_id", "parent_hash AS text_hash", "n_tokens AS after", *metrics
    )
    joined = lookup_join(
        trees.select(*VERSION_KEYS, "n_tokens"), updates, VERSION_KEYS
    ).fillna(0, metrics)
    n_tokens_edited = F.coalesce("after", "n_tokens").alias("n_tokens_edited")
    return joined.select("doc_id", "n_tokens", n_tokens_edited, *metrics)


def build_segment_trees(texts: pa.Array, encode: Encode) -> list[SegmentTree]:
    return [
        SegmentTree.over(leaves) for leaves in _compute_segment_sizes(encode(texts))
    ]


def normalize_edits(edits: Iterable[Edit], text_length: int) -> list[Edit]:
    """Deduplicate and sort edits, clamping them to the text bounds and trimming overlaps.

    An edit with a null start is dropped. A null end means an insertion, and a null replacement
    means a deletion.
    """
    distinct_edits = {
        Edit(start, start if end is None else end, replacement or "")
        for start, end, replacement in edits
        if start is not None
    }
    normalized, cursor = [], 0
    for start, end, replacement in sorted(distinct_edits):
        start = min(max(start, cursor), text_length)
        cursor = min(max(end, start), text_length)
        normalized.append(Edit(start, cursor, replacement))
    return normalized


def apply_text_edits(
    text: str, edits: list[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return ``text[start:end]`` with ``edits`` applied. They must be normalized and in range."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])


def edit_tree(tree: SegmentTree, text: str, edits: list[Edit], encode: Encode) -> int:
    """Apply ``edits`` to the tree of ``text`` in place and return the encoded code point count."""
    regions = _find_edit_regions(tree, edits)
    new_texts = [apply_text_edits(text, r.edits, r.start, r.end) for r in regions]
    new_segments = _compute_segment_sizes(encode(pa.array(new_texts, pa.string())))
    # Process right to left so that a rebuild keeps the remaining regions' leaf indices valid.
    for region, segments in reversed(list(zip(regions, new_segments))):
        n_leaves = region.last - region.first + 1
        if segments.shape[1] <= n_leaves * _MAX_SEGMENTS_PER_LEAF:
            leaves = np.zeros((2, n_leaves), np.int32)
            leaf_indices = (
                np.arange(segments.shape[1]) * n_leaves // max(segments.shape[1], 1)
            )
            np.add.at(leaves.T, leaf_indices, segments.T)
            tree.set_leaves(region.first, leaves)
        else:
            old_leaves = tree.sums[:, tree.width :]
            suffix = old_leaves[:, region.last + 1 :]
            leaves = np.hstack(
                [old_leaves[:, : region.first], segments, suffix[:, suffix[0] > 0]]
            )
            tree.sums = SegmentTree.over(leaves).sums
    return sum(map(len, new_texts))


def _find_edit_regions(tree: SegmentTree, edits: list[Edit]) -> list[_Region]:
    regions: list[_Region] = []
    for edit in edits:
        (first, start, _), (last, _, end) = tree.leaf_at(edit.start - 1), tree.leaf_at(
            edit.end
        )
        if regions and first <= regions[-1].last:
            regions[-1].last, regions[-1].end = last, end
            regions[-1].edits.append(edit)
        else:
            regions.append(_Region(first, last, start, end, [edit]))
    return regions


def _compute_segment_sizes(encoded: EncodedTexts) -> Iterator[np.ndarray]:
    """Yield the code point (row 0) and token (row 1) counts of each text's segments."""
    continuations = np.flatnonzero((encoded.data & 0xC0) == 0x80)
    for first, last in pairwise(encoded.text_bounds.tolist()):
        offsets = encoded.byte_bounds[first : last + 1]
        target_offsets = np.arange(offsets[0], offsets[-1], SEGMENT_BYTES)
        splits = np.array(
            sorted({*offsets.searchsorted(target_offsets).tolist(), last - first})
        )
        char_offsets = offsets[splits] - continuations.searchsorted(offsets[splits])
        yield np.diff([char_offsets, encoded.id_bounds[first + splits]])


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.xxhash64(sanitized_text()).alias("text_hash"), "text"
    )


def _trees_to_table(chunk: pa.RecordBatch, trees: list[SegmentTree]) -> pa.Table:
    offsets = pa.array(
        lengths_to_bounds([tree.sums.shape[1] for tree in trees]), pa.int32()
    )
    char_sums, token_sums = np.hstack([tree.sums for tree in trees])
    return pa.table(
        {
            **{name: chunk[name].cast(pa.int64()) for name in VERSION_KEYS},
            "n_tokens": pa.array([tree.n_tokens for tree in trees], pa.int64()),
            "char_sums": pa.ListArray.from_arrays(offsets, char_sums),
            "token_sums": pa.ListArray.from_arrays(offsets, token_sums),
        }
    )
