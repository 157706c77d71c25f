"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can run on their counts and
process whole ranges of equally filled sequences at once. The plan size is bounded by the sequence
length, regardless of corpus size. Each piece is then assigned to a planned slot by its rank among
pieces of the same length.

Null or empty text is encoded as just the separator token. Every row is packed, including
duplicates and rows with a null id. Other columns are not read, and empty input produces no
sequences.
"""

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.batches import map_chunks, limit_arrow_batch_size
from txrisk.llm.numbering import with_salted_rank
from txrisk.llm.tokens import Vocabulary
from txrisk.sources.scratch import materialize

# ``repeat`` distinguishes pieces from rows with the same id, so they do not all get the same salt.
_PIECE_COLUMNS = ("doc_id", "repeat", "piece", "start", "length", "ids_crc32")


class Slots(NamedTuple):
    """Slots for ``per_sequence`` equal-length pieces at ``offset`` in each sequence of a run."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan slots for ``histogram[length]`` pieces of each length using best-fit decreasing.

    Each length splits or opens at most three runs of sequences, and each run contains fewer than
    ``sqrt(2 * capacity)`` distinct lengths, which bounds the size of the plan.
    """
    plan: list[Slots] = []
    runs: list[tuple[int, int, int]] = (
        []
    )  # Sorted (free space, first sequence, sequence count)
    next_id = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if (best_fit := bisect_left(runs, (length,))) < len(runs):
                free_space, first_id, run_size = runs.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                run_size = max(remaining // (capacity // length), 1)
                next_id += run_size
            per_sequence = min(free_space // length, remaining)
            num_sequences = min(run_size, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    first_id,
                    num_sequences,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_sequences * per_sequence
            insort(runs, (free_space - per_sequence * length, first_id, num_sequences))
            if num_sequences < run_size:
                insort(
                    runs,
                    (free_space, first_id + num_sequences, run_size - num_sequences),
                )
    return plan


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    separator: int,
    with_ids: bool = False,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text), returning each piece with its ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``separator``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full length.
    ``start`` and ``length`` locate a piece in its document, and ``ids_crc32`` lets a data loader
    that tokenizes the text itself verify its token ids. If ``with_ids`` is true, the result also
    includes the ``ids`` column required by ``assemble_sequences``.
    """
    schema = (
        ", ".join(f"{name} bigint" for name in _PIECE_COLUMNS)
        + ", ids array<int>" * with_ids
    )
    texts = docs.select("doc_id", "text")
    raw_pieces = map_chunks(
        texts,
        lambda chunk: _split_into_pieces(
            chunk, vocabulary, capacity, separator, with_ids
        ),
        schema,
    )
    with limit_arrow_batch_size(docs.sparkSession):
        pieces = materialize(
            raw_pieces.withColumn("piece", F.col("piece").cast("int")), "pieces"
        )

    plan = plan_slots(dict(pieces.groupBy("length").count().collect()), capacity)
    slots = docs.sparkSession.createDataFrame(_bigint_table(plan, Slots._fields))
    ranked = with_salted_rank(
        pieces, ["length"], ["doc_id", "piece", "ids_crc32", "repeat"]
    )
    assigned_pieces = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < first_rank + sequences * per_sequence"
    )
    return assigned_pieces.selectExpr(
        *pieces.drop("repeat").columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return each sequence's unpadded ``ids`` and the ``offsets`` where attention should reset."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return assigned_pieces.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _split_into_pieces(
    chunk: pa.RecordBatch,
    vocabulary: Vocabulary,
    capacity: int,
    separator: int,
    with_ids: bool,
) -> pa.Table:
    encoded = vocabulary.encode(chunk["text"])
    bounds = encoded.id_bounds[encoded.text_bounds]
    token_ids = np.insert(encoded.ids, bounds[1:], separator)
    doc_spans = pairwise((bounds + np.arange(len(bounds))).tolist())

    rows, offsets, occurrences = [], [0], Counter()
    for doc_id, (doc_start, doc_end) in zip(chunk["doc_id"].to_pylist(), doc_spans):
        occurrences[doc_id] += 1
        split_points = [doc_start, *reversed(range(doc_end, doc_start, -capacity))]
        for piece, (start, end) in enumerate(pairwise(split_points)):
            checksum = zlib.crc32(token_ids[start:end])
            rows.append(
                (
                    doc_id,
                    occurrences[doc_id],
                    piece,
                    start - doc_start,
                    end - start,
                    checksum,
                )
            )
            offsets.append(end)
    table = _bigint_table(rows, _PIECE_COLUMNS)
    if not with_ids:
        return table
    return table.append_column(
        "ids", pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))
    )


def _bigint_table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = [
        pa.array([row[index] for row in rows], pa.int64())
        for index in range(len(names))
    ]
    return pa.table(columns, list(names))
