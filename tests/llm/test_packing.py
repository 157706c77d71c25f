"""Tests that histogram-based packing matches best-fit decreasing and round-trips documents."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_document,
    create_documents_df,
    edge_case_documents,
    random_text,
    records,
    read_table_rows,
    token_ids,
)
from txrisk.llm import queries
from txrisk.llm.packing import assemble_sequences, pack_documents, plan_slots
from txrisk.llm.tokens import Vocabulary
from txrisk.sources.scratch import materialize


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def expected_pieces(rows: list[dict], capacity: int) -> Counter:
    chunks = Counter()
    for row in rows:
        ids = np.array([*token_ids(row["text"]), 0], "<u4")
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            chunks[
                row["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk)
            ] += 1
    return chunks


def assert_packed(chunks: list[dict], rows: list[dict], capacity: int) -> None:
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert Counter(tuple(map(row.get, columns)) for row in chunks) == expected_pieces(
        rows, capacity
    )
    sequences = defaultdict(list)
    for row in chunks:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    loads = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        loads.append(sum(lengths))
    assert sorted(loads) == best_fit_loads([row["length"] for row in chunks], capacity)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    loads = Counter()
    for slots in plan_slots(histogram, 24):
        for sequence in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert loads[sequence] == slots.offset
            loads[sequence] += slots.per_sequence * slots.length
    assert sorted(loads.values()) == best_fit_loads(
        list(Counter(histogram).elements()), 24
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 20_000


def test_packs_entire_corpus(spark, data_dir):
    assert_packed(
        records(queries.packed_sequences(spark, data_dir)),
        read_table_rows(data_dir),
        2048,
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = edge_case_documents() + [
        make_document(n, random_text(n % 40, n % 40 + 1)) for n in range(300)
    ]
    rows += [make_document(400 + n, " a" * n) for n in (510, 511, 512, 1023)]
    docs = create_documents_df(spark, rows)
    vocabulary = Vocabulary.load(spark)
    packed_df = materialize(pack_documents(docs, vocabulary, 512, 0, with_ids=True))
    chunks = records(packed_df.drop("ids"))
    assert_packed(chunks, rows, 512)
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    for chunk in chunks:
        sequence = sequences[chunk["sequence_id"]]
        start = chunk["offset"]
        ids = np.array(sequence["ids"][start : start + chunk["length"]], "<u4")
        assert zlib.crc32(ids) == chunk["ids_crc32"] and start in sequence["offsets"]


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), Vocabulary.load(spark), 2048, 0
        ).collect()
        == []
    )
