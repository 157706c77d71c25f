"""Span encoding and segment tree updates match tokenizing the full text."""

import os
from collections import Counter
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_document,
    create_documents_df,
    edge_case_documents,
    random_text,
    records,
    read_table_rows,
    token_ids,
    tokenizer,
)
from txrisk.llm import queries, recipe, tokens
from txrisk.llm.corpus import load
from txrisk.llm.token_trees import (
    Edit,
    apply_edits,
    build_trees,
    counts_before_and_after,
    edit_tree,
    apply_text_edits,
    build_segment_trees,
    normalize_edits,
)
from txrisk.llm.tokens import SpanEncoder, Vocabulary
from txrisk.sources.scratch import materialize

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000",
    *[
        "  ",
        "'",
        "s",
        "'ll",
        "the",
        " the",
        "42",
        "!?",
        "à",
        "漢",
        "\U0001f600",
        "<|endoftext|>",
    ],
    random_text(1, 50),
    random_text(2, 400),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
EDIT_COLUMNS = "doc_id bigint, start int, end int, replacement string"


@cache
def encoder() -> SpanEncoder:
    return SpanEncoder(tokenizer().to_str())


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS | st.text(), min_size=1, max_size=5))
def test_span_encoding_matches_full_text_token_ids(texts):
    encoded = encoder().encode(pa.array(texts))
    bounds = pairwise(encoded.id_bounds[encoded.text_bounds])
    assert [encoded.ids[start:end].tolist() for start, end in bounds] == list(
        map(token_ids, texts)
    )


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 5000)
    small_cache_encoder = SpanEncoder(tokenizer().to_str())
    for text in (random_text(seed, 400, "aeb") for seed in range(20)):
        assert small_cache_encoder.encode(pa.array([text])).ids.tolist() == token_ids(
            text
        )


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.data())
def test_segment_tree_counts_match_text_after_random_edits(text, data):
    (tree,) = build_segment_trees(pa.array([text]), encoder().encode)
    for _ in range(4):
        boundaries = [tree.leaf_at(offset)[1] for offset in range(0, len(text) + 1, 99)]
        near_boundaries = st.sampled_from(
            [boundary + delta for boundary in boundaries for delta in (-1, 0, 1)]
        )
        starts = near_boundaries | st.integers(-5, len(text) + 5)
        lengths = [0, 1, 2, 700]
        edit_strategy = st.tuples(
            starts, st.sampled_from(lengths), st.sampled_from(["", *FRAGMENTS])
        )
        raw_edits = data.draw(st.lists(edit_strategy, max_size=4))
        edits = normalize_edits(
            (Edit(start, start + n, new_text) for start, n, new_text in raw_edits),
            len(text),
        )
        edit_tree(tree, text, edits, encoder().encode)
        text = apply_text_edits(text, edits)
        assert tree.sums[:, 1].tolist() == [len(text), len(token_ids(text))]


def test_materialized_trees_apply_successive_edits_incrementally(spark, either_size):
    vocabulary = Vocabulary.load(spark)
    text = random_text(3, 20_000)
    docs_df = create_documents_df(
        spark, [make_document(1, text), make_document(2, "left alone")]
    )
    trees_df = build_trees(docs_df, vocabulary)
    for start, end, replacement in [(50_000, 50_020, "new words"), (3, 4, "")]:
        edits_df = spark.createDataFrame([(1, start, end, replacement)], EDIT_COLUMNS)
        docs_df = trees_df = materialize(
            apply_edits(docs_df, trees_df, edits_df, vocabulary)
        )
        text = text[:start] + replacement + text[end:]
        (row,) = records(trees_df)
        assert (row["text"], row["n_tokens"]) == (text, len(token_ids(text)))
        assert row["encoded_chars"] < 1000


def test_token_counts_with_edge_case_documents_and_edits(spark):
    rows = edge_case_documents()
    vocabulary = Vocabulary.load(spark)
    edits = [
        (9001, 5, None, "now"),
        (9008, 0, 9, None),
        (9008, 0, 9, None),
        (9008, 4, 12, "b"),
    ]
    edits += [
        (9009, -3, 2, "Y"),
        (9002, None, 1, "x"),
        (None, 0, 1, "x"),
        (1, 0, 1, "x"),
    ]
    expected_edits = {
        9001: lambda t: "now",
        9008: lambda t: "b" + t[12:],
        9009: lambda t: "Y" + t[2:],
    }
    for input_rows in (rows, []):
        docs_df = create_documents_df(spark, input_rows)
        trees_df = materialize(build_trees(docs_df, vocabulary))
        edited_df = apply_edits(
            docs_df, trees_df, spark.createDataFrame(edits, EDIT_COLUMNS), vocabulary
        )
        counts_df = counts_before_and_after(trees_df, edited_df).drop(
            "n_edits", "encoded_chars"
        )
        original_docs = [(r["doc_id"], r["text"] or "") for r in input_rows]
        assert Counter(map(tuple, counts_df.collect())) == Counter(
            (
                doc_id,
                len(token_ids(text)),
                len(token_ids(expected_edits.get(doc_id, str)(text))),
            )
            for doc_id, text in original_docs
        )


def test_corpus_token_counts_before_and_after_redaction(spark, data_dir):
    docs_df = load(spark, data_dir, "documents")
    redacted_texts = {
        r["doc_id"]: r["text"]
        for r in records(recipe.find_secrets(docs_df).redact(docs_df))
    }
    counts = records(queries.token_counts(spark, data_dir))
    assert any(row["n_edits"] for row in counts)
    assert {r["doc_id"]: (r["n_tokens"], r["n_tokens_edited"]) for r in counts} == {
        r["doc_id"]: (
            len(token_ids(r["text"])),
            len(token_ids(redacted_texts[r["doc_id"]])),
        )
        for r in read_table_rows(data_dir)
    }


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
