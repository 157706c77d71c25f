"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_document,
    create_documents_df,
    edge_case_documents,
    random_text,
    records,
    split_words,
)
from txrisk.llm import jaccard, shingle_index
from txrisk.llm.jaccard import (
    deduplicate_by_group,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from txrisk.llm.shingle_index import index_shingles
from txrisk.llm.signatures import PrefixScheme


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_similar_pairs(rows: list[dict]) -> set[tuple[int, int]]:
    shingle_sets = sorted((row["doc_id"], shingles(row["text"])) for row in rows)
    pairs = combinations(shingle_sets, 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    }


def expected_components(rows: list[dict]) -> dict[int, int]:
    components = {row["doc_id"]: row["doc_id"] for row in rows}
    for edge in brute_force_similar_pairs(rows):
        low, high = sorted(components[node] for node in edge)
        components = {
            node: low if root == high else root for node, root in components.items()
        }
    return components


def make_near_duplicate_documents() -> list[dict]:
    """Generate documents by successive edits, so many pairs are near the similarity threshold."""
    rng = random.Random(5)
    texts = ["one", "ONE", "one two", "É", "é", "a b c d e", "a  b\nc d e f"]
    for seed, n_words in enumerate([7, 8, 12, 20, 34, 64, 70, 130, 260]):
        variants = [random_text(seed, n_words).split()]
        for step in range(25):
            words = list(rng.choice(variants))
            pos = rng.choice([0, rng.randrange(n_words), 999])
            words[pos : pos + rng.randrange(2 + n_words // 8)] = [
                f"w{step}"
            ] * rng.randrange(2)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [make_document(n, text) for n, text in enumerate(texts)]


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([30, 75, 90, 100]),
    st.sampled_from([(), (3,), (3, 6), (1, 1), (2, 4, 6)]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature(overlap, split, percent, limits, seed):
    scheme = PrefixScheme(percent, limits)
    rng = np.random.default_rng(seed)
    n_union = overlap * 100 // percent
    tokens = rng.integers(-(2**63), 2**63, n_union)
    frequencies = rng.integers(2, 9, n_union)
    order = np.lexsort((tokens, frequencies))
    # The worst case for prefix filtering is when the shared tokens are the most frequent ones.
    indices = order if seed % 2 else rng.permutation(n_union)
    n_exclusive = n_union - overlap
    left_only, right_only, shared = np.split(
        indices, [int(n_exclusive * split), n_exclusive]
    )
    pair = [np.r_[left_only, shared], np.r_[right_only, shared]]
    eligible_signatures = []
    for current, other in (pair, pair[::-1]):
        selected = order[np.isin(order, current)]
        signatures, max_sizes = scheme.signatures(
            tokens[selected], frequencies[selected], len(current)
        )
        eligible_signatures.append(set(signatures[max_sizes >= len(other)]))
    assert eligible_signatures[0] & eligible_signatures[1]


@pytest.mark.parametrize("limits, common", [((64, 16_384), 2**18), ((3, 12), 1500)])
def test_pairs_and_groups_match_brute_force(
    spark, monkeypatch, request, limits, common
):
    monkeypatch.setattr(shingle_index, "MAX_COMMON_SHINGLES", common)
    if common < 2**18:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(jaccard, "_TILE_SIDE", 4)
    rows = make_near_duplicate_documents()
    index = index_shingles(
        create_documents_df(spark, rows), scheme=PrefixScheme(75, limits)
    )
    groups = records(find_near_duplicate_groups(index))
    assert {
        row["doc_id"]: row["component_id"] for row in groups
    } == expected_components(rows)
    representatives = {row["representative"] for row in groups}
    pairs = sorted(
        (row["doc_id"], row["other_id"]) for row in records(find_similar_pairs(index))
    )
    assert pairs == sorted(
        pair
        for pair in brute_force_similar_pairs(rows)
        if representatives.issuperset(pair)
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each exact verification call."""
    counts, verify = [], jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda df, index: counts.append(df.count()) or verify(df, index),
    )
    return counts


def test_cluster_just_below_threshold_avoids_all_pairs_comparison(spark, compared):
    rng = random.Random(8)
    words = random_text(1, 200).split()

    def make_variant(variant_id: int) -> str:
        changed = set(rng.sample(range(5, 195, 5), 4))
        return " ".join(
            f"v{variant_id}" if n in changed else word for n, word in enumerate(words)
        )

    rows = [make_document(n, make_variant(n)) for n in range(400)]
    groups = records(
        find_near_duplicate_groups(index_shingles(create_documents_df(spark, rows)))
    )
    assert {
        row["doc_id"]: row["component_id"] for row in groups
    } == expected_components(rows)
    assert sum(compared) < 0.1 * len(rows) ** 2 / 2


def test_large_cluster_needs_few_comparisons(spark, compared):
    body = random_text(1, 100)
    boilerplate = random_text(2, 60)
    rows = [make_document(n, f"{body} copy{n}") for n in range(2000)]
    rows += [
        make_document(n, f"{boilerplate} {random_text(n, 12)}")
        for n in range(2000, 4000)
    ]
    groups = records(
        find_near_duplicate_groups(index_shingles(create_documents_df(spark, rows)))
    )
    assert all(
        row["component_id"] == (row["doc_id"] >= 2000) * row["doc_id"] for row in groups
    )
    assert sum(compared) < 2 * len(rows)


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = edge_case_documents()
    rows += [
        make_document(9100, rows[4]["text"] + " more"),
        make_document(9101, random_text(9011, 60)),
    ]
    docs = create_documents_df(spark, rows)
    groups_df = find_near_duplicate_groups(index_shingles(docs))
    actual = Counter(
        (r["doc_id"], r["n_shingles"], r["component_id"]) for r in records(groups_df)
    )
    assert actual == Counter(
        (
            r["doc_id"],
            len(shingles(r["text"])),
            {9100: 9005}.get(r["doc_id"], r["doc_id"]),
        )
        for r in rows
    )
    deduplicated_df = deduplicate_by_group(docs, groups_df)
    assert deduplicated_df.columns == docs.columns
    ids = Counter(row["doc_id"] for row in records(deduplicated_df.select("doc_id")))
    assert ids == Counter([*range(9001, 9010), 9101, None, None])


@pytest.mark.parametrize("rows", [[], [make_document(1, None), make_document(2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    groups = records(
        find_near_duplicate_groups(index_shingles(create_documents_df(spark, rows)))
    )
    assert sorted(row["component_id"] for row in groups) == [
        row["doc_id"] for row in rows
    ]
