"""Tests that source mixes meet their targets, nest across budgets and match sort-based sampling."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm.support import (
    make_document,
    create_documents_df,
    edge_case_documents,
    records,
    split_words,
)
from txrisk.llm import queries
from txrisk.llm.mixing import cyclic_weights, fixed_weights, plan_mix


def make_documents_by_source(counts: dict) -> list[dict]:
    """Create the given number of ten-word documents for each source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [make_document(n, "word " * 10, source) for n, source in enumerate(sources)]


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs = create_documents_df(
        spark, make_documents_by_source({None: 50, "B": 5, "a": 10, "é": 35})
    )
    mix = plan_mix(docs, cyclic_weights([5, 2, 1]), [1.5], max_epochs=2)
    targets = {row["source"]: row["target"] for row in records(mix.decisions())}
    # Budget is 1,500 words. B and a are capped at two epochs; é and null split the other 1,200 1:5.
    assert targets == pytest.approx({"B": 100, "a": 200, "é": 200, None: 1000})
    sampled_df = mix.take(docs, 1.5)
    assert sampled_df.columns == docs.columns
    assert Counter(r["source"] for r in records(sampled_df)) == {
        "B": 10,
        "a": 20,
        "é": 20,
        None: 100,
    }


def test_threshold_sampling_matches_sorting_and_nests_across_budgets(spark):
    rows = [
        make_document(n, "w " * (n % 7 + 1), "hot" if n % 3 else "cold")
        for n in range(30_000)
    ]
    budgets = [0.1, 0.55, 1.3]
    mix = plan_mix(
        create_documents_df(spark, rows),
        fixed_weights({"hot": 3, "cold": 2}),
        budgets,
        2,
    )
    sort_keys = {row["doc_id"]: row["draw"] for row in records(mix.sizes)}
    groups = defaultdict(list)
    copies = defaultdict(dict)
    for row in sorted(
        records(mix.decisions()), key=lambda row: sort_keys[row["doc_id"]]
    ):
        groups[row["source"], row["budget"]].append(row)
        copies[row["doc_id"]][row["budget"]] = row["copies"]
    for group in groups.values():
        cumulative_sizes = accumulate([row["size"] for row in group] * 2, initial=0)
        target = round(group[0]["target"])
        sampled_size = sum(row["size"] * row["copies"] for row in group)
        assert abs(sampled_size - target) == min(
            abs(size - target) for size in cumulative_sizes
        )
    assert all(c[0.1] <= c[0.55] <= c[1.3] <= 2 for c in copies.values())


def test_handles_edge_case_rows_deterministically(spark):
    rows = edge_case_documents() + [
        make_document(1, None, "wordless"),
        make_document(2, "a b", "unweighted"),
    ]
    docs = create_documents_df(spark, rows)
    weights = fixed_weights({"web": 1, None: 1, "wordless": 1})
    first_run, second_run = (
        sorted(map(repr, records(plan_mix(df, weights, [1.5], 2).decisions())))
        for df in (docs, docs.repartition(5))
    )
    assert first_run == second_run
    decisions = records(plan_mix(docs, weights, [9.0], 2).decisions())
    assert Counter((r["doc_id"], r["size"], r["copies"]) for r in decisions) == Counter(
        (r["doc_id"], len(split_words(r["text"])), 2 * (r["source"] in ("web", None)))
        for r in rows
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        plan_mix(create_documents_df(spark, []), cyclic_weights([1]), [1.5], 2)
        .decisions()
        .isEmpty()
    )


def test_each_corpus_source_is_within_tolerance_of_target(spark, data_dir):
    by_source = defaultdict(list)
    for row in records(queries.source_mix(spark, data_dir)):
        by_source[row["source"]].append(row)
    source_stats = [rows[0] for rows in by_source.values()]
    total_words = sum(row["source_size"] for row in source_stats)
    assert sum(row["target"] for row in source_stats) == pytest.approx(
        1.5 * total_words
    )
    for rows in by_source.values():
        deviation = abs(sum(row["taken"] for row in rows) - rows[0]["target"])
        assert deviation <= max(row["size"] for row in rows) / 2 + 1
