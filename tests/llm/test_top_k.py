"""Histogram-based top-k selection exactly matches a full sort of the scores."""

import math
import random
from operator import mul

import pytest

from tests.llm.support import create_corpus_df
from tests.support import assert_same_rows
from txrisk.llm.top_k import exact_top_k, quantize


def run_top_k(spark, embeddings: list[tuple], k: int, **options):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in embeddings]
    vectors_df = quantize(create_corpus_df(spark, "embeddings", rows), 64)
    return exact_top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k, **options)


def brute_force_top_k(embeddings: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in embeddings
    }
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = [
            (-sum(map(mul, vectors[query_id], v)), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, i + 1, vec_id, -score)
            for i, (score, vec_id) in enumerate(sorted(scores)[:k])
        ]
    return results


@pytest.mark.parametrize(
    "options", [{}, {"bins": 8, "query_block": 7, "candidate_block": 90}]
)
def test_handles_tied_scores_and_heavily_duplicated_vector(spark, options):
    rng = random.Random(2)
    embeddings = [
        (n, [0.25] * 4 if n % 3 == 0 else [rng.randint(-9, 9) / 32 for _ in range(4)])
        for n in range(-100, 300)
    ]
    assert_same_rows(
        run_top_k(spark, embeddings, 20, **options), brute_force_top_k(embeddings, 20)
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid = [
        (0, [1.0, -2.0]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 5.0]),
        (20, [0.0, 0.0]),
    ]
    invalid = [
        (40, None),
        (60, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (None, [1.0]),
    ]
    duplicates = [(0, [1.0, -2.0]), (1, [0.75])]
    assert_same_rows(
        run_top_k(spark, valid + invalid + duplicates, 20), brute_force_top_k(valid, 20)
    )


@pytest.mark.parametrize("extreme", [127, 128, -129, 2**15])
def test_handles_components_at_int8_and_int16_boundaries(spark, extreme):
    embeddings = [(n, [extreme / 64, (n - 3) / 64, extreme / 64]) for n in range(6)]
    assert_same_rows(run_top_k(spark, embeddings, 3), brute_force_top_k(embeddings, 3))


def test_scores_stay_exact_beyond_double_precision(spark):
    embeddings = [(n, [2.0**23, (n % 5 + 1) / 64]) for n in range(8)]
    assert_same_rows(run_top_k(spark, embeddings, 3), brute_force_top_k(embeddings, 3))
    with pytest.raises(OverflowError):
        run_top_k(spark, [(0, [1e12]), (1, [1e12])], 3)


@pytest.mark.parametrize("embeddings", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, embeddings):
    assert run_top_k(spark, embeddings, 20).collect() == []
