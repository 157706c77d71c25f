"""Tests that the quality classifier matches ridge regression and is accurate on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    random_text,
    records,
    read_table_rows,
)
from txrisk.llm import queries, recipe
from txrisk.llm.corpus import load
from txrisk.llm.quality_model import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    filter_accepted,
    score_quality,
)
from txrisk.llm.text_statistics import text_statistics

HIGH_QUALITY_TEXTS = [random_text(n, 60 + 9 * n) for n in range(40)]
LOW_QUALITY_TEXTS = [
    text.upper().replace(" ", "!! ") for text in HIGH_QUALITY_TEXTS[:10]
]
LOW_QUALITY_TEXTS += [f"buy{n} " * 90 for n in range(10)]


def create_training_df(spark, examples: list[tuple]):
    return spark.createDataFrame(examples, "text string, label int")


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (text, int(text in HIGH_QUALITY_TEXTS))
        for text in HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS
    ]
    training_df = create_training_df(
        spark, [*examples, ("unlabelled", None), (None, None)]
    )
    return fit_quality_model(training_df, penalty=0.1)


def test_accuracy_and_brier_score_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    scored = records(queries.quality_scores(spark, data_dir))
    holdout = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    assert len(holdout) > 100
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in holdout]) >= 0.97
    )
    assert (
        np.mean([(row["score"] - labels[row["doc_id"]]) ** 2 for row in holdout]) < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    docs = load(spark, data_dir, "documents")
    labels_df = load(spark, data_dir, "labels")
    flipped = F.when(recipe.is_quality_holdout(), 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    baseline_model = recipe.train_quality_model(docs, labels_df)
    flipped_model = recipe.train_quality_model(
        docs, labels_df.withColumn("quality", flipped)
    )
    assert baseline_model.weights == pytest.approx(flipped_model.weights, abs=1e-8)


def test_random_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(
        points
    )[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_aggregated_normal_equations_match_direct_ridge_fit(model):
    design = model.features(
        text_statistics(pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    )
    augmented = np.vstack([design, np.sqrt(0.1) * np.eye(design.shape[1])])
    expected = np.linalg.lstsq(
        augmented, np.arange(len(augmented)) < len(HIGH_QUALITY_TEXTS)
    )[0]
    assert model.weights == pytest.approx(expected, abs=1e-7)


def test_isotonic_fit_pools_adjacent_violators():
    bins = [(2, 0.0, 0), (1, 0.3, 1), (3, 1.3, 1), (2, 1.8, 2)]
    assert fit_isotonic_curve(bins) == (pytest.approx([0, 0.4, 0.9]), [0, 0.5, 1])


def test_scores_edge_case_rows(spark, model):
    docs = create_documents_df(spark, edge_case_documents())
    scored = records(score_quality(docs, model).drop("text"))
    assert (
        len(scored) == len(edge_case_documents())
        and scored[0]["score"] == scored[1]["score"]
    )
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored
    )
    accepted_df = filter_accepted(docs, model)
    assert accepted_df.columns == docs.columns and accepted_df.count() == sum(
        r["predicted"] for r in scored
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1], 1.0), ([0, 0, 0], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    model = fit_quality_model(
        create_training_df(spark, list(zip([None, *HIGH_QUALITY_TEXTS], labels)))
    )
    assert set(
        model.predict(
            pa.array(["", *LOW_QUALITY_TEXTS, *HIGH_QUALITY_TEXTS])
        ).to_pylist()
    ) == {score}
