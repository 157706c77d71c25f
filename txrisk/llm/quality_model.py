"""A quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel by an inner product,
so training needs only the normal equations, which are summed over partitions and whose size does
not depend on the number of examples. The ridge scores are then mapped to probabilities by isotonic
regression on leave-one-out scores, which avoid the optimistic bias of in-sample scores.

A score depends only on the full text; null text is treated as an empty string. Unlabelled examples
are ignored and duplicates are counted separately. If all labels are the same, every score equals
that label. With no labelled examples, every score is 0.5, so all documents are accepted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.batches import text_column
from txrisk.llm.text_statistics import STATISTICS, text_statistics
from txrisk.sources.scratch import materialize

ACCEPT_THRESHOLD = 0.5

# A task's partial sums are the size of a few thousand examples, so give each task many more.
_EXAMPLES_PER_TASK = 20_000

# Leave-one-out scores are binned on a grid from -1 to 2 before the calibration curve is fitted.
_GRID_STEPS_PER_UNIT = 500

# Lower bound on the standard deviation, so scaling does not amplify near-constant statistics.
_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, n_features: int, seed: int
    ) -> Self:
        """Sample random features for the kernel ``exp(-|(x - y) / scale|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(centre), n_features)) / scale[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(statistics))]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the feature map, ridge weights, and knots of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: Sequence[float]
    probabilities: Sequence[float]

    def predict(self, texts: pa.Array) -> pa.Array:
        ridge_scores = self.features(text_statistics(texts)) @ self.weights
        # Round off floating-point noise that depends on summation order.
        return pa.array(
            np.interp(ridge_scores, self.raw_scores, self.probabilities).round(6)
        )

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that a row's ``text`` would be labelled 1."""
        return text_column(spark, self.predict, "double")


def fit_quality_model(
    training_df: DataFrame,
    n_features: int = 256,
    bandwidth: float = 8.0,
    penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all rows of ``training_df`` (text, label) whose label is 0 or 1.

    ``bandwidth`` is the kernel's width in standard deviations of the statistics.
    """
    statistics = text_column(
        training_df.sparkSession, _compute_statistics_array, "array<double>"
    )
    labelled_df = training_df.filter(F.col("label").isin(0, 1))
    stats_df = materialize(
        labelled_df.select(statistics.alias("statistics"), "label"), "examples"
    )
    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    n_examples, means, stddevs = stats_df.agg(
        F.count("*"),
        F.array(*(F.zeroifnull(F.avg(col)) for col in stat_cols)),
        F.array(
            *(F.greatest(F.stddev_pop(col), F.lit(_MIN_SPREAD)) for col in stat_cols)
        ),
    ).first()
    scale = bandwidth * np.array(stddevs)
    features = FourierFeatures.draw(np.array(means), scale, n_features, seed)
    if n_examples == 0:
        return QualityModel(
            features, np.zeros(n_features + 1), [0.0], [ACCEPT_THRESHOLD]
        )

    stats_df = stats_df.coalesce(-(-n_examples // _EXAMPLES_PER_TASK))
    gram, moments = _compute_normal_equations(stats_df, features)
    # Avoid LU decomposition, which hangs after a fork in some OpenBLAS builds.
    gram_inverse = np.linalg.pinv(gram + penalty * np.eye(len(gram)), hermitian=True)
    weights = gram_inverse @ moments
    score_bins = _pool_leave_one_out_scores(stats_df, features, gram_inverse, weights)
    return QualityModel(features, weights, *fit_isotonic_curve(score_bins))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if the score is at least 0.5, else 0)."""
    scored_df = docs.withColumn("score", model.score(docs.sparkSession))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def filter_accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that meet the acceptance threshold, without adding columns."""
    return docs.filter(model.score(docs.sparkSession) >= ACCEPT_THRESHOLD)


def fit_isotonic_curve(
    score_bins: Sequence[Sequence[float]],
) -> tuple[list[float], list[float]]:
    """Run pool adjacent violators (PAVA) on (count, score sum, label sum) bins sorted by score.

    Returns the mean score and mean label of each merged block, both in increasing order.
    """
    blocks: list[np.ndarray] = []
    for block in np.array(score_bins, float):
        while blocks and blocks[-1][2] * block[0] >= block[2] * blocks[-1][0]:
            block = block + blocks.pop()
        blocks.append(block)
    counts, score_sums, label_sums = np.array(blocks).T
    return (score_sums / counts).tolist(), (label_sums / counts).tolist()


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    flat_stats = pa.array(text_statistics(texts).ravel())
    return pa.FixedSizeListArray.from_arrays(flat_stats, len(STATISTICS)).cast(
        pa.list_(pa.float64())
    )


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["label"].to_numpy().astype(float)


def _compute_normal_equations(
    stats_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y as per-partition partial sums that Spark adds element-wise."""
    n_weights = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            sums += design.T @ np.column_stack([design, labels])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partials_df = stats_df.mapInArrow(compute_partial_sums, "cell bigint, value double")
    cells = (
        partials_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    sums = cells["value"].to_numpy().reshape(n_weights, n_weights + 1)
    return sums[:, :-1], sums[:, -1]


def _pool_leave_one_out_scores(
    stats_df: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple]:
    """Compute leave-one-out scores and bin them for ``fit_isotonic_curve``."""

    def compute_loo_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            leverage = ((design @ gram_inverse) * design).sum(axis=1)
            loo_scores = (design @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch({"raw": loo_scores.clip(-1, 2), "label": labels})

    scores_df = stats_df.mapInArrow(compute_loo_scores, "raw double, label double")
    bins_df = scores_df.groupBy(F.floor(F.col("raw") * _GRID_STEPS_PER_UNIT)).agg(
        F.count("*"), F.sum("raw"), F.sum("label")
    )
    return [row[1:] for row in sorted(bins_df.collect())]
