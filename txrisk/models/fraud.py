"""A fraud classifier, persisted with the history tables used to compute its features."""

import json
import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models.history import History, features
from txrisk.operators.lookups import enrich
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.reviews import verdicts
from txrisk.sources.files import Location
from txrisk.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression on the features of ``txrisk.models.history``."""

    history: History
    inputs: dict[str, Column]
    intercept: float
    coefficients: list[float]

    @classmethod
    def train(
        cls,
        payments: DataFrame,
        reviews: DataFrame,
        model_dir: str,
        cutoff: datetime | None = None,
    ) -> "FraudModel":
        """Fit a model and save it to a new directory.

        If ``cutoff`` is given, train only on payments and reviews from before that time.
        """
        all_payments = training_payments = filter_with_event_time(payments).drop(
            "timestamp"
        )
        if cutoff:
            training_payments = all_payments.filter(F.col("event_time") < cutoff)
            reviews = reviews.filter(F.col("reviewed_at") < cutoff)
        history = History.store(all_payments, training_payments, f"{model_dir}/history")

        feature_columns = features()
        labelled = materialize(
            training_payments.join(verdicts(reviews), "transaction_id"), "labelled"
        )
        examples = enrich(labelled, history.lookups).select(
            F.col("verdict").cast("double").alias("label"),
            F.array(*feature_columns.values()).alias("inputs"),
        )
        params = _fit(materialize(examples, "examples"), len(feature_columns))
        Location(payments.sparkSession, f"{model_dir}/classifier.json").create_text(
            json.dumps(params)
        )
        model = cls(history, feature_columns, **params)
        log.info("fraud model weights: %s", model.weights())
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FraudModel":
        params = json.loads(Location(spark, f"{model_dir}/classifier.json").read_text())
        return cls(History.open(spark, f"{model_dir}/history"), features(), **params)

    def weights(self) -> dict[str, float]:
        """Return each feature's coefficient: the change in log-odds of fraud per unit."""
        return dict(zip(self.inputs, self.coefficients, strict=True))

    def score(self, payments: DataFrame) -> DataFrame:
        """Add a ``fraud_score`` between 0 and 1. Requires an ``event_time`` column."""
        scored = self.score_enriched(enrich(payments, self.history.lookups))
        return scored.select(*payments.columns, "fraud_score")

    def score_enriched(self, enriched: DataFrame) -> DataFrame:
        """Add ``fraud_score`` to payments that are already joined with the history.

        The weights are applied as a column expression to avoid building a vector per row.
        """
        margin = self.intercept + sum(self._log_odds().values())
        return enriched.withColumn("fraud_score", 1 / (1 + F.exp(-margin)))

    def explain(self, payments: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Rank the nonzero feature contributions of each payment scoring at least ``min_score``.

        A payment's ``log_odds`` contributions plus the intercept sum to the logit of its score.
        Requires an ``event_time`` column.
        """
        contributions = (
            F.struct(log_odds.alias("log_odds"), F.lit(name).alias("reason"))
            for name, log_odds in self._log_odds().items()
        )
        sorted_contributions = F.sort_array(F.array(*contributions), asc=False)
        reasons = F.filter(sorted_contributions, lambda x: x["log_odds"] != 0)
        scored = self.score_enriched(enrich(payments, self.history.lookups))
        exploded = scored.filter(F.col("fraud_score") >= min_score).select(
            "transaction_id",
            "fraud_score",
            F.posexplode(reasons).alias("index", "part"),
        )
        rank = (F.col("index") + 1).alias("reason_rank")
        return exploded.select(
            "transaction_id", "fraud_score", rank, "part.reason", "part.log_odds"
        )

    def _log_odds(self) -> dict[str, Column]:
        weights = self.weights()
        return {name: weights[name] * value for name, value in self.inputs.items()}


def _fit(examples: DataFrame, num_features: int) -> dict:
    """Fit a logistic regression and return its intercept and coefficients.

    If either class is missing, fall back to an intercept-only model that predicts the
    Laplace-smoothed fraud rate.
    """
    fraud_count, genuine_count = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (fraud_count and genuine_count):
        log.warning(
            "%d frauds and %d genuine payments are too few to learn from",
            fraud_count,
            genuine_count,
        )
        log_odds = math.log((fraud_count + 1) / (genuine_count + 1))
        return {"intercept": log_odds, "coefficients": [0.0] * num_features}
    estimator = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4)
    model = estimator.fit(examples.withColumn("features", array_to_vector("inputs")))
    return {
        "intercept": model.intercept,
        "coefficients": model.coefficients.toArray().tolist(),
    }
