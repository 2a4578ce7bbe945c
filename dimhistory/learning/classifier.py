"""Logistic regression fitted with MLlib, stored as weights and applied as a column expression."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, floor, lit

from dimhistory.sources.store import Store
from dimhistory.workspace import materialize

logger = logging.getLogger(__name__)

# Floating-point sums vary slightly with summation order. Rounding makes reruns reproducible.
_WEIGHT_DIGITS = 4
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model. An untrained model scores every row 0.5."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label: str
    ) -> "LogisticModel":
        """Fit on the boolean ``label``. Return an untrained model unless both classes occur."""
        # Aggregate identical examples into weighted rows so each training iteration reads few rows.
        target = col(label).cast("double").alias("label")
        weighted = materialize(train_df.groupBy(*features, target).count())
        if weighted.select("label").distinct().count() < 2:
            return cls()
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(weighted)
        fitted = LogisticRegression(weightCol="count", regParam=0.01).fit(vectors)
        weights = [
            round(float(weight), _WEIGHT_DIGITS) for weight in fitted.coefficients
        ]
        return cls(
            round(fitted.intercept, _WEIGHT_DIGITS), dict(zip(features, weights))
        )

    @classmethod
    def load(cls, store: Store) -> "LogisticModel":
        return cls(**store.properties["model"])

    def save(self, store: Store) -> None:
        store.set_properties(model=asdict(self))

    def score(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


@dataclass(frozen=True)
class ClassifierMetrics:
    """Class counts and ROC AUC. The AUC is ``None`` unless both classes occur."""

    positives: int
    negatives: int
    area_under_roc: float | None


def compute_metrics(scored: DataFrame, label: str) -> ClassifierMetrics:
    """Evaluate the ``score`` column against a boolean label using a fixed-size histogram."""
    is_positive = col(label)
    score_bin = floor(col("score") * _SCORE_BINS)
    bins = scored.groupBy(score_bin).agg(count_if(is_positive), count_if(~is_positive))
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    pairs = positives * negatives
    return ClassifierMetrics(
        positives, negatives, concordant_pairs / pairs if pairs else None
    )


def report_metrics(test_df: DataFrame, label: str, store: Store) -> ClassifierMetrics:
    """Compute metrics on held-out rows, log them and store them with the model."""
    metrics = compute_metrics(test_df, label)
    store.set_properties(quality=asdict(metrics))
    logger.info("%s on held-out rows: %s", label, metrics)
    return metrics
