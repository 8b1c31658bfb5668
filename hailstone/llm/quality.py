"""A quality classifier: regularised quadratic discriminant analysis (Friedman, JASA 1989)."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from hailstone.llm.arrays import to_matrix
from hailstone.llm.rows import bounded_sample
from hailstone.llm.text_statistics import STATISTICS, text_statistics
from hailstone.sources.workspace import scratch_scope, materialize

MAX_TRAINING_LABELS = 200_000
FOLDS = 5
# Standard deviation floor, so a constant training feature cannot make the covariance singular.
_MIN_SPREAD = 0.01


@dataclass(frozen=True)
class Shrinkage:
    """Regularisation parameters. Each class covariance is shrunk towards the pooled covariance by
    `pooling`, then towards the diagonal of overall feature variances by `ridge`.
    """

    pooling: float
    ridge: float

    def __post_init__(self):
        if not (0 <= self.pooling <= 1 and 0 < self.ridge <= 1):
            raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1]")


# Strongest regularisation first, so it wins ties when there are too few labels to choose.
SHRINKAGE_GRID = tuple(
    starmap(Shrinkage, product((0.9, 0.75, 0.5, 0.25, 0), (0.3, 0.1, 0.03, 0.01)))
)


@dataclass(frozen=True)
class ClassDensity:
    """The Gaussian distribution of one class, with its covariance stored as a Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the joint log density of the class and each row, up to a shared constant."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        squared_mahalanobis = (whitened**2).sum(axis=0)
        return (
            self.log_prior
            - np.log(self.cholesky.diagonal()).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity
    shrinkage: Shrinkage

    def posterior(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of features."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good quality, using the full text as the only input.

        Null text is scored as an empty string.
        """

        @arrow_udf("double")
        def posterior(features: pa.Array) -> pa.Array:
            return pa.array(self.posterior(to_matrix(features)))

        return posterior(text_statistics(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    shrinkage_grid: Sequence[Shrinkage] = SHRINKAGE_GRID,
    max_labels: int = MAX_TRAINING_LABELS,
) -> QualityModel:
    """Fit a model on the `docs` that `labels` (`doc_id`, `quality`) marks as 1 (good) or 0 (poor).

    At most `max_labels` labels are sampled, then broadcast to avoid shuffling the text. The entry
    of `shrinkage_grid` with the lowest cross-validated squared error is used, with ties going to
    the first. Duplicate texts are assigned to the same fold to prevent leakage.

    Other label values, including null, are ignored, and duplicate rows each count. A class with no
    examples uses the other's distribution, so only the priors affect the score. With no examples
    at all, every score is 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled_labels = broadcast(bounded_sample(valid_labels, "doc_id", max_labels))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features_df = labelled_docs.select(
        pmod(xxhash64("text"), lit(FOLDS)).alias("fold"),
        "quality",
        text_statistics(col("text")).alias("statistics"),
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(features_df)
        moments = _class_moments(examples)
        errors = _validation_errors(examples, moments, shrinkage_grid)
    # Round the errors, since differences below 1% of one misclassification are not meaningful.
    return _build_model(moments.sum(axis=0), shrinkage_grid[errors.round(2).argmin()])


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Score each row's `text` independently and return those with at least `min_score`, unchanged."""
    return docs.filter(model.score(docs["text"]) >= min_score)


def _build_model(moments: np.ndarray, shrinkage: Shrinkage) -> QualityModel:
    pooling = shrinkage.pooling
    ridge = shrinkage.ridge
    total_count, overall_mean, overall_cov = _summarise_moments(moments.sum(axis=0))
    summaries = [_summarise_moments(class_moments) for class_moments in moments]
    pooled_cov = sum(count * covariance for count, _, covariance in summaries) / max(
        total_count, 1
    )
    ridge_target = np.diag(overall_cov.diagonal() + _MIN_SPREAD**2)

    def build_density(
        count: float, mean: np.ndarray, covariance: np.ndarray
    ) -> ClassDensity:
        if not count:
            mean, covariance = overall_mean, pooled_cov
        shrunk_cov = (1 - ridge) * (
            (1 - pooling) * covariance + pooling * pooled_cov
        ) + ridge * ridge_target
        return ClassDensity(
            np.log((count + 1) / (total_count + 2)),
            mean,
            np.linalg.cholesky(shrunk_cov),
        )

    return QualityModel(*(build_density(*summary) for summary in summaries), shrinkage)


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum outer(x, x) per fold and class, where x is an example's features with a leading 1."""
    shape = FOLDS, 2, len(STATISTICS) + 1, len(STATISTICS) + 1

    def accumulate_moments(
        sums: np.ndarray, fold: int, label: int, features: np.ndarray
    ) -> None:
        design_matrix = np.insert(features, 0, 1, axis=1)
        sums[fold, label] += design_matrix.T @ design_matrix

    return _sum_over_partitions(examples, accumulate_moments, shape)


def _validation_errors(
    examples: DataFrame, moments: np.ndarray, shrinkage_grid: Sequence[Shrinkage]
) -> np.ndarray:
    """Return the total out-of-fold squared error for each shrinkage setting."""
    training_moments = (
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(FOLDS)
    )
    models = [
        [_build_model(m, shrinkage) for shrinkage in shrinkage_grid]
        for m in training_moments
    ]

    def accumulate_errors(
        sums: np.ndarray, fold: int, label: int, features: np.ndarray
    ) -> None:
        sums += [
            ((model.posterior(features) - label) ** 2).sum() for model in models[fold]
        ]

    return _sum_over_partitions(examples, accumulate_errors, (len(shrinkage_grid),))


def _sum_over_partitions(
    examples: DataFrame, accumulate: Callable[..., None], shape: tuple[int, ...]
) -> np.ndarray:
    """Build one array per partition by calling `accumulate` per fold and class, then sum them."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            folds = batch["fold"].to_numpy()
            labels = batch["quality"].to_numpy()
            features = to_matrix(batch["statistics"])
            for fold, label in product(range(FOLDS), (0, 1)):
                accumulate(
                    sums, fold, label, features[(folds == fold) & (labels == label)]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(aggregate_partition, "cell long, value double")
    total = np.zeros(shape)
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        total.flat[cell] = value
    return total


def _summarise_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the example count, mean and covariance from a moment matrix."""
    count = moments[0, 0]
    mean_moments = moments / max(count, 1)
    mean = mean_moments[0, 1:]
    return count, mean, mean_moments[1:, 1:] - np.outer(mean, mean)
