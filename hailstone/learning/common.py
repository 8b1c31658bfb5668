"""Shared ML utilities: split date, feature hashing, example aggregation and classifier helpers."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, floor, lit

from hailstone.sources.folders import ScratchFolder
from hailstone.sources.workspace import checkpoint_rows, get_shared_folder

log = logging.getLogger(__name__)

# Default train/test split: models train on trips before this date and are evaluated on the rest.
TRAINING_END = date(2023, 4, 1)
_PROBABILITY_BINS = 2000


def feature_hasher(
    numeric: Sequence[str], categorical: Sequence[str], size: int
) -> FeatureHasher:
    """Build a feature hasher, which needs no fitting pass and handles null or unseen categories."""
    return FeatureHasher(
        inputCols=[*numeric, *categorical],
        categoricalCols=list(categorical),
        numFeatures=size,
        outputCol="features",
    )


def aggregate_examples(
    df: DataFrame, group_keys: Sequence[Column | str], means: Sequence[str]
) -> DataFrame:
    """Group by `group_keys`, averaging the `means` columns and using the row count as `weight`.

    Every row still contributes, but the solver's cost depends only on the number of groups.
    """
    averages = (avg(name).alias(name) for name in means)
    return df.groupBy(*group_keys).agg(*averages, count("*").alias("weight"))


def prepare_training_set(
    examples: DataFrame, guesses: Sequence[float]
) -> tuple[DataFrame, int]:
    """Return the checkpointed examples and their total `weight`.

    If there are no examples, returns one placeholder row per label in `guesses`, so the fitted
    model always predicts their mean.
    """
    examples = checkpoint_rows(
        examples.withColumn("label", col("label").cast("double"))
    )
    if total_weight := examples.agg(F.sum("weight")).first()[0]:
        return examples, total_weight
    log.warning("nothing to learn from; the model predicts a constant")
    constant_cols = dict.fromkeys(examples.columns, lit(1))
    placeholder = examples.sparkSession.range(1).withColumns(constant_cols)
    return placeholder.withColumn("label", explode(lit(list(guesses)))), len(guesses)


def fit_classifier(
    examples: DataFrame, encoder: Transformer, prior_rows: float
) -> PipelineModel:
    """Fit a weighted logistic regression of the boolean `label` on the `encoder`'s features.

    The L2 penalty is `prior_rows` divided by the total `weight`, so it stabilises coefficients for
    rare categories and weakens as the training set grows.
    """
    examples, total_weight = prepare_training_set(examples, guesses=[0.0, 1.0])
    regression = LogisticRegression(
        weightCol="weight",
        regParam=prior_rows / total_weight,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(encoder.transform(examples))
    return PipelineModel(
        [encoder, _strip_training_summary(examples.sparkSession, model)]
    )


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted `probability` of the positive class."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(df).select(*df.columns, probability)


def area_under_roc(scored: DataFrame, label_col: str) -> float | None:
    """Compute the ROC AUC of `probability` against the boolean `label_col`; 0.5 is chance.

    Probabilities are binned to avoid sorting all rows. Returns None unless both classes are
    present.
    """
    bin_id = floor(col("probability") * _PROBABILITY_BINS)
    bins = (
        scored.groupBy(bin_id)
        .agg(count_if(label_col), count_if(~col(label_col)))
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which would be serialized into every scoring task. That
    fails once any job in the session has used an `Observation`.
    """
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/hailstone")
    try:
        model.write().session(spark).save(folder.path)
        return LogisticRegressionModel.read().session(spark).load(folder.path)
    finally:
        folder.remove()
