"""Model registry. Each training run saves a new version with its evaluation metrics."""

import json
import logging
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hailstone.sources.folders import Folder

log = logging.getLogger(__name__)

# Written last as a commit marker: a version without this file is incomplete.
_METRICS_FILE = "evaluation.json"


class EvaluationResult(NamedTuple):
    """Predictions and evaluation metrics for a holdout period."""

    rows: DataFrame
    figures: dict[str, float | None]


def report_evaluation(
    model_name: str, predictions: DataFrame, **metrics: float | None
) -> EvaluationResult:
    """Log the metrics and return them with the predictions."""
    log.info("%s: %s", model_name, metrics)
    return EvaluationResult(predictions, metrics)


def save_model(
    model: PipelineModel, model_dir: str, evaluation: EvaluationResult
) -> None:
    """Save a new version in `model_dir`, keeping older ones for jobs still scoring with them."""
    version_dir = f"{model_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    model.save(version_dir)
    metrics_json = json.dumps(evaluation.figures)
    Folder(evaluation.rows.sparkSession, version_dir).write_new_file(
        _METRICS_FILE, metrics_json
    )


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest complete model version from `model_dir`."""
    metrics_files = Folder(spark, model_dir).find(f"*/{_METRICS_FILE}")
    if not metrics_files:
        raise FileNotFoundError(f"no model in {model_dir}")
    return PipelineModel.load(
        f"{model_dir}/{metrics_files[-1].removesuffix(f'/{_METRICS_FILE}')}"
    )
