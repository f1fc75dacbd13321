"""Shared helpers for supervised models: feature assembly, persistence and evaluation."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from rotaledger.sources.stored import StoredTable

logger = logging.getLogger(__name__)


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the vector column `features` from SQL expressions, none of which may be null."""
    cast_exprs = ", ".join(f"CAST({feature} AS double)" for feature in features)
    return df.withColumn("features", array_to_vector(expr(f"array({cast_exprs})")))


def fit_and_save(
    estimator: Estimator, examples: DataFrame, folder: str
) -> tuple[Model, str]:
    """Fit a model, save it to a unique path and reload it, so scoring uses the persisted model."""
    model = estimator.fit(examples)
    path = f"{folder}/models/{uuid.uuid4().hex}"
    model.save(path)
    return type(model).load(path), path


def report_evaluation_metrics(
    predictions: DataFrame,
    folder: str,
    model_path: str,
    metric: str,
    model: Column,
    baseline: Column,
) -> None:
    """Write the mean model and baseline errors to `<folder>/evaluation` and log them."""
    table = StoredTable(predictions.sparkSession, f"{folder}/evaluation")
    table.write(
        predictions.agg(
            lit(model_path).alias("model_path"),
            lit(metric).alias("metric"),
            count("*").alias("row_count"),
            avg(model).alias("model_error"),
            avg(baseline).alias("baseline_error"),
        )
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("evaluation: %s", table.read().first().asDict())
