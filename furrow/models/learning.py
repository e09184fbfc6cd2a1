"""Shared helpers for training, saving, scoring and evaluating supervised models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, zeroifnull

from furrow.session import checkpoint, materialise
from furrow.sources.exports import OutputFolder
from furrow.sources.folders import exists

logger = logging.getLogger(__name__)

_PRIOR_WEIGHT = 1e-3


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the MLlib `features` vector column, replacing nulls with zeros."""
    values = [zeroifnull(col(name).cast("double")) for name in feature_cols]
    return df.withColumn("features", array_to_vector(array(*values)))


def build_training_set(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    """Return `features`, `label` and `weight` columns, checkpointed for iterative training.

    Two synthetic examples with near-zero weight, labelled 0 and 1, act as a neutral prior. They
    allow a model to be fitted on a new installation with no history or only one class.
    """
    examples = df.select(
        *feature_cols, label.cast("double").alias("label"), lit(1.0).alias("weight")
    )
    prior = df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(_PRIOR_WEIGHT).alias("weight")
    )
    combined = examples.unionByName(prior, allowMissingColumns=True)
    return checkpoint(
        with_feature_vector(combined, feature_cols).select(
            "features", "label", "weight"
        )
    )


def fit_and_publish(
    estimator: Estimator,
    training_set: DataFrame,
    outputs: OutputFolder,
    model_name: str,
) -> int:
    """Fit a model on `build_training_set` output, save it as a new version and mark it current.

    Returns the number of training examples, excluding the synthetic prior. If there are none,
    logs a warning and keeps the current model if one exists.
    """
    example_count = training_set.where(col("weight") > _PRIOR_WEIGHT).count()
    if not example_count:
        if exists(outputs.spark, outputs.path(f"{model_name}/current")):
            logger.warning(
                "No examples to train %s on; its current version stays", model_name
            )
            return 0
        logger.warning(
            "No examples to train %s on; its scores mean nothing yet", model_name
        )
    version = uuid.uuid4().hex
    estimator.fit(training_set).save(outputs.path(f"{model_name}/{version}"))
    outputs.write_text(f"{model_name}/current", version)
    return example_count


def write_quality_report(
    metrics: DataFrame, example_count: int, outputs: OutputFolder, model_name: str
) -> None:
    """Write a model's evaluation metrics and this run's training example count as JSON."""
    outputs.write_json(
        f"{model_name}_quality",
        metrics.withColumn("training_examples", lit(example_count)),
    )


def get_current_model_path(outputs: OutputFolder, model_name: str) -> str:
    """Return the path of the model's most recently published version."""
    return outputs.path(
        f"{model_name}/{outputs.read_lines(f'{model_name}/current').first().value}"
    )


def positive_probability() -> Column:
    """Return the predicted probability of the positive class (label 1)."""
    return vector_to_array(col("probability"))[1]


def evaluate_ranking(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Return one row with class counts and ROC AUC, which is null unless both classes occur."""
    # A separate filter is pushed down below the model, so unlabelled rows are never scored.
    labelled = predictions.where(col(label_col).isNotNull())
    eval_set = materialise(
        labelled.select(col(label_col).cast("double").alias("label"), score_col)
    ).dropna()
    class_counts = eval_set.agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
    auc = evaluator.evaluate(eval_set) if all(class_counts.first()) else None
    return class_counts.withColumn("area_under_roc", lit(auc).cast("double"))
