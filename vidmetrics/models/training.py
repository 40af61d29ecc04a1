"""Shared helpers for model training and evaluation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# L2 regularization strength, expressed as an equivalent number of training examples.
PRIOR_EXAMPLES = 1.0
REWEIGHTING_ITERATIONS = 3
# Residuals below this, about 5% on the log scale, all get the same weight.
RESIDUAL_FLOOR = 0.05


def log_count(count: Column | str) -> Column:
    """Return ln(1 + count), clamping negative counts to 0. The log scale keeps popular videos from dominating."""
    value = F.col(count) if isinstance(count, str) else count
    return F.log1p(F.when(value < 0, 0).otherwise(value))


def count_from_log(log_value: Column) -> Column:
    """Invert `log_count`, clamping to the valid counter range however far a model extrapolates."""
    return F.least(F.expm1(F.greatest(log_value, F.lit(0.0))), F.lit(2.0**63))


def abs_log_error(prediction_col: str, actual_col: str) -> Column:
    return F.abs(log_count(prediction_col) - log_count(actual_col))


def fit_median_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column | None:
    """Fit a linear median regression and return its prediction expression, or None if `examples` is empty.

    Ordinary least squares is sensitive to outliers such as viral videos. Iteratively reweighted least squares
    (IRLS) approximates least absolute deviations instead, with one pass over the examples per iteration. A ridge
    penalty limits overfitting on small training sets and shrinks as the number of examples grows.
    """
    example_count = examples.count()
    if not example_count:
        log.warning(
            "There are no examples to learn from, so the baseline stands in for the model."
        )
        return None
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    reg_param = PRIOR_EXAMPLES / example_count
    regression = LinearRegression(
        labelCol=label_col, weightCol="weight", solver="normal", regParam=reg_param
    )
    weight = F.lit(1.0)
    for _ in range(1 + REWEIGHTING_ITERATIONS):
        model = regression.fit(assembled.withColumn("weight", weight))
        terms = (
            F.col(name) * coef
            for name, coef in zip(feature_cols, model.coefficients.toArray().tolist())
        )
        prediction = sum(terms, F.lit(model.intercept))
        weight = 1 / F.greatest(
            F.abs(F.col(label_col) - prediction), F.lit(RESIDUAL_FLOOR)
        )
    return prediction


@dataclass(frozen=True)
class ModelResult:
    """Predictions with the model and baseline metrics, which are None until ground truth is available."""

    rows: DataFrame
    model: float | None
    baseline: float | None


def score(
    predictions: DataFrame,
    metric_name: str,
    model_metric: Column,
    baseline_metric: Column,
) -> ModelResult:
    """Materialize `predictions` and log the means of `model_metric` and `baseline_metric` under `metric_name`."""
    predictions, metrics = materialize_with_metrics(
        predictions, model=F.avg(model_metric), baseline=F.avg(baseline_metric)
    )
    log.info(
        "%s: %s for the model, %s for the baseline.",
        metric_name,
        metrics["model"],
        metrics["baseline"],
    )
    return ModelResult(predictions, metrics["model"], metrics["baseline"])
