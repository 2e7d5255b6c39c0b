"""Shared model utilities: the holdout period, classifier training and result persistence."""

import calendar
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.scratch import materialize
from tillbook.sources.store import Draft, Store, Version

log = logging.getLogger(__name__)

# Artifact names in a model's store. `QUALITY` is a key in the version's `notes`.
MODEL = "model"
PREDICTIONS = "predictions"
QUALITY = "quality"

HELD_OUT_MONTHS = 3


def months_after(day: date, months: int) -> date:
    """Add `months`, which may be negative, to `day`. Month-end dates map to month-end dates."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    is_month_end = day.day == calendar.monthrange(day.year, day.month)[1]
    return date(year, month + 1, last_day if is_month_end else min(day.day, last_day))


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into a feature vector column for Spark ML estimators."""
    return array_to_vector(
        F.array(*(F.expr(feature).cast("double") for feature in features))
    )


def save_model(draft: Draft, model: MLWritable) -> None:
    """Save a fitted model to the draft version."""
    model.save(draft.reserve(MODEL, StructType()))


def model_path(version: Version) -> str:
    """Return the path of a version's fitted model."""
    return version.paths(MODEL)[0]


def report_quality(draft: Draft, metrics: Mapping[str, float | None]) -> None:
    """Log a model's evaluation metrics and record them in the draft's notes."""
    draft.notes[QUALITY] = dict(metrics)
    log.info("Model quality: %s", draft.notes[QUALITY])


def train_and_evaluate(
    store: Store,
    training: DataFrame,
    held_out: DataFrame,
    features: Sequence[str],
    label: str,
) -> DataFrame:
    """Fit a logistic regression, and return the held-out rows with their `probability`.

    Publishes the model, the predictions, and their metrics against the binary `label` column.
    """
    model = _fit_logistic(training, features, label)
    with store.publish() as draft:
        save_model(draft, model)
        draft.notes["features"] = list(features)
        draft.replace(
            PREDICTIONS,
            held_out.withColumn("probability", probability(model, features)),
        )
        report_quality(draft, _evaluate_ranking(draft.read(PREDICTIONS), label))
    return draft.read(PREDICTIONS)


def probability(model: LogisticRegressionModel, features: Sequence[str]) -> Column:
    """Return the prediction as a column expression, to avoid shipping the model to executors."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        F.expr(feature) * weight
        for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def _fit_logistic(
    df: DataFrame, features: Sequence[str], label: str
) -> LogisticRegressionModel:
    """Fit on all rows, materializing them first because the optimizer makes many passes."""
    feature_names = [f"feature_{i}" for i in range(len(features))]
    training = materialize(
        df.selectExpr(*features, label).toDF(*feature_names, "label"), "examples"
    )
    examples = training.select(feature_vector(feature_names), "label", F.lit(1.0))
    # One low-weight example per class makes the model predict 0.5 if there is no training data.
    prior = df.sparkSession.range(2, numPartitions=1).select(
        feature_vector(["0"] * len(features)), "id", F.lit(0.01)
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-4
    )
    return estimator.fit(examples.union(prior).toDF("features", "label", "weight"))


def _evaluate_ranking(predictions: DataFrame, label: str) -> dict:
    row_count, observed, predicted = predictions.agg(
        F.count("*"), F.avg(label), F.avg("probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label
    )
    return {
        "rows": row_count,
        "area_under_roc": (
            evaluator.evaluate(predictions) if row_count and 0 < observed < 1 else None
        ),
        "observed_rate": observed,
        "predicted_rate": predicted,
    }
