"""Train, save and evaluate Spark ML models on DataFrames with a ``features`` array column."""

import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import clamp
from quoteloom.scratch import materialize

log = logging.getLogger(__name__)

# Regularization strength, expressed as a number of pseudo-examples. It stabilizes the fit on small
# datasets or collinear features, and its effect decreases as the training set grows.
_PRIOR_EXAMPLES = 10

_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class Forecast:
    """Test set predictions and their evaluation metrics."""

    rows: DataFrame
    quality: dict[str, float | None]


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array to the vector type that Spark ML expects."""
    return df.withColumn("features", array_to_vector(F.col("features")))


def fit_and_save(estimator: Estimator, train_df: DataFrame, path: str) -> Model | None:
    """Fit a linear model, save it to ``path`` and reload it; return None if there is no data.

    ``path`` must not exist yet, so that a failed fit can never overwrite a model in use.
    """
    num_examples = train_df.count()
    if not num_examples:
        log.warning(
            "no training rows for the model at %s; falling back to the baseline", path
        )
        return None
    model = estimator.setRegParam(_PRIOR_EXAMPLES / num_examples).fit(
        with_feature_vector(train_df)
    )
    model.save(path)
    return type(model).load(path)


def predict_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    output_col: str,
    model_path: str,
) -> Forecast:
    """Fit a logistic regression on boolean ``label_col``; add its probability as ``output_col``."""
    estimator = LogisticRegression(family="binomial")
    labelled = train_df.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    if model := fit_and_save(estimator, labelled, model_path):
        probability = vector_to_array(F.col("probability"))[1]
        scored = model.transform(with_feature_vector(test_df)).withColumn(
            output_col, clamp(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
        )
    else:
        scored = test_df.withColumn(output_col, F.lit(0.5))
    scores = materialize(
        scored.select(*test_df.columns, output_col).drop("features"), "scores"
    )
    metrics = _classification_metrics(
        scores.filter(F.col(label_col).isNotNull()), label_col, output_col
    )
    log.info("held-out quality of %s: %s", output_col, metrics)
    return Forecast(scores, metrics)


def _classification_metrics(
    df: DataFrame, label_col: str, prob_col: str
) -> dict[str, float | None]:
    true_class_prob = F.when(F.col(label_col), F.col(prob_col)).otherwise(
        1 - F.col(prob_col)
    )
    metrics = df.agg(
        F.count("*").alias("rows"),
        F.avg(-F.log(true_class_prob)).alias("log_loss"),
        F.log(F.lit(2)).alias("baseline_log_loss"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=prob_col)
    labelled = df.withColumn("label", F.col(label_col).cast("double"))
    return metrics.asDict() | {
        "roc_auc": evaluator.evaluate(labelled) if metrics.rows else None
    }
