"""Logistic regression on the categorical columns of the feature table."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.models.likelihood import fit_weights, materialize_examples
from turnout.operators.skew import repartition_by_row_count
from turnout.plans.layout import FEATURE_LEVELS
from turnout.sources.scratch import release

# The ridge penalty, relative to the summed log-likelihood. It stabilises the coefficients of rare
# levels for a small practice, and has less effect as the row count grows.
_PENALTY = 200.0
_TOLERANCE = 1e-6
_MAX_STEPS = 500


def fit(
    rows: DataFrame, features: Sequence[str], label: Column, n_classes: int
) -> LogisticRegressionModel:
    """Fit a classifier for a label, 0 to ``n_classes - 1``, on stored rows of the feature table.

    One pseudo-observation is added per class, so a class missing from the data is still modelled
    as rare. Issues a ``ConvergenceWarning`` if the fit does not converge within the step limit.
    """
    [model] = fit_models(rows, [features], label, n_classes)
    return model


def fit_models(
    rows: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    label: Column,
    n_classes: int,
) -> list[LogisticRegressionModel]:
    """``fit`` one model per feature set. The input is read once, and all models share each pass.

    Passes scan stored bitmaps (one bit per row and indicator), so nothing has to fit in the
    executors' cache.
    """
    features = list(
        dict.fromkeys(name for feature_set in feature_sets for name in feature_set)
    )
    indices = {
        condition: i for i, condition in enumerate(indicator_conditions(features))
    }
    subsets = [
        [indices[condition] for condition in indicator_conditions(feature_set)]
        for feature_set in feature_sets
    ]
    blocks = materialize_examples(rows, list(indices), label, n_classes)
    fitted_weights = fit_weights(
        blocks, len(indices), n_classes, subsets, _PENALTY, _TOLERANCE, _MAX_STEPS
    )
    release(blocks)
    return [
        _to_spark_model(rows.sparkSession, weights, n_classes)
        for weights in fitted_weights
    ]


def predict(
    model: LogisticRegressionModel,
    rows: DataFrame,
    features: Sequence[str],
    keep_cols: Sequence[str],
    classes: Sequence[str],
    n_rows: int = 0,
) -> DataFrame:
    """Return one row per appointment with ``keep_cols`` and a ``p_<class>`` column per class.

    Probabilities are averaged for appointments with multiple feature rows. Scoring uses column
    arithmetic on the coefficients, which avoids building vectors and shipping the model and its
    training summary to the executors.

    Args:
        n_rows: Approximate row count, if known. Only used to choose the number of partitions.
    """
    logits = [
        _linear_predictor(intercept, weights.tolist())
        for intercept, weights in zip(
            model.interceptVector, model.coefficientMatrix.toArray(), strict=True
        )
    ]
    # A binary model has a logit only for the second class; the first is fixed at 0.
    logits = [F.lit(0.0)] * (len(classes) - len(logits)) + logits
    exp_logits = {
        f"p_{name}": F.exp(logit) for name, logit in zip(classes, logits, strict=True)
    }
    sum_exp = sum(map(F.col, exp_logits))
    mean_probs = [F.avg(F.col(name) / sum_exp).alias(name) for name in exp_logits]
    scored = rows.withColumn("held", _active_indicator_indices(features)).withColumns(
        exp_logits
    )
    partitioned = repartition_by_row_count(
        scored.select("appt_id", *keep_cols, *exp_logits), "appt_id", n_rows
    )
    return partitioned.groupBy("appt_id", *keep_cols).agg(*mean_probs)


def log_loss(
    model: LogisticRegressionModel, features: Sequence[str], label: Column
) -> Column:
    """Return a binary model's per-row log loss, using the natural logarithm."""
    weights = dict(
        zip(
            indicator_conditions(features),
            model.coefficients.toArray().tolist(),
            strict=True,
        )
    )

    def build_weight_expr(name: str) -> str:
        cases = " ".join(
            f"WHEN {condition} THEN {weights[condition]!r}D"
            for condition in indicator_conditions([name])
        )
        return f"CASE {cases} ELSE 0D END"

    log_odds = F.expr(" + ".join(map(build_weight_expr, features))) + model.intercept
    return F.log1p(F.exp((1 - 2 * label) * log_odds))


def indicator_conditions(features: Sequence[str]) -> list[str]:
    """Return the SQL condition for each coefficient. A feature's first level is the baseline.

    Levels are declared rather than learned, so encoding needs no pass over the data and a saved
    model stays compatible with later tables.
    """
    return [
        f"{name} IS NULL" if level is None else f"{name} <=> {level!r}"
        for name in features
        for level in FEATURE_LEVELS[name][1:]
    ]


def _to_spark_model(
    spark: SparkSession, weights: np.ndarray, n_classes: int
) -> LogisticRegressionModel:
    """Wrap the weights in a Spark ML model that can be saved, loaded and used like any other.

    Spark only creates these models by fitting, so run a dummy fit with both the lower and upper
    bounds set to the weights.
    """
    intercepts = Vectors.dense(weights[0])
    coefficients = Matrices.dense(
        weights.shape[1], len(weights) - 1, weights[1:].ravel()
    )
    estimator = LogisticRegression(
        maxIter=0,
        lowerBoundsOnIntercepts=intercepts,
        upperBoundsOnIntercepts=intercepts,
        lowerBoundsOnCoefficients=coefficients,
        upperBoundsOnCoefficients=coefficients,
    )
    label = F.col("id").cast("double")
    nonconstant_features = array_to_vector(F.array_repeat(label, coefficients.numCols))
    dummy_df = spark.range(n_classes, numPartitions=1)
    return estimator.fit(
        dummy_df.select(label.alias("label"), nonconstant_features.alias("features"))
    )


def _one_hot_vector(features: Sequence[str]) -> Column:
    """Build the one-hot feature vector expected by the model's ``transform``."""
    flags = F.expr(f"array({', '.join(indicator_conditions(features))})")
    return array_to_vector(flags.cast("array<double>")).alias("features")


def _active_indicator_indices(features: Sequence[str]) -> Column:
    """Return the indices of the ``indicator_conditions`` that are true for a row."""
    indices = (
        f"if({condition}, {i}, -1)"
        for i, condition in enumerate(indicator_conditions(features))
    )
    return F.filter(F.expr(f"array({', '.join(indices)})"), lambda index: index >= 0)


def _linear_predictor(intercept: float, weights: list[float]) -> Column:
    weight_array = F.lit(weights)
    return F.aggregate(
        "held", F.lit(float(intercept)), lambda acc, i: acc + weight_array[i]
    )
