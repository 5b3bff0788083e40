"""Tests for the few-pass logistic regression fit, compared with Spark ML on synthetic data."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tests.builders import create_features_df
from turnout.models import likelihood, logistic
from turnout.models.importance import group_importance
from turnout.plans.layout import FEATURE_LEVELS, FEATURES

pytestmark = pytest.mark.filterwarnings(
    "error::turnout.models.convergence.ConvergenceWarning"
)

VARYING_FEATURES = ["season", "income", "gender"]


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    samples = [
        {name: rng.choice(FEATURE_LEVELS[name]) for name in VARYING_FEATURES}
        for _ in range(3_001)
    ]
    for row in samples:
        row["appt_no_show"] = int(
            rng.random() < (0.7 if row["income"] is None else 0.1)
        )
        row["appt_can"] = int(rng.random() < 0.2 + 0.4 * row["gender"])
    return create_features_df(spark, samples).repartition(2)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per pass over the materialized examples."""
    calls = []

    def spy(*args, original=likelihood._total):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(likelihood, "_total", spy)
    return calls


def test_group_importance_models_share_data_passes(rows, passes):
    losses = dict(group_importance(rows, rows).select("left_out", "log_loss").collect())
    assert 2 <= len(passes) <= 12
    label = F.col("appt_no_show")
    standalone_loss = logistic.log_loss(
        logistic.fit(rows, VARYING_FEATURES, label, n_classes=2),
        VARYING_FEATURES,
        label,
    )
    assert losses["none"] == pytest.approx(
        rows.agg(F.avg(standalone_loss)).first()[0], rel=1e-4
    )
    assert losses["demographics"] > losses["none"] + 0.1


@pytest.mark.parametrize("n_classes", [2, 4])
def test_fit_converges_to_spark_ml_solution_in_few_passes(
    spark, rows, passes, n_classes
):
    # The "stroke" feature is not set in any row.
    features = [*VARYING_FEATURES, "stroke"]
    label = (F.col("appt_no_show") + 2 * F.col("appt_can")) % n_classes
    model = logistic.fit(rows, features, label, n_classes)
    assert 2 <= len(passes) <= 15

    pseudo_examples = [
        {"appt_no_show": n % 2, "appt_can": n // 2} for n in range(n_classes)
    ]
    train_df = rows.union(create_features_df(spark, pseudo_examples))
    estimator = LogisticRegression(
        regParam=200 / train_df.count(), tol=1e-13, maxIter=500
    )
    reference_model = estimator.fit(
        train_df.select(label.alias("label"), logistic._one_hot_vector(features))
    )
    for attr in ("coefficientMatrix", "interceptVector"):
        actual, expected = (
            getattr(fitted, attr).toArray() for fitted in (model, reference_model)
        )
        assert actual == pytest.approx(expected, abs=2e-5)


def test_materialized_examples_use_one_bit_per_row_and_indicator(rows):
    conditions = logistic.indicator_conditions(FEATURES)
    blocks_df = likelihood.materialize_examples(
        rows, conditions, F.col("appt_no_show"), n_classes=2
    )
    n_bits = blocks_df.agg(F.sum(F.bit_length("block"))).first()[0]
    assert n_bits == pytest.approx(3_001 * (1 + len(conditions) + 2), rel=0.01)
