"""Tests for feature redundancy, re-identification risk and feature importance."""

import math

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.builders import collect_by_key, create_features_df
from tests.compare import assert_same_rows, connect_duckdb
from turnout.audits.privacy import compute_reidentification_risk
from turnout.definitions import with_shared_ctes
from turnout.models import logistic
from turnout.models.importance import feature_group_importance
from turnout.plans.layout import FEATURE_GROUPS, FEATURES
from turnout.reports.redundancy import pairwise_association

pytestmark = pytest.mark.filterwarnings(
    "error::turnout.models.convergence.ConvergenceWarning"
)


def test_every_feature_is_in_one_group():
    assert sorted(
        name for group in FEATURE_GROUPS.values() for name in group
    ) == sorted(FEATURES)


def test_association_of_equivalent_independent_correlated_and_constant_features(spark):
    names = ("weekend", "income", "gender", "pain", "insurance")
    values = [(0, None, 0, 0, 0), (0, None, 1, 0, 1), (1, 3, 0, 0, 2), (1, 3, 1, 1, 3)]
    features_df = create_features_df(
        spark, [dict(zip(names, row)) for row in values] * 3
    )
    associations = {
        row[:2]: row[2:] for row in pairwise_association(features_df).collect()
    }
    assert len(associations) == 1_378
    assert associations["weekend", "income"] == (2, 2, 2, 1.0)
    assert associations["weekend", "gender"] == (2, 2, 4, 0.0)
    assert associations["gender", "pain"] == (2, 2, 3, pytest.approx(1 / math.sqrt(3)))
    assert associations["pain", "insurance"] == (2, 4, 4, pytest.approx(1.0))
    assert associations["season", "insurance"] == (1, 4, 4, None)
    assert pairwise_association(features_df.limit(0)).isEmpty()


def test_reidentification_risk_counts_patients_and_shared_conditions(spark):
    rows = [{"pat_id": 1, "pain": 1, "diabetes": 1}] * 3 + [{"pat_id": 2, "pain": 1}]
    rows += [{"pat_id": 1, "pat_age": 2, "pain": 1, "diabetes": 1}]
    rows += [{"pat_id": 3, "income": None, "preg": preg} for preg in (0, 1)]
    expected = [
        (1, 1, 1, 0, 1, 1, 0, 4, 2, 0.75, 1),
        (2, 1, 1, 0, 1, 1, 0, 1, 1, 1.0, 2),
        (1, None, 1, 0, 1, 1, 0, 2, 1, 1.0, 0),
    ]
    assert_same_rows(
        compute_reidentification_risk(create_features_df(spark, rows)).collect(),
        expected,
    )


def test_log_loss_matches_predicted_probabilities(spark, tmp_path):
    cases = [(1, 0), (1, 0), (1, 1), (None, 1), (3, 0)] * 200
    df = create_features_df(
        spark, [{"income": band, "appt_no_show": no_show} for band, no_show in cases]
    )
    label = F.col("appt_no_show")
    # Save and reload the model: a newly fitted one references the SparkSession, which cannot be
    # serialized to tasks once it has used an Observation.
    logistic.fit(df, ["income"], label, n_classes=2).save(str(tmp_path / "model"))
    model = LogisticRegressionModel.load(str(tmp_path / "model"))
    scored_df = model.transform(
        df.distinct().select("*", logistic._one_hot_vector(["income"]))
    )
    expected_loss = -F.log(vector_to_array("probability")[label])
    losses = scored_df.select(
        logistic.log_loss(model, ["income"], label), expected_loss
    ).collect()
    assert [actual for actual, _ in losses] == pytest.approx(
        [expected for _, expected in losses]
    )


def test_history_and_lead_time_are_most_important_groups(spark, sample_source):
    rates_query = """
        SELECT count(*), avg(appt_no_show) FROM keyed_feature_rows
        GROUP BY appt_day >= DATE '2016-01-31' ORDER BY min(appt_day)
    """
    with connect_duckdb(sample_source) as connection:
        (_, train_rate), (n_test_rows, test_rate) = connection.sql(
            with_shared_ctes(rates_query)
        ).fetchall()

    importances = collect_by_key(
        feature_group_importance(spark, sample_source), "left_out"
    )
    assert {group: 53 - row.n_features for group, row in importances.items()} == {
        "none": 0,
        "distance": 1,
        "calendar": 8,
        "lead_time": 1,
        "history": 11,
        "demographics": 7,
        "conditions": 6,
        "reason": 8,
        "provider": 10,
        "insurance": 1,
    }
    assert {row.n_test_rows for row in importances.values()} == {n_test_rows}
    full_model_loss = importances["none"].log_loss
    assert full_model_loss < -test_rate * math.log(train_rate) - (
        1 - test_rate
    ) * math.log(1 - train_rate)
    assert all(
        row.loss_increase == row.log_loss - full_model_loss
        for row in importances.values()
    )
    *_, second, first = sorted(importances.values(), key=lambda row: row.loss_increase)
    assert {first.left_out, second.left_out} == {"history", "lead_time"}
    assert second.loss_increase > 0
