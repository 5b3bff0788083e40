"""Logistic regression odds ratios for a few binary predictors of no-shows."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.encode import to_flag
from turnout.models.convergence import warn_not_converged
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import (
    calendar_columns,
    deduplicate_appointments,
    patient_appointments,
)
from turnout.plans.tallies import count_aggs
from turnout.sources import Source, Warehouse
from turnout.sources.literals import literal_dataframe
from turnout.study import DEFAULT_STUDY, Study

_TOLERANCE = 1e-12
_MAX_STEPS = 200


def no_show_odds_ratios(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate odds ratios for lead time, evening slots and prior no-shows in one logistic model.

    The ``intercept`` row holds the baseline odds: a same-day, daytime booking by a returning
    patient with no prior no-shows. The other coefficients have an L2 penalty of half their squares.
    Six binary predictors have at most 64 combinations, and the likelihood depends only on their
    counts, so Spark aggregates the counts and the fit runs on the driver without another scan.
    """
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    day = F.col("appt_day")
    first_dates = appointments.groupBy("pat_id").agg(
        F.min(day).alias("first_day"),
        F.min(F.when(F.col("appt_no_show") == 1, day)).alias("first_missed"),
    )
    calendar = calendar_columns(study)
    predictors = {
        "lead_1": calendar["days_made_in_advance"] == 1,
        "lead_2_14": calendar["days_made_in_advance"] == 2,
        "lead_over_14": calendar["days_made_in_advance"] == 3,
        "evening": calendar["time_of_day"] == "Evening",
        "no_history": F.col("first_day") == day,
        "missed_before": F.col("first_missed") < day,
    }
    deduplicated = deduplicate_appointments(
        appointments, "pat_id", "appt_at", "appt_day", "lead_days", "appt_no_show"
    )
    grouped_counts = (
        lookup_join(deduplicated, first_dates, SkewedKey(appointments, "pat_id"))
        .groupBy(
            *(to_flag(condition).alias(name) for name, condition in predictors.items())
        )
        .agg(*count_aggs())
        .orderBy(*predictors)
    )
    counts = np.array(grouped_counts.collect(), dtype=float).reshape(
        -1, len(predictors) + 2
    )
    ratios = fit_odds_ratios(counts[:, :-2], trials=counts[:, -2], events=counts[:, -1])
    terms = zip(["intercept", *predictors], ratios.tolist(), strict=True)
    return literal_dataframe(spark, terms, "term string, odds_ratio double")


def fit_odds_ratios(
    predictors: np.ndarray, trials: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Fit an L2-penalised logistic regression to grouped counts using Newton's method.

    Returns the baseline odds, then one odds ratio per predictor. If all trials have the same
    outcome, the baseline odds are 0 or infinite and every odds ratio is 1.
    """
    n_events = events.sum()
    n_non_events = (trials - events).sum()
    penalty = np.array([0.0] + [1.0] * predictors.shape[1])
    if n_events == 0 or n_non_events == 0:
        return np.where(penalty > 0, 1.0, np.inf if n_events else 0.0)

    design = np.column_stack([np.ones(len(trials)), predictors])
    coefficients = np.where(penalty > 0, 0.0, np.log(n_events / n_non_events))
    for _ in range(_MAX_STEPS):
        # Compute q directly: 1 - p would lose the precision needed near convergence.
        p, q = (1 / (1 + np.exp(sign * design @ coefficients)) for sign in (-1, 1))
        gradient = (
            design.T @ (events * q - (trials - events) * p) - penalty * coefficients
        )
        hessian = (design.T * (trials * p * q)) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        # A full step can overshoot far from the optimum, so cap the change in any log-odds at 1.
        coefficients += step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    else:
        warn_not_converged("the odds ratios", _MAX_STEPS)
    return np.exp(coefficients)
