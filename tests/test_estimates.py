"""Tests for jobs with no SQL definition, validated by brute force or by accuracy on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    appointment,
    ts,
    collect_by_key,
    create_df,
    patient,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from turnout.definitions import with_shared_ctes
from turnout.models import logistic, odds, segments
from turnout.models.convergence import ConvergenceWarning
from turnout.models.odds import no_show_odds_ratios, fit_odds_ratios
from turnout.models.provider_effects import PENALTY, adjusted_provider_rates
from turnout.models.risk import (
    compute_calibration,
    clinic_no_show_forecast,
    no_show_calibration,
    no_show_classifier,
    outcome_classifier,
    reminder_call_list,
)
from turnout.models.segments import attendance_segments
from turnout.plans.appointments import OUTCOMES
from turnout.plans.tallies import LABEL_RATES
from turnout.reports.clinics import approx_distinct_patients

TRAINING_VISITS_SQL = "published_visits WHERE appt_day < DATE '2016-01-31'"
HELD_OUT_VISITS_SQL = "published_visits WHERE appt_day >= DATE '2016-01-31'"

pytestmark = pytest.mark.filterwarnings(
    "error::turnout.models.convergence.ConvergenceWarning"
)


def run_query(source, sql):
    with connect_duckdb(source) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def log_loss(true_class_probs):
    return -np.log(true_class_probs).mean()


def test_approx_distinct_patients_within_five_percent(spark, sample_source):
    exact_counts_sql = """
        SELECT appt_location_id, appt_month, count(DISTINCT pat_id) FROM visits
        WHERE appt_kept = 1 AND pat_id IS NOT NULL AND appt_location_id IS NOT NULL
        GROUP BY CUBE (appt_location_id, appt_month)
    """
    expected = {row[:2]: row[2] for row in run_query(sample_source, exact_counts_sql)}
    actual = {
        row[:2]: row[2]
        for row in approx_distinct_patients(spark, sample_source).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_no_show_classifier_generalises_to_held_out_year(spark, sample_source):
    result_df = no_show_classifier(spark, sample_source)
    labels_sql = with_shared_ctes(
        f"SELECT appt_id, appt_no_show FROM {HELD_OUT_VISITS_SQL}"
    )
    assert_matches_sql(result_df.drop("p_no_show"), labels_sql, sample_source)

    scored_pdf = result_df.toPandas()
    is_no_show = scored_pdf.appt_no_show.to_numpy() == 1
    risk = scored_pdf.p_no_show.to_numpy()
    [(base_rate,)] = run_query(
        sample_source, f"SELECT avg(appt_no_show) FROM {TRAINING_VISITS_SQL}"
    )
    roc_auc = (risk[is_no_show][:, None] > risk[~is_no_show]).mean()
    assert roc_auc >= 0.63
    assert risk.mean() == pytest.approx(is_no_show.mean(), abs=0.03)
    assert log_loss(np.where(is_no_show, risk, 1 - risk)) < log_loss(
        np.where(is_no_show, base_rate, 1 - base_rate)
    )


def test_calibration_bins(spark):
    predictions = [(0.0, 0), (0.04, 1), (0.05, 0), (0.96, 1), (1.0, 1)]
    bins_df = compute_calibration(
        create_df(spark, "p_no_show double, appt_no_show int", predictions)
    )
    expected = [(0, 2, 1, 0.02, 0.5), (5, 1, 0, 0.05, 0.0), (95, 2, 2, 0.98, 1.0)]
    assert_same_rows(bins_df.collect(), expected)


def test_calibration_covers_held_out_year(spark, sample_source):
    bins_pdf = no_show_calibration(spark, sample_source).toPandas()
    totals = run_query(
        sample_source, f"SELECT count(*), sum(appt_no_show) FROM {HELD_OUT_VISITS_SQL}"
    )
    assert [(bins_pdf.n_appointments.sum(), bins_pdf.n_no_show.sum())] == totals
    assert (100 * bins_pdf.predicted_rate - bins_pdf.from_percent).between(0, 5).all()
    errors = (bins_pdf.predicted_rate - bins_pdf.no_show_rate).abs()
    assert np.average(errors, weights=bins_pdf.n_appointments) < 0.04


def test_warns_when_max_iterations_reached_without_convergence(
    spark, sample_source, monkeypatch
):
    for module in (logistic, odds, segments):
        monkeypatch.setattr(module, "_MAX_STEPS", 1)
    train_df = create_df(
        spark, "gender int, missed int", [(0, 0), (1, 1), (1, 0)] * 200
    )
    with pytest.warns(ConvergenceWarning, match="regression"):
        logistic.fit(train_df, ["gender"], F.col("missed"), n_classes=2)
    with pytest.warns(ConvergenceWarning, match="odds"):
        fit_odds_ratios(
            np.array([[0.0], [1.0]]), np.array([90.0, 90.0]), np.array([9.0, 60.0])
        )
    with pytest.warns(ConvergenceWarning, match="segments"):
        attendance_segments(spark, sample_source)


def test_outcome_classifier_beats_class_prior_baseline(spark, sample_source):
    result_df = outcome_classifier(spark, sample_source)
    known_outcome_filter = "AND outcome <> 'unknown'"
    labels_sql = with_shared_ctes(
        f"SELECT appt_id, outcome FROM {HELD_OUT_VISITS_SQL} {known_outcome_filter}"
    )
    assert_matches_sql(
        result_df.select("appt_id", "outcome"), labels_sql, sample_source
    )

    scored = result_df.collect()
    class_counts_sql = f"SELECT outcome, count(*) FROM {TRAINING_VISITS_SQL} {known_outcome_filter} GROUP BY outcome"
    class_counts = dict(run_query(sample_source, class_counts_sql))
    prior_probs = [
        class_counts[row.outcome] / sum(class_counts.values()) for row in scored
    ]
    assert log_loss([row[f"p_{row.outcome}"] for row in scored]) <= 0.98 * log_loss(
        prior_probs
    )
    assert np.allclose(
        [sum(row[f"p_{name}"] for name in OUTCOMES) for row in scored], 1
    )


def test_forecast_beats_constant_rate_baseline(spark, sample_source):
    result_df = clinic_no_show_forecast(spark, sample_source)
    actuals_sql = f"""
        SELECT appt_location_id, date_trunc('week', appt_day)::DATE AS week_start,
               count(*) AS n_appointments, sum(appt_no_show)::BIGINT AS n_no_show
        FROM {HELD_OUT_VISITS_SQL} GROUP BY ALL
    """
    assert_matches_sql(
        result_df.drop("expected_no_shows"),
        with_shared_ctes(actuals_sql),
        sample_source,
    )

    weekly_pdf = result_df.toPandas()
    [(base_rate,)] = run_query(
        sample_source, f"SELECT avg(appt_no_show) FROM {TRAINING_VISITS_SQL}"
    )
    baseline_sse = (
        (weekly_pdf.n_appointments * base_rate - weekly_pdf.n_no_show) ** 2
    ).sum()
    assert (
        (weekly_pdf.expected_no_shows - weekly_pdf.n_no_show) ** 2
    ).sum() < baseline_sse
    assert weekly_pdf.expected_no_shows.sum() == pytest.approx(
        weekly_pdf.n_no_show.sum(), rel=0.15
    )


def test_no_label_leakage_with_single_class_training_data(spark, tmp_path):
    appointments = [
        *(appointment(n, "2014-03-03 09:00", patient=n) for n in (1, 2)),
        appointment(3, "2016-03-07 09:00", "kept", patient=1),
        appointment(4, "2016-03-07 09:00", "no_show", patient=2),
    ]
    source = write_tables(
        tmp_path, appointments=appointments, patients=[patient(1), patient(2)]
    )
    scored = collect_by_key(no_show_classifier(spark, source), "appt_id")
    assert 0 < scored[3].p_no_show == scored[4].p_no_show < 0.5


def test_call_list_ranks_open_bookings_with_saved_model(spark, tmp_path):
    outcome_by_patient = {n: "no_show" if n <= 5 else "kept" for n in range(1, 21)}
    history = [
        appointment(100 * n + month, f"2015-{month:02}-02 09:00", outcome, patient=n)
        for n, outcome in outcome_by_patient.items()
        for month in range(1, 13)
    ]
    bookings = [
        appointment(n, "2017-07-03 09:00", outcome, patient=n, appt_location_id=1)
        for n, outcome in {
            4: "cancelled",
            5: "no_show",
            6: "no_show",
            7: "no_show",
        }.items()
    ]
    # Patient 5 has a second booking that day, 3 is a placeholder, and 2's booking has no clinic.
    bookings += [
        appointment(8, "2017-07-03 09:30", "no_show", patient=5, appt_location_id=1),
        appointment(3, "2017-07-03 09:00", "no_show", patient=3, appt_location_id=1),
        appointment(2, "2017-07-03 09:00", "no_show", patient=2),
    ]
    patients = [patient(n) for n in outcome_by_patient]
    source = write_tables(
        tmp_path / "source", appointments=history + bookings, patients=patients
    )
    model_dir = tmp_path / "models"
    (model_dir / "99999999-half-saved" / "metadata").mkdir(parents=True)

    options = {"target": str(model_dir), "places": 2, "exclude": [3]}
    calls = collect_by_key(reminder_call_list(spark, source, **options), "place")
    assert {rank: call.appt_id for rank, call in calls.items()} == {1: 5, 2: 6}
    assert (calls[1].n_bookings, calls[2].n_bookings) == (2, 1)
    assert calls[1].appt_date == ts("2017-07-03").date()
    assert calls[1].p_no_show > 2 * calls[2].p_no_show

    saved_paths = set(model_dir.rglob("*"))
    assert (
        collect_by_key(reminder_call_list(spark, source, **options), "place") == calls
    )
    all_calls = collect_by_key(
        reminder_call_list(spark, source, target=str(model_dir)), "pat_id"
    )
    assert set(all_calls) == {3, 5, 6, 7}
    assert set(model_dir.rglob("*")) == saved_paths


@pytest.mark.usefixtures("cluster_plans")
def test_odds_ratios_maximise_penalised_likelihood(spark, awkward_source):
    features_sql = """
        SELECT
            1, ahead = 1, ahead BETWEEN 2 AND 14, ahead > 14, hour(appt_at) >= 19,
            NOT EXISTS (FROM visits WHERE pat_id = this.pat_id AND appt_day < this.appt_day),
            EXISTS (FROM visits
                    WHERE pat_id = this.pat_id AND appt_day < this.appt_day AND appt_no_show = 1),
            appt_no_show
        FROM (SELECT *, coalesce(appt_day - booked_day, 0) AS ahead FROM visits) this
        WHERE pat_id IS NOT NULL
    """
    rows = np.array(run_query(awkward_source, features_sql), dtype=float)
    design, labels = rows[:, :-1], rows[:, -1]
    ratios = dict(no_show_odds_ratios(spark, awkward_source).collect())
    terms = "intercept lead_1 lead_2_14 lead_over_14 evening no_history missed_before".split()
    coefficients = np.log([ratios[term] for term in terms])
    log_likelihood_gradient = design.T @ (
        labels - 1 / (1 + np.exp(-design @ coefficients))
    )
    assert log_likelihood_gradient == pytest.approx([0, *coefficients[1:]], abs=1e-8)


def test_odds_ratios_are_finite_under_perfect_separation():
    ratios = fit_odds_ratios(
        np.array([[0.0], [1.0]]), np.array([1e9, 1e9]), np.array([0.0, 1e9])
    )
    assert 0 < ratios[0] < 1e-6 and 1e12 < ratios[1] < np.inf


def test_odds_ratios_without_positive_labels():
    assert fit_odds_ratios(
        np.array([[1.0]]), np.array([5.0]), np.array([0.0])
    ).tolist() == [0, 1]


@pytest.mark.usefixtures("cluster_plans")
def test_provider_effects_match_dense_ridge_regression(spark, awkward_source):
    visits_sql = "SELECT pat_id, appt_provider_id, appt_no_show FROM visits"
    rows = np.array(
        [row for row in run_query(awkward_source, visits_sql) if None not in row]
    )
    patients, providers = (np.unique(rows[:, column]) for column in (0, 1))
    design = np.hstack([rows[:, [0]] == patients, rows[:, [1]] == providers]).astype(
        float
    )
    labels = rows[:, 2]
    normal_matrix = design.T @ design + PENALTY * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (labels - labels.mean()))[
        len(patients) :
    ]

    actual = collect_by_key(
        adjusted_provider_rates(spark, awkward_source), "appt_provider_id"
    )
    assert set(actual) == set(providers)
    for provider, effect in zip(providers, effects, strict=True):
        provider_labels = labels[rows[:, 1] == provider]
        expected = (
            len(provider_labels),
            provider_labels.mean(),
            labels.mean() + effect,
        )
        assert actual[provider][1:] == pytest.approx(expected, abs=1e-8)


def test_segments_converge_to_compact_clusters(spark, sample_source):
    result_df = attendance_segments(spark, sample_source)
    rates_sql = """
        SELECT pat_id, avg(appt_kept) AS kept_rate, avg(appt_can) AS can_rate,
               avg(appt_resch) AS resch_rate, avg(appt_no_show) AS no_show_rate
        FROM visits GROUP BY pat_id HAVING count(pat_id) >= 5
    """
    assert_matches_sql(
        result_df.drop("segment"), with_shared_ctes(rates_sql), sample_source
    )

    patients_pdf = result_df.toPandas()
    points = patients_pdf[list(LABEL_RATES)].to_numpy()
    labels = patients_pdf.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.99
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * total_sum_of_squares


@pytest.mark.parametrize("n_kinds", [0, 1, 4])
def test_segment_count_matches_distinct_attendance_profiles(spark, tmp_path, n_kinds):
    patient_outcomes = [*OUTCOMES[:n_kinds], *OUTCOMES[: min(n_kinds, 1)] * 50]
    appointments = [
        appointment(10 * n + day, f"2015-03-0{day} 09:00", outcome, patient=n)
        for n, outcome in enumerate(patient_outcomes)
        for day in range(1, 6)
    ]
    segments_df = attendance_segments(
        spark, write_tables(tmp_path, appointments=appointments)
    )
    assert len({row.segment for row in segments_df.collect()}) == n_kinds


def test_provider_effects_without_appointments(spark, tmp_path):
    assert adjusted_provider_rates(spark, write_tables(tmp_path)).collect() == []
