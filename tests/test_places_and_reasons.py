"""Tests for clinic coordinates, visit reasons and their data quality reports."""

import math

import pytest

from tests.builders import appointment, collect_by_key, create_df, patient, write_tables
from tests.compare import assert_same_rows
from turnout.audits.positions import clinic_position_check
from turnout.plans.places import clinic_coordinates, with_distance_band
from turnout.reports.vocabulary import no_show_rate_by_reason, reason_rule_gaps

MILES_PER_DEGREE = math.radians(3958.8)


def location_coords_row(name, site, lat, lng=0.0):
    return {"location_name": name, "site_tag": site, "lat": lat, "lng": lng}


def write_visits_with_reasons(data_dir, visits):
    """Write an active patient's visits plus one for a deleted patient, duplicating each visit."""
    rows = [
        appointment(appt_id, "2015-03-01 09:00", outcome, appt_reason=reason)
        for appt_id, (reason, outcome) in enumerate(visits)
    ]
    rows.append(appointment(-1, "2015-03-01 09:00", patient=2))
    patients = [patient(1), patient(2, pat_delete_ind="Y")]
    return write_tables(data_dir, appointments=2 * rows, patients=patients)


def test_clinic_coordinates_join_on_name_within_configured_site(spark, tmp_path):
    names = ["North", "South", "East", "West", "Café", None]
    source = write_tables(
        tmp_path,
        appointments=[
            appointment(n, "2015-03-01 09:00", appt_location_id=n) for n in range(7)
        ]
        * 2,
        locations=list(enumerate(names)),
        location_coords=[
            location_coords_row("NORTH ", "Main ", 1.0, 2.0),
            location_coords_row("North", "main", 1.0, 2.0),
            location_coords_row("North", "other", 9.0),
            location_coords_row("South", "other", 3.0),
            location_coords_row("South", None, 3.0),
            location_coords_row("West", "main", 4.0, 5.0),
            location_coords_row("West", "main", 6.0, None),
            location_coords_row(" East", "main", 7.0),
            location_coords_row("Cafe", "main", 7.0),
            location_coords_row(None, "main", 8.0),
        ],
    )
    expected = [(0, 1.0, 2.0), (3, 4.0, 5.0), (3, 6.0, None)]
    expected += [(location_id, None, None) for location_id in (1, 2, 4, 5, 6)]
    assert_same_rows(clinic_coordinates(spark, source).collect(), expected)


def test_clinic_positions_are_validated_against_patient_home_locations(spark, tmp_path):
    visits = [(1, 1), (1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]
    source = write_tables(
        tmp_path,
        appointments=[
            appointment(
                appt_id,
                "2015-03-01 09:00",
                patient=pat_id,
                appt_location_id=location_id,
            )
            for appt_id, (location_id, pat_id) in enumerate(visits)
        ],
        patients=[
            patient(pat_id, pat_zip=f"0000{pat_id}-1234") for pat_id in (1, 2, 3)
        ],
        zip_areas=[
            {"zip": zip_code, "lat": lat, "lng": 0.0}
            for zip_code, lat in (("00001", 1.0), ("00002", 4.0), ("00002", 60.0))
        ],
        locations=[(1, "North"), (2, "South")],
        location_coords=[
            location_coords_row("North", "main", 2.0),
            location_coords_row("north", "other", 2.0),
            location_coords_row("North", "main", -9.0),
            location_coords_row("North", "main", None),
            location_coords_row("South", "other", 0.0),
        ],
    )
    assert_same_rows(
        clinic_position_check(spark, source).collect(),
        [
            (1, 2.0, 0.0, 1, 4, MILES_PER_DEGREE, 1),
            (1, -9.0, 0.0, 1, 4, 10 * MILES_PER_DEGREE, 0),
            (2, 0.0, 0.0, 0, 2, 2.5 * MILES_PER_DEGREE, 1),
        ],
    )


def test_reasons_are_ranked_by_volume_with_null_distinct_from_empty(spark, tmp_path):
    visits = [
        ("Flu, shot", "no_show"),
        ("FLU SHOT  ", "kept"),
        ("flu shot ,", "unknown"),
    ]
    visits += [(None, "no_show"), (None, "kept"), ("", "no_show"), (", ", "no_show")]
    visits += [(" flu shot", "cancelled")]
    rates_df = no_show_rate_by_reason(
        spark, write_visits_with_reasons(tmp_path, visits)
    )
    expected = [("flu shot", 3, 1 / 3, 1), (None, 2, 0.5, 2), ("", 2, 1.0, 2)]
    assert rates_df.collect() == [*expected, (" flu shot", 1, 0.0, 4)]


def test_unclassified_reasons_are_flagged_only_with_sufficient_sample_size(
    spark, tmp_path
):
    visits = (
        [("Lab", "kept")] * 40 + [("Intake", "no_show")] * 8 + [("intake ", "kept")] * 2
    )
    visits += [("X-ray", "kept"), ("Routine", "no_show"), (None, "no_show")]
    gaps = collect_by_key(
        reason_rule_gaps(spark, write_visits_with_reasons(tmp_path, visits)), "reason"
    )
    assert {reason: row[1:] for reason, row in gaps.items()} == {
        "lab": pytest.approx((40, 0.0, 0.0, 0.0876, -1, 1), abs=1e-4),
        "intake": pytest.approx((10, 0.8, 0.4902, 0.9433, 1, 2), abs=1e-4),
        "x-ray": pytest.approx((1, 0.0, 0.0, 0.7935, 0, 3), abs=1e-4),
    }


def test_distance_bands_are_deduplicated_per_visit_keeping_min_miles(spark):
    def make_points(*miles_north):
        return [
            {"lat": miles and miles / MILES_PER_DEGREE, "lng": 0.0}
            for miles in miles_north
        ]

    cases = [
        (make_points(0), make_points(5), [(1, 5.0)]),
        (make_points(0), make_points(6.5), [(0, 6.5)]),
        (make_points(0), make_points(None), [(0, None)]),
        (make_points(0), None, [(0, None)]),
        (None, None, [(0, None)]),
        (None, make_points(5, 100), [(0, None)]),
        (make_points(0), make_points(20, 10), [(2, 10.0)]),
        (make_points(0, None), make_points(5), [(1, 5.0), (0, None)]),
        (make_points(0, 2), make_points(5, 100), [(1, 3.0), (3, 98.0)]),
    ]
    points_type = "array<struct<lat double, lng double>>"
    rows = [(n, clinics, homes) for n, (clinics, homes, _) in enumerate(cases)]
    visits_df = create_df(
        spark, f"n int, clinic_points {points_type}, home_points {points_type}", rows
    )
    expected = [
        (n, distance_no, *band)
        for n, case in enumerate(cases)
        for distance_no, band in enumerate(case[2])
    ]
    result_df = with_distance_band(visits_df).select(
        "n", "distance_no", "appt_dist", "miles"
    )
    assert_same_rows(result_df.collect(), expected)
