"""Feature table tests with hand-computed expected values, independent of the SQL definitions."""

import calendar
from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from tests.builders import appointment, ts, collect_by_key, patient, write_tables
from turnout import Study
from turnout.plans.appointments import LABELS, calendar_features
from turnout.plans.attendance import LAST_LABELS, RATES
from turnout.plans.features import appointment_features, upcoming_features
from turnout.plans.layout import COLUMNS, FEATURE_LEVELS
from turnout.plans.profile import patient_profile
from turnout.plans.providers import SPECIALTIES
from turnout.sources import Warehouse

STUDY = Study(start=ts("2015-01-01 12:00"), now=ts("2020-01-01"))
LOADED_AT = ts("2019-12-31")


def single_appointment(pat_id, **overrides):
    """Build a patient's only appointment, using the patient ID as the appointment ID."""
    return appointment(pat_id, "2015-03-06 09:00", patient=pat_id, **overrides)


APPOINTMENTS = [
    appointment(1, "2015-02-28 09:00", "kept", appt_provider_id=10),
    appointment(2, "2015-03-01 09:00", "no_show", appt_provider_id=10),
    appointment(3, "2015-03-01 15:00", "rescheduled", appt_provider_id=20),
    appointment(4, "2015-03-15 12:00", "cancelled", appt_provider_id=20),
    appointment(5, "2016-03-01 19:00", "unknown"),
    appointment(6, "2017-03-01 08:00", "kept", appt_provider_id=10, appt_kept_ind="1"),
    # Null visit reason.
    appointment(21, "2015-03-01 09:00", "no_show", patient=2, appt_reason=None),
    appointment(22, "2015-03-02 09:00", patient=2),
    # Duplicate rows.
    *[appointment(31, "2015-03-01 09:00", patient=3)] * 2,
    *[appointment(32, "2015-03-02 09:00", patient=3)] * 3,
    # Around a leap day.
    appointment(41, "2015-02-28 09:00", patient=4),
    appointment(42, "2015-03-01 09:00", patient=4),
    appointment(43, "2016-02-29 09:00", patient=4),
    appointment(44, "2017-02-28 09:00", patient=4),
    # Study window boundaries, plus a row treated as soft-deleted.
    appointment(51, "2015-01-01 12:00:00", patient=5),
    appointment(52, "2015-01-01 12:00:01", patient=5),
    appointment(53, "2019-01-01 11:59:59", patient=5),
    appointment(54, "2019-01-01 12:00:00", patient=5),
    appointment(55, "2016-01-01 09:00", patient=5, appt_delete_ind=None),
    *[
        single_appointment(pat_id)
        for pat_id in (60, 61, 70, 71, 72, 73, 80, 81, 82, 83)
    ],
    *[single_appointment(pat_id, appt_location_id=1) for pat_id in (90, 91, 92)],
    single_appointment(
        93, appt_location_id=1, appt_provider_id=10, appt_reason="Well, Child routine"
    ),
]
PATIENTS = [
    *[patient(pat_id) for pat_id in (1, 2, 3, 3, 4, 5, 70, 71, 72, 73, 80, 81, 82, 83)],
    patient(60, pat_delete_ind="Y"),
    patient(90, pat_zip="02100-1234", pat_income="0.00"),
    patient(91, pat_zip="02101", pat_income="20000.5"),
    patient(92, pat_zip="02100", pat_income="0.4"),
    patient(93, pat_responsible_provider_id=10, pat_date_of_birth=date(1997, 12, 31)),
]
OTHER_TABLES = {
    "providers": [(10, "Family Practice NP", "Resident", 1), (11, None, None, None)],
    "locations": [(1, "North")],
    "location_coords": [
        ("NORTH ", "main", 42.0, -71.0),
        ("North", "partner", 10.0, 10.0),
    ],
    "zip_areas": [
        ("02100", 70000.0, 42.01, -71.0),
        ("02100", 80000.0, 42.02, -71.0),
        ("02101", 10000.0, 42.01, -71.0),
        ("02101", 90000.0, 43.0, -71.0),
    ],
    "event_codes": [(1, "250.00", "ICD9"), (2, "59400", "CPT")],
    "person_links": [(pat_id, pat_id, "Y") for pat_id in (5, 70, 71, 72, 73)],
    "clinical_events": [
        (70, 1, ts("2012-12-31"), LOADED_AT),
        (71, 1, ts("2012-12-31"), LOADED_AT),
        (71, 2, ts("2012-12-31"), LOADED_AT),
        (72, 1, ts("2013-01-01 12:00"), LOADED_AT),
        (5, 2, ts("2013-01-01 06:00"), LOADED_AT),
    ],
    "diagnoses": [
        (70, "401.9", "problem", None),
        *[(pat_id, "305.1", "problem", None) for pat_id in (5, 71, 72)],
        (73, "650", "assessment", ts("2019-06-01")),
    ],
    "payers": [
        (1, "A", 1, "Commercial"),
        (2, "B", 2, "Medicaid"),
        (4, "C", 4, "Self Pay"),
    ],
    "policies": [
        (80, 1, ts("2015-03-06 00:00"), None, "N"),
        (81, 1, ts("2015-03-06 08:00"), None, "N"),
        (81, 2, ts("2014-01-01"), ts("2015-03-06 00:00"), "N"),
        (82, 2, ts("2014-01-01"), None, "n"),
        (82, 1, ts("2014-06-01"), ts("2014-07-01"), "N"),
        (82, 4, ts("2015-01-01"), None, "N"),
        (83, 2, ts("2014-01-01"), None, "N"),
        (83, 1, ts("2014-01-01"), None, "N"),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    return write_tables(
        data_dir, appointments=APPOINTMENTS, patients=PATIENTS, **OTHER_TABLES
    )


@pytest.fixture(scope="module")
def values(spark, source):
    """Return a function that selects columns from an appointment's rows as sorted tuples."""
    rows_by_appt = defaultdict(list)
    for row in appointment_features(spark, source, STUDY, keep_keys=True).collect():
        rows_by_appt[row.appt_id].append(row)
    return lambda appt_id, *columns: sorted(
        tuple(row[c] for c in columns) for row in rows_by_appt[appt_id]
    )


@pytest.mark.parametrize(
    (
        "appt_id",
        "labels",
        "last_labels",
        "recency",
        "in_year",
        "met_before",
        "rate_bands",
    ),
    [
        (1, (1, 0, 0, 0), (0, 0, 0, 0), None, 0, 0, (4, 4, 4, 4)),
        (2, (0, 0, 0, 1), (1, 0, 0, 0), 1, 1, 1, (4, 4, 4, 4)),
        (3, (0, 1, 0, 0), (0, 0, 0, 0), 1, 1, 0, (4, 4, 4, 4)),
        (4, (0, 0, 1, 0), (0, 1, 0, 0), 2, 2, 1, (3, 3, 1, 3)),
        (5, (0, 0, 0, 0), (0, 0, 1, 0), 3, 1, 0, (3, 3, 3, 3)),
        (6, (1, 0, 0, 0), (0, 0, 0, 0), 3, 0, 1, (2, 2, 2, 2)),
    ],
)
def test_history_features(
    values, appt_id, labels, last_labels, recency, in_year, met_before, rate_bands
):
    assert values(appt_id, *LABELS) == [labels]
    assert values(appt_id, *LAST_LABELS) == [last_labels]
    assert values(appt_id, "days_last_appointment", "appt_within_year") == [
        (recency, in_year)
    ]
    assert values(appt_id, "first_appt_w_prov") == [(met_before,)]
    assert values(appt_id, *RATES) == [rate_bands]


def test_null_reason_appointment_is_excluded_but_counts_as_history(values):
    assert values(21) == []
    assert values(22, "last_appt_no_show", "days_last_appointment") == [(1, 1)]


def test_deduplicates_only_rows_with_identical_features(values):
    assert values(31, "last_appt_kept") == [(0,)]
    assert values(32, "last_appt_kept", "appt_within_year") == [(0, 2), (1, 2)]


def test_one_year_lookback_handles_leap_day(values):
    assert values(43, "appt_within_year") == values(44, "appt_within_year") == [(1,)]


def test_excludes_window_boundaries_deleted_rows_and_unknown_patients(values):
    assert [appt_id for appt_id in (51, 52, 53, 54, 55, 60, 61) if values(appt_id)] == [
        52,
        53,
    ]


def test_calendar_features(values):
    assert values(2, "weekday_1", "weekend", "time_of_day") == [(1, 0, "Morning")]
    assert values(70, "weekday_5", "weekend", "days_made_in_advance") == [(0, 1, 2)]
    assert [values(appt_id, "time_of_day")[0][0] for appt_id in (3, 4, 5)] == [
        "Late noon",
        "Noon",
        "Evening",
    ]


def test_week_can_start_on_monday(spark, source):
    study = replace(STUDY, first_weekday=calendar.MONDAY)
    rows = collect_by_key(calendar_features(spark, source, study), "appt_id")
    sunday, friday = rows[2], rows[70]
    assert (sunday.weekday_1, sunday.weekend, friday.weekday_5, friday.weekend) == (
        0,
        1,
        1,
        0,
    )


def test_events_count_only_before_cutoff_and_with_a_charted_condition(values):
    assert [values(appt_id, "diabetes") for appt_id in (70, 71, 72)] == [
        [(0,)],
        [(1,)],
        [(0,)],
    ]


def test_pregnancy_diagnosis_counts_regardless_of_date(values):
    assert [values(appt_id, "preg") for appt_id in (71, 73)] == [[(0,)], [(1,)]]


def test_pregnancy_event_meets_cutoff_and_lookback_only_on_first_study_day(values):
    assert [values(appt_id, "preg") for appt_id in (52, 53)] == [[(1,)], [(0,)]]


def test_insurance_uses_latest_policy_active_at_midnight(values):
    assert [values(appt_id, "insurance")[0][0] for appt_id in (80, 81, 82, 83, 70)] == [
        1,
        0,
        2,
        1,
        0,
    ]


def test_conflicting_zip_rows_add_a_row_only_if_a_band_differs(values):
    assert values(90, "appt_dist", "income") == [(1, 3)]
    assert values(91, "appt_dist", "income") == [(1, 2), (2, 2)]
    assert values(92, "appt_dist", "income") == [(1, None)]


def test_provider_reason_and_age_features(values):
    assert values(93, "prov_fam_prac", "prov_dent", "appt_prov_usual_loc") == [
        (0, 1, 1)
    ]
    assert values(93, "appt_reason_wc", "appt_reason_rout") == [(1, 1)]
    assert values(93, "appt_w_resp_prov", "pat_age", "appt_dist") == [(1, 2, 0)]


def test_unknown_provider_has_null_specialties(values):
    assert values(3, *SPECIALTIES, "appt_prov_usual_loc", "pat_age") == [
        (*[None] * 8, 0, 5)
    ]


def test_every_value_is_a_declared_level(spark, awkward_source):
    table = appointment_features(spark, awkward_source).toArrow()
    assert table.column_names == list(COLUMNS) and len(COLUMNS) == 57
    for name, levels in FEATURE_LEVELS.items():
        assert set(table[name].to_pylist()) <= set(levels), name


def test_profile_has_one_row_per_patient_despite_conflicting_zip_rows(spark, source):
    profiles = collect_by_key(patient_profile(spark, source, STUDY), "pat_id")
    assert set(profiles) == {row["pat_id"] for row in PATIENTS} - {60}
    imputed, missing_zip = profiles[90], profiles[71]
    assert (imputed.income, imputed.pat_lat, imputed.n_zip_versions) == (3, 42.02, 2)
    assert (missing_zip.income, missing_zip.pat_lat, missing_zip.n_zip_versions) == (
        None,
        None,
        0,
    )
    assert (missing_zip.diabetes, missing_zip.preg_date) == (1, ts("2012-12-31"))


def test_upcoming_features_use_only_finalized_history(spark, tmp_path):
    appointments = [
        appointment(1, "2019-10-01 09:00", "kept"),
        appointment(2, "2019-11-01 09:00", "kept"),
        appointment(3, "2019-12-15 09:00", "no_show"),
        appointment(4, "2020-01-10 09:00", "no_show", appt_provider_id=10),
        appointment(5, "2020-01-20 09:00", "no_show", appt_provider_id=10),
    ]
    source = write_tables(tmp_path, appointments=appointments, patients=[patient(1)])
    bookings = collect_by_key(
        upcoming_features(Warehouse(spark, source), STUDY), "appt_id"
    )
    assert set(bookings) == {4, 5}
    for row in bookings.values():
        assert (row.last_appt_kept, row.no_show_perc, row.first_appt_w_prov) == (
            1,
            1,
            0,
        )
