"""Test per-patient appointment ordering, counts and their audits against hand-computed results."""

from datetime import date

from tests.builders import appointment, ts, write_tables
from tests.compare import assert_same_rows
from turnout.audits.history import history_before_window, tied_last_outcomes
from turnout.plans.appointments import base_appointments
from turnout.plans.attendance import attendance_history


def test_appointments_are_numbered_newest_first(spark, tmp_path):
    appointments = [
        appointment(9, "2015-03-01 09:00"),
        *[appointment(2, "2015-03-02 09:00")] * 2,
        appointment(3, "2015-03-02 09:00"),
        appointment(1, "2015-03-02 09:01"),
        appointment(4, "2015-03-03 09:00", appt_delete_ind="Y"),
        appointment(5, "2017-01-31 00:00"),
        appointment(6, "2015-01-01 09:00", patient=2),
        appointment(7, "2015-03-05 09:00", patient=None),
        appointment(8, "2015-03-04 09:00", patient=None),
    ]
    numbered_df = base_appointments(
        spark, write_tables(tmp_path, appointments=appointments)
    )
    expected = [(1, 1, 1), (1, 3, 2), (1, 2, 3), (1, 2, 4), (1, 9, 5)]
    expected += [(2, 6, 1), (None, 7, 1), (None, 8, 2)]
    assert_same_rows(
        numbered_df.select("pat_id", "appt_id", "rownum").collect(), expected
    )


def test_previous_appointments_exclude_duplicates_and_same_day_visits(spark, tmp_path):
    appointments = [
        appointment(0, "2013-01-31 00:00"),
        *[appointment(1, "2015-03-01 09:00")] * 3,
        appointment(2, "2015-03-01 23:59", appt_reason=None),
        appointment(3, "2015-03-02 00:00"),
        appointment(4, "2015-03-02 15:00"),
        appointment(5, "2015-03-03 09:00", appt_delete_ind="Y"),
        appointment(6, "2016-03-01 09:00"),
        appointment(7, "2016-03-01 09:00", patient=2),
        appointment(8, "2016-03-01 09:00", patient=None),
    ]
    history_df = attendance_history(
        spark, write_tables(tmp_path, appointments=appointments)
    )
    columns = (
        "appt_id",
        "previous_appointments",
        "no_prev_appt",
        "appointment_within_year",
    )
    expected = [
        (1, 0, 1, 0),
        (2, 0, 1, 0),
        (3, 2, 0, 4),
        (4, 2, 0, 4),
        (6, 4, 0, 2),
        (7, 0, 1, 0),
    ]
    assert_same_rows(history_df.select(*columns).collect(), expected)


def test_reports_last_outcomes_that_depend_on_a_tiebreak(spark, tmp_path):
    visits = [
        # A tie at the day's latest timestamp, followed by two simultaneous appointments.
        (1, "01 09:00", "no_show"),
        (1, "01 09:00", "no_show"),
        (2, "01 09:00", "kept"),
        # A tie between identical outcomes.
        (4, "02 09:00", "kept"),
        (3, "02 09:00", "kept"),
        # A tie superseded by a later appointment on the same day.
        (5, "03 09:00", "kept"),
        (6, "03 09:00", "no_show"),
        (7, "03 15:00", "kept"),
        # A tie with no subsequent appointment.
        (8, "04 09:00", "cancelled"),
        (9, "04 09:00", "no_show"),
    ]
    rows = [
        appointment(n, f"2015-03-{day_time}", outcome)
        for n, day_time, outcome in visits
    ]
    ties_df = tied_last_outcomes(spark, write_tables(tmp_path, appointments=rows))
    assert ties_df.collect() == [(3, 1, ts("2015-03-01 09:00"), 2, 2, 0, 1)]


def test_returning_patients_appear_new_at_window_start(spark, tmp_path):
    visits = [
        (1, "2012-05-01", "kept"),
        (1, "2013-01-31", "kept"),
        (1, "2013-02-01", "no_show"),
        (1, "2013-02-01 15:00", "kept"),
        (1, "2013-02-02", "kept"),
        (2, "2013-02-28", "no_show"),
        (3, "2013-03-01", "kept"),
        (None, "2013-03-01", "kept"),
    ]
    rows = [
        appointment(n, time, outcome, pat_id)
        for n, (pat_id, time, outcome) in enumerate(visits)
    ]
    rows += [*rows[:3], appointment(-1, "2012-05-01", patient=2, appt_delete_ind="Y")]
    monthly_df = history_before_window(spark, write_tables(tmp_path, appointments=rows))
    expected = [
        (date(2013, 2, 1), 3, 2, 2.0, 1.0, 0.5),
        (date(2013, 3, 1), 1, 0, None, 0.0, None),
    ]
    assert_same_rows(monthly_df.collect(), expected)
