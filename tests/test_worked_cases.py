"""Tests against hand-computed expected results, covering the edge cases of each job's rules."""

from datetime import date
from itertools import compress

from tests.builders import appointment, ts, write_tables
from tests.compare import assert_same_rows
from turnout.plans.appointments import reason_flags
from turnout.plans.conditions import point_in_time_conditions, recent_pregnancy
from turnout.plans.identity import identity_clusters, person_level_history
from turnout.plans.lookback import history_at_booking, provider_clinic_prior_rates
from turnout.reports.sequences import (
    no_show_persistence_by_gap,
    no_show_streaks,
    return_after_miss,
)

day = date.fromisoformat


def event(person_id, code_id, event_time):
    return person_id, code_id, event_time and ts(event_time), ts("2017-06-01")


def test_person_history_uses_direct_links_and_clusters_are_transitive(spark, tmp_path):
    links = [
        (1, 10, "Y"),
        (2, 10, "y "),
        (1, 11, "Y"),
        (2, 11, "Y"),
        (2, 12, "Y"),
        (3, 12, "Y"),
    ]
    links += [(4, 10, "N"), (4, None, "Y"), (1, None, "Y")]
    appointments = [
        *[appointment(1, "2015-03-01 09:00", "no_show", patient=1)] * 2,
        appointment(2, "2015-03-01 23:00", patient=2),
        appointment(3, "2015-03-02 00:00", patient=3),
        appointment(4, "2015-03-03 09:00", patient=2),
        appointment(5, "2015-03-04 09:00", patient=1),
        appointment(6, "2015-03-04 09:00", "no_show", patient=4),
        appointment(7, "2015-03-05 09:00", patient=4),
        appointment(8, "2015-03-05 09:00", patient=None),
    ]
    source = write_tables(tmp_path, appointments=appointments, person_links=links)
    assert_same_rows(
        person_level_history(spark, source).collect(),
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 1, 0, 1),
            (4, 3, 1, 2),
            (5, 3, 1, 2),
            (6, 0, 0, 0),
            (7, 1, 1, 0),
        ],
    )
    assert_same_rows(
        identity_clusters(spark, source).collect(), [(n, 1, 3, 3) for n in (1, 2, 3)]
    )


def test_history_at_booking(spark, tmp_path):
    appointments = [
        appointment(1, "2012-12-31 09:00", "no_show"),
        *[
            appointment(
                2, "2013-03-01 09:00", appt_create_timestamp=ts("2012-12-31 23:00")
            )
        ]
        * 2,
        appointment(
            3, "2013-03-10 09:00", appt_create_timestamp=ts("2013-03-01 18:00")
        ),
        appointment(4, "2013-03-11 09:00", appt_create_timestamp=None),
        appointment(5, "2013-03-11 09:00", "no_show", appt_delete_ind="Y"),
        appointment(6, "2013-03-20 09:00", appt_create_timestamp=ts("2013-04-01")),
    ]
    assert_same_rows(
        history_at_booking(
            spark, write_tables(tmp_path, appointments=appointments)
        ).collect(),
        [
            (2, day("2012-12-31"), 0, 0, None, None),
            (3, day("2013-03-01"), 1, 1, 1.0, 60),
            (4, day("2013-03-11"), 3, 1, 1 / 3, 1),
            (6, day("2013-03-20"), 4, 1, 0.25, 9),
        ],
    )


def test_recent_pregnancy(spark, tmp_path):
    codes = [(1, "v22.1", "ICD9"), (2, "59400", "CPT"), (3, "650", "LAB")]
    events = [event(10, 1, "2014-02-28"), event(10, 3, "2015-01-01")]
    events.append(event(20, 2, "2014-02-28 00:01"))
    visits = [
        ("2014-02-28", 1),
        ("2014-03-01", 1),
        ("2016-02-27", 1),
        ("2016-02-29", 1),
    ]
    visits += [("2016-02-29", 2), ("2016-03-01", 2), ("2014-03-01", 3)]
    source = write_tables(
        tmp_path,
        appointments=[
            appointment(n, f"{dt} 09:00", patient=p) for n, (dt, p) in enumerate(visits)
        ],
        person_links=[(1, 10, "Y"), (2, 10, "Y"), (2, 20, "Y"), (3, 20, "N")],
        clinical_events=events * 2,
        event_codes=codes,
    )
    midnight = ts("2014-02-28")
    after_midnight = ts("2014-02-28 00:01")
    expected = [(0, None, 0), (1, midnight, 1), (2, midnight, 1), (3, midnight, 0)]
    expected += [(4, after_midnight, 1), (5, after_midnight, 0), (6, None, 0)]
    assert_same_rows(recent_pregnancy(spark, source).collect(), expected)


def test_point_in_time_conditions(spark, tmp_path):
    source = write_tables(
        tmp_path,
        appointments=[appointment(n, f"2015-03-0{n} 09:00") for n in (1, 2, 3)],
        diagnoses=[
            (1, "311", "problem", ts("2015-02-28 23:59")),
            (1, "250.01", "assessment", ts("2015-03-01")),
            (1, "300", "problem", None),
            (1, "434.910", "problem", ts("2010-01-01")),
        ],
        person_links=[(1, 10, "Y")],
        clinical_events=[event(10, 1, "2015-03-02 08:00"), event(10, 2, "2010-01-01")],
        event_codes=[(1, "434.91", "icd9 "), (2, "308", "CPT")],
    )
    flags = point_in_time_conditions(spark, source)
    assert flags.columns == [
        "appt_id",
        "depression",
        "anxiety",
        "stroke",
        "pain",
        "diabetes",
    ]
    assert_same_rows(
        flags.collect(), [(1, 1, 0, 0, 0, 0), (2, 1, 0, 0, 0, 1), (3, 1, 0, 1, 0, 1)]
    )


def test_provider_clinic_prior_rates(spark, tmp_path):
    def make_appointment(appt_id, appt_day, outcome, provider_id, clinic_id):
        overrides = {"appt_provider_id": provider_id, "appt_location_id": clinic_id}
        return appointment(
            appt_id, f"{appt_day} 09:00", outcome, patient=None, **overrides
        )

    appointments = [
        make_appointment(1, "2015-02-28", "no_show", 7, 8),
        *[make_appointment(2, "2015-03-01", "kept", 7, None)] * 2,
        make_appointment(3, "2016-02-27", "no_show", 7, 8),
        make_appointment(4, "2016-02-29", "kept", 7, None),
        make_appointment(5, "2016-02-29", "kept", None, 8),
    ]
    rates = provider_clinic_prior_rates(
        spark, write_tables(tmp_path, appointments=appointments)
    )
    expected = [(1, 0, None, 0, None), (2, 1, 1.0, 0, None), (3, 2, 0.5, 1, 1.0)]
    assert_same_rows(
        rates.collect(), [*expected, (4, 2, 0.5, 0, None), (5, 0, None, 1, 1.0)]
    )


def test_no_show_persistence_by_gap(spark, tmp_path):
    visits = [
        (1, "2014-01-01", "no_show"),
        (1, "2014-01-02", "no_show"),
        (1, "2014-01-02", "kept"),
        (2, "2014-01-01", "no_show"),
        (2, "2014-01-02", "no_show"),
        (3, "2014-01-01", "kept"),
        (3, "2014-01-15", "kept"),
        (3, "2015-01-15", "no_show"),
        (4, "2014-01-01", "kept"),
        (4, "2014-01-16", "kept"),
    ]
    rows = [
        appointment(n, f"{dt} 09:00", outcome, pat_id)
        for n, (pat_id, dt, outcome) in enumerate(visits)
    ]
    pairs = no_show_persistence_by_gap(
        spark, write_tables(tmp_path, appointments=rows + rows[:1])
    )
    expected = [
        (1, 1, 3, 2 / 3, 2, 0.75),
        (2, 0, 1, 0.0, 1, 0.0),
        (3, 0, 2, 0.5, 2, 0.5),
    ]
    assert_same_rows(pairs.collect(), [*expected, (4, 0, 1, 1.0, 1, 1.0)])


def test_no_show_streaks(spark, tmp_path):
    appointments = [
        appointment(9, "2013-03-01 09:00", "no_show"),
        appointment(1, "2015-03-01 09:00", "no_show"),
        appointment(2, "2015-03-01 09:00", "unknown"),
        *[appointment(3, "2015-03-01 09:00", "no_show")] * 2,
        appointment(4, "2015-03-02 09:00", "cancelled"),
        *(appointment(n, f"2015-03-0{n} 09:00", "no_show") for n in (5, 6, 7)),
        appointment(8, "2017-01-31 00:00", "kept"),
    ]
    assert_same_rows(
        no_show_streaks(
            spark, write_tables(tmp_path, appointments=appointments)
        ).collect(),
        [
            (1, 9, day("2013-03-01"), day("2015-03-01"), 2, 0),
            (1, 5, day("2015-03-05"), day("2015-03-07"), 3, 1),
        ],
    )


def test_return_after_miss(spark, tmp_path):
    appointments = [
        *[appointment(1, "2015-03-01 09:00", "no_show", appt_provider_id=7)] * 2,
        appointment(2, "2015-03-01 15:00", "kept"),
        appointment(4, "2015-03-02 09:00", "kept", appt_provider_id=8),
        appointment(3, "2015-03-02 09:00", "kept", appt_provider_id=7),
        appointment(5, "2017-01-30 09:00", "cancelled"),
        appointment(6, "2017-02-01 09:00", "kept", appt_delete_ind="Y"),
        appointment(7, "2017-02-09 09:00", "kept"),
        appointment(8, "2015-03-01 09:00", "rescheduled", patient=2),
        appointment(9, "2015-03-02 09:00", "unknown", patient=2),
    ]
    assert_same_rows(
        return_after_miss(
            spark, write_tables(tmp_path, appointments=appointments)
        ).collect(),
        [
            (1, "no_show", 3, 1, 1),
            (5, "cancelled", 7, 10, 0),
            (8, "rescheduled", None, None, None),
        ],
    )


def test_reason_flags(spark, tmp_path):
    expected = {
        "D-exam": {"dental"},
        " D exam": set(),
        "accidental": {"dental"},
        "Dén": set(),
        "bh-  ": {"bh"},
        "BH, ": {"bh"},
        "BH": set(),
        "BH-intake": set(),
        "an OV, today": {"off_visit"},
        "OV today": set(),
        "Office  Visit": set(),
        "Established, Patient\nroutine": {"est_pat", "rout"},
        "established clinic": {"est_clin"},
        "New Patient, newcomer": {"new_pat", "wc"},
        "": set(),
    }
    reasons = [*expected, None]
    rows = [
        appointment(n, "2015-03-01 09:00", appt_reason=text)
        for n, text in enumerate(reasons)
    ]
    flags = reason_flags(spark, write_tables(tmp_path, appointments=rows))
    flag_names = [name.removeprefix("appt_reason_") for name in flags.columns[1:]]
    actual = {
        reasons[n]: set(compress(flag_names, values)) for n, *values in flags.collect()
    }
    assert actual == expected
