"""Test source table corrections and their impact on features against hand-computed results."""

import pytest

from tests.builders import appointment, ts, patient, write_tables
from tests.compare import assert_same_rows
from turnout.audits.repairs import (
    RepairedSource,
    demographic_corrections,
    diagnosis_corrections,
    repair_impact,
    settled_clinic_positions,
)
from turnout.sources import Warehouse

DEMOGRAPHIC_FIELDS = ("pat_ethnicity", "pat_race", "pat_language", "pat_sex")


def position(name, site, lat):
    """Build a ``location_coords`` row at the same longitude as ``HOME_ZIP_COORDS``.

    One degree of latitude is about 69 miles.
    """
    return {"location_name": name, "site_tag": site, "lat": lat, "lng": -75.0}


HOME_ZIP_COORDS = {"zip": "19000", "lat": 40.0, "lng": -75.0}


def test_only_unambiguous_misspellings_are_corrected(spark, tmp_path):
    raw_values = [
        ("Hispanic", " White", "Englsh", "Male"),
        ("hispanic/latino ", "WHITE", "Spanish; Castilian", "m "),
        ("Hispanic: no", "White and Asian", "English (not fluent)", "Missing"),
        ("Not Hispanic", "Black", "Danish", "Female"),
        (None, "", None, ""),
    ]
    patients = [
        patient(n, **dict(zip(DEMOGRAPHIC_FIELDS, row)))
        for n, row in enumerate(raw_values)
    ]
    deleted = patient(9, pat_sex="Male", pat_delete_ind="Y")
    source = write_tables(tmp_path, patients=[*patients, patients[0], deleted])
    assert_same_rows(
        demographic_corrections(spark, source).collect(),
        [
            (0, "pat_ethnicity", "Hispanic", "Hispanic or Latino"),
            (0, "pat_race", " White", "White"),
            (0, "pat_language", "Englsh", "English"),
            (0, "pat_sex", "Male", "M"),
            (3, "pat_race", "Black", "Black or African American"),
        ],
    )
    repaired = RepairedSource(spark, {"patients": Warehouse(spark, source)["patients"]})
    assert list(repaired) == ["patients"]
    assert repaired["patients"].count() == 7
    assert demographic_corrections(spark, repaired).isEmpty()


def test_codes_are_corrected_within_their_code_set(spark, tmp_path):
    early, late = ts("2010-01-01"), ts("2015-01-01")
    diagnoses = [(1, "305.10", late), (1, "305.10 ", early), (None, "305.10", late)]
    diagnoses += [(2, "250.00, 311;V22.1", None), (3, "59400", late), (3, None, late)]
    event_codes = [
        (1, "43491", "icd9 "),
        (2, "401.1,311,300", "ICD9"),
        (3, "250,311", "ICD9"),
    ]
    event_codes += [(4, " 59400", "CPT"), (5, " 311", "LAB"), (6, None, None)]
    source = write_tables(
        tmp_path,
        diagnoses=[
            (pat_id, code, "problem", timestamp)
            for pat_id, code, timestamp in diagnoses
        ],
        event_codes=event_codes,
    )
    assert_same_rows(
        diagnosis_corrections(spark, source).collect(),
        [
            (1, "305.10", "305.1", "tobacco", "extra_zeros", 2, early),
            (2, "250.00, 311;V22.1", "311", "depression", "several_codes", 1, None),
            (2, "250.00, 311;V22.1", "V22.1", "preg", "several_codes", 1, None),
        ],
    )
    repaired = RepairedSource(spark, source)
    added = [(1, "305.1", late), (1, "305.1", early), (None, "305.1", late)]
    added += [(2, "311", None), (2, "V22.1", None)]
    assert_same_rows(
        repaired["diagnoses"].drop("diag_list").collect(), diagnoses + added
    )
    assert_same_rows(
        repaired["event_codes"].drop("codeset").collect(),
        [
            (1, "434.91"),
            (2, "300"),
            (3, "250,311"),
            (4, "59400"),
            (5, " 311"),
            (6, None),
        ],
    )


def test_conflicting_and_missing_coordinates_are_resolved_from_nearby_entries(
    spark, tmp_path
):
    names = ["North", "NORTH ", "South", "Namesake", "Unvisited"]
    conflicting = [position("North", "main", 42.0), position("north ", "Main", 40.1)]
    unchanged = [position("North", "east", 40.0), position("South", "east", 39.5)]
    unchanged += [position("Namesake", "east", 45.0), position(None, None, None)]
    unchanged += [position("Unvisited", "main", lat) for lat in (40.0, 41.0)]
    source = write_tables(
        tmp_path,
        appointments=[
            appointment(n, "2015-03-01 09:00", appt_location_id=n) for n in range(4)
        ],
        patients=[patient(1, pat_zip="19000")],
        zip_areas=[HOME_ZIP_COORDS],
        locations=list(enumerate(names)),
        location_coords=2 * conflicting + unchanged,
    )
    assert sorted(settled_clinic_positions(spark, source).collect()) == [
        ("north", 40.1, -75.0, pytest.approx(6.91, abs=0.01), 2),
        ("south", 39.5, -75.0, pytest.approx(34.55, abs=0.01), 0),
    ]
    expected = [
        position("north", "main", 40.1),
        position("south", "main", 39.5),
        *unchanged,
    ]
    coords_df = RepairedSource(spark, source)["location_coords"].select(*expected[0])
    assert_same_rows(coords_df.collect(), [tuple(entry.values()) for entry in expected])


def test_repair_impact_lists_changed_columns_per_appointment(spark, tmp_path):
    clinic_by_appt_id = {1: 1, 2: 1, 3: 2, 4: 1}
    source = write_tables(
        tmp_path,
        appointments=[
            appointment(n, "2015-03-01 09:00", patient=n, appt_location_id=clinic)
            for n, clinic in clinic_by_appt_id.items()
        ],
        patients=[
            patient(1, pat_zip="19000", pat_sex="Male", pat_language="Spansh"),
            *(patient(n, pat_zip="19000") for n in (2, 3, 4)),
        ],
        diagnoses=[(2, "43491", "problem", None), (4, "305.10", "problem", None)],
        zip_areas=[HOME_ZIP_COORDS],
        locations=[(1, "North"), (2, "South")],
        location_coords=[position("North", "main", 40.0)]
        + [position("South", "main", lat) for lat in (39.99, 35.0)],
    )
    assert_same_rows(
        repair_impact(spark, source).collect(),
        [(1, 1, 1, "language,gender"), (2, 1, 1, "stroke"), (3, 2, 1, "appt_dist")],
    )


def test_empty_tables_stay_empty_and_keep_their_schema(spark, tmp_path):
    repaired = RepairedSource(spark, write_tables(tmp_path))
    Warehouse(spark, repaired).check()
    assert all(df.isEmpty() for df in repaired.values())
