"""Hand-written test cases for demographic codes, condition flags and audits of unmatched values."""

from tests.builders import appointment, ts, patient, write_tables
from tests.compare import assert_same_rows
from turnout.audits.coding import condition_code_near_misses, demographic_spellings
from turnout.plans.conditions import chart_conditions, condition_code_dictionary
from turnout.plans.patients import patient_demographics

DEMOGRAPHIC_FIELDS = (
    "pat_family_size",
    "pat_ethnicity",
    "pat_race",
    "pat_language",
    "pat_sex",
)
CONDITION_FLAGS = [
    "depression",
    "preg",
    "anxiety",
    "tobacco",
    "stroke",
    "drug_dep",
    "pain",
    "diabetes",
]

FLAGGED_DIAGNOSES = {
    "296.20": (1, 0, 0, 0, 0, 0, 0, 0),
    "311": (1, 0, 0, 0, 0, 0, 0, 0),
    "v22.1": (0, 1, 0, 0, 0, 0, 0, 0),
    "650": (0, 1, 0, 0, 0, 0, 0, 0),
    "30002": (0, 0, 1, 0, 0, 0, 0, 0),
    "305.1": (0, 0, 0, 1, 0, 0, 0, 0),
    "305.1  ": (0, 0, 0, 1, 0, 0, 0, 0),
    "434.91": (0, 0, 0, 0, 1, 0, 0, 0),
    "304.00": (0, 0, 0, 0, 0, 1, 0, 0),
    "308.3": (0, 0, 0, 0, 0, 0, 1, 0),
    "250.00, 311": (0, 0, 0, 0, 0, 0, 0, 1),
}
UNFLAGGED_DIAGNOSES = [
    "305.10",
    "3051",
    "305x1",
    "434.9",
    "434.910",
    " 311",
    "59400",
    "",
    None,
]


def write_patients(folder, rows):
    """Write a patient and an appointment for each row of ``DEMOGRAPHIC_FIELDS`` values.

    Patient IDs start at 0. Duplicates and two out-of-scope patients are also written.
    """
    patients = [
        patient(n, **dict(zip(DEMOGRAPHIC_FIELDS, row))) for n, row in enumerate(rows)
    ]
    appointments = [
        appointment(n, "2015-03-01 09:00", patient=n) for n in (-1, *range(len(rows)))
    ]
    excluded_patients = [patient(-1, pat_delete_ind="Y"), patient(-2)]
    appointments.append(appointment(-2, "2012-03-01 09:00", patient=-2))
    return write_tables(
        folder, appointments=appointments, patients=2 * patients + excluded_patients
    )


def test_demographic_codes(spark, tmp_path):
    expected = {
        (1, "Hispanic or Latino", "White", "English", "M"): (1, 1, 2, 1, 1),
        (2, "hispanic/latino  ", "ASIAN", "Chinese", "m "): (2, 1, 3, 2, 1),
        (99, "Not Hispanic or Latino", "Hispanic or Latino", "Spanish", "F"): (
            2,
            1,
            4,
            3,
            0,
        ),
        (0, None, "Hispanic or Latino", "Spanish; Castilian", "Male"): (
            None,
            1,
            4,
            3,
            0,
        ),
        (-1, None, "Hispanic/Latino", "Castilian", " M"): (None, 0, 4, 4, 0),
        (1, "Hispanic", "Black or African American", " English", ""): (1, 0, 1, 4, 0),
        (1, "", "Black/African American", "Español", "U"): (1, 0, 1, 4, 0),
        (None, None, None, None, None): (None, 0, 4, 4, 0),
    }
    demographics_df = patient_demographics(
        spark, write_patients(tmp_path, list(expected))
    )
    assert demographics_df.columns == [
        "pat_id",
        "pat_family_size",
        "ethnicity",
        "race",
        "language",
        "gender",
    ]
    assert_same_rows(
        demographics_df.collect(),
        [(n, *codes) for n, codes in enumerate(expected.values())],
    )


def test_reports_miscategorised_demographic_spellings(spark, tmp_path):
    rows = [
        (1, "Hispanic", "White", "Englsh", "Male"),
        (1, "Not Hispanic or Latino", "WHITE ", "Chinese (Mandarin)", "M"),
        (1, None, " White", "Spänish", "Female"),
        (1, None, "Asia", "Danish", ""),
    ]
    expected = [
        ("ethnicity", "hispanic", 1, 0, 1),
        ("ethnicity", "not hispanic or latino", 1, 0, None),
        ("ethnicity", None, 2, 0, None),
        ("race", "white", 2, 2, None),
        ("race", " white", 1, 4, 2),
        ("race", "asia", 1, 4, None),
        ("language", "englsh", 1, 4, 1),
        ("language", "chinese (mandarin)", 1, 4, 2),
        ("language", "spänish", 1, 4, 3),
        ("language", "danish", 1, 4, None),
        ("gender", "male", 1, 0, 1),
        ("gender", "m", 1, 1, None),
        ("gender", "female", 1, 0, None),
        ("gender", "", 1, 0, None),
    ]
    result_df = demographic_spellings(spark, write_patients(tmp_path, rows))
    assert_same_rows(result_df.collect(), expected)


def test_condition_flags_for_event_codes_and_charts(spark, tmp_path):
    diagnoses = list(enumerate([*FLAGGED_DIAGNOSES, *UNFLAGGED_DIAGNOSES]))
    procedures = [(-1, "59400", "CPT"), (-2, "59510 ", "cpt "), (-3, "594001", "CPT")]
    wrong_code_set_rows = [
        (-4, "311", "CPT"),
        (-5, "311", "LAB"),
        (-6, "311", None),
        (-7, "311", " ICD9"),
    ]
    source = write_tables(
        tmp_path,
        event_codes=[(n, code, "ICD9") for n, code in diagnoses]
        + procedures
        + wrong_code_set_rows,
        diagnoses=[
            (n, code, "problem", None) for n, code in [*diagnoses, (None, "311")]
        ],
    )
    expected = [(n, *flags) for n, flags in enumerate(FLAGGED_DIAGNOSES.values())]
    expected_deliveries = [(n, 0, 1, 0, 0, 0, 0, 0, 0) for n in (-1, -2)]
    dictionary_df = condition_code_dictionary(spark, source)
    charts_df = chart_conditions(spark, source)
    assert dictionary_df.columns[1:] == charts_df.columns[1:] == CONDITION_FLAGS
    assert_same_rows(dictionary_df.collect(), expected + expected_deliveries)
    assert_same_rows(charts_df.collect(), expected)


def test_reports_condition_code_near_misses(spark, tmp_path):
    chart_codes = [
        (1, "305.10"),
        (1, "305.10 "),
        (2, "305.10"),
        (2, "305.1"),
        (None, "305.10"),
    ]
    chart_codes += [
        (3, "43491"),
        (3, " v22.1"),
        (4, "250.00, 311"),
        (4, "0250.00"),
        (5, "305.11"),
    ]
    source = write_tables(
        tmp_path,
        diagnoses=[(pat_id, code, "problem", None) for pat_id, code in chart_codes],
        event_codes=[(1, "59400", "ICD9"), (2, "434.91", "ICD9"), (3, "300.0", None)],
        clinical_events=[
            (10, code_id, None, ts("2017-06-01")) for code_id in (1, 1, 2, 3)
        ],
        person_links=[(3, 10, "Y"), (4, 10, "N")],
    )
    assert_same_rows(
        condition_code_near_misses(spark, source).collect(),
        [
            ("chart", "ICD9", "305.10", "tobacco", "extra_zeros", 2, 1),
            ("chart", "ICD9", "43491", "stroke", "missing_dot", 1, 0),
            ("chart", "ICD9", " V22.1", "preg", "spaces", 1, 1),
            ("chart", "ICD9", "250.00, 311", "depression", "several_codes", 1, 1),
            ("chart", "ICD9", "0250.00", "diabetes", "extra_zeros", 1, 0),
            ("events", "ICD9", "59400", "preg", "other_code_set", 1, 1),
            ("events", None, "300.0", "anxiety", "other_code_set", 1, 1),
        ],
    )
