"""Synthetic warehouse data that covers edge cases.

Includes nulls in every nullable column, duplicates, ties, leap days, timestamps exactly on window
boundaries, conflicting lookup rows, and key skew (one patient and one person with a third of the
rows).
"""

import random
from datetime import date, datetime, timedelta

from tests.builders import ts

NAN, INF = float("nan"), float("inf")
NUM_PATIENTS = 90
SKEWED_PATIENT_ID = 7

_EDGE_CASE_DATES = (
    "2011-01-31 2013-01-31 2013-03-01 2014-02-28 2014-10-19 2015-02-28 2015-03-01 2016-01-31 "
    "2016-02-29 2016-03-01 2016-07-01 2017-01-31 2017-06-01 2017-07-01"
).split()
_REASONS = (
    *(
        "D exam",
        "d-fill",
        "Denture",
        " Den",
        "BH-",
        "bh  ",
        "BH",
        "BH-intake",
        "BH-\n",
        "B,H-",
    ),
    *(
        "Office, Visit",
        "brief OV ",
        "brief OV",
        "line\nbreak OFF VISIT",
        "Established Patient",
    ),
    *(
        "established clinic",
        "NEW PATIENT",
        "new  patient",
        "newcomer",
        "Well Child\troutine",
    ),
    *("róutine", "Café é", "复诊", "", " ", ",", None),
)
_DIAGNOSIS_CODES = (
    *(
        "296.2",
        "311",
        "v22.1",
        "V22",
        "650",
        "300.02",
        "305.1",
        "305.1 ",
        "305.10",
        "434.91",
    ),
    *(
        "434.9",
        "304.0",
        "308.3",
        "250.00",
        " 250",
        "25000",
        "59400",
        "59510 ",
        "401.9",
        "",
        None,
    ),
)
_SPECIALTIES = (
    *(
        "Family Practice",
        "FAMILY PRACTICE  ",
        "Family Practice NP",
        "Resident",
        "Phys\nAssis",
    ),
    *(
        "Assistant Physician",
        "pcp",
        "Developmental",
        "obgyn",
        "Gynecology",
        "Internal Medicine",
    ),
    *("General Practice", "", None),
)
_INCOMES = (
    *(
        "0",
        "0.00",
        "-0",
        "0.4",
        "0.5",
        "-5",
        "20000.4",
        "20000.5",
        " 60000 ",
        "60001",
        "1e5",
    ),
    *("99999999999", "$18,500", "35k", ".5", "5.", "7\n", "", None, None),
)
_ZIPS = (
    "02100",
    "02100-1234",
    "021011234",
    "02102",
    "02103",
    "02104",
    "2105 ",
    " 02100",
    "ab1cd",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve source tables."""
    generator = _RowGenerator(seed)
    return {
        "appointments": generator.with_copies(
            [generator.appointment(i) for i in generator.shuffled(1500)]
        ),
        "patients": generator.with_copies(
            [generator.patient(i) for i in range(NUM_PATIENTS - 5)]
        ),
        "providers": [generator.provider(i) for i in range(30)],
        "person_links": generator.with_copies(generator.links()),
        "clinical_events": generator.with_copies(
            [generator.event() for _ in range(900)]
        ),
        "diagnoses": generator.with_copies([generator.diagnosis() for _ in range(200)]),
        "policies": generator.with_copies([generator.policy() for _ in range(700)]),
        "payers": [
            (i, f"Payer {i}", i, payer_type)
            for i, payer_type in enumerate(
                ["Commercial", "medicaid ", "MEDICARE", "Self Pay", None]
            )
        ],
        "event_codes": [
            (
                i,
                _DIAGNOSIS_CODES[i % len(_DIAGNOSIS_CODES)],
                ["ICD9", "cpt ", "LAB", None][i // len(_DIAGNOSIS_CODES)],
            )
            for i in range(4 * len(_DIAGNOSIS_CODES))
        ],
        "locations": list(
            enumerate(["North", "north ", "Clínica", "East", "West", "Sea", None])
        ),
        "location_coords": [
            ("NORTH", "main", 42.0, -71.0),
            ("North", "MAIN ", 42.0, -71.0),
            ("clínica", "main", 42.0, -71.1),
            ("Clínica ", "main", 42.01, -71.1),
            ("CLÍNICA", "main", 44.0, -71.1),
            ("Clinica", "main", 10.0, 10.0),
            ("East", "partner", 42.0, -70.0),
            ("West", "main", None, -72.0),
            ("West", "main", NAN, -72.0),
            ("Sea", "main", -16.0, 179.9),
            (None, "main", 42.0, -71.0),
        ],
        "zip_areas": [
            ("02100", 20000.5, 42.01, -71.0),
            ("02100", 20000.5, 42.01, -71.0),
            ("02101", 15000.0, 42.094, -71.0),
            ("02101", 16000.0, 42.5, -71.0),
            ("02101", 70000.0, None, None),
            ("02102", NAN, INF, -71.0),
            ("02103", -1.0, 0.0, 0.0),
            ("2105", INF, -16.0, -179.9),
            ("AB1CD", None, 43.0, -71.0),
            (None, 30000.0, 42.0, -71.0),
        ],
    }


class _RowGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def shuffled(self, n: int) -> list[int]:
        return self.sample(range(n), n)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 10) + self.sample(rows, 3) * 30
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def some_id(self, n: int, hot_key: int) -> int | None:
        return self.choices([self.randrange(n), hot_key, None], [63, 33, 4])[0]

    def moment(self) -> datetime:
        days = self.pick(0, 0, 0, 1, -1, 14, 15, 365, self.randrange(-200, 200))
        hours = self.pick(0, 0, 0.001, 9, 9, 11.99, 12, 13.5, 14, 18.99, 19)
        return ts(self.choice(_EDGE_CASE_DATES)) + timedelta(days=days, hours=hours)

    def mostly(self, value):
        return value if self.random() < 0.95 else None

    def live(self) -> str | None:
        return self.choices(["N", "n ", "Y", " N", "", None], [80, 10, 4, 2, 2, 2])[0]

    def indicator(self, yes_weight: int) -> str | None:
        values = ["Y", "y ", "1", "N", "0", "", " Y", "Yes", None]
        return self.choices(values, [yes_weight, 2, 2, 60, 4, 1, 1, 1, 3])[0]

    def appointment(self, appt_id: int) -> tuple:
        appt_time = self.moment()
        return (
            appt_id,
            self.some_id(NUM_PATIENTS, SKEWED_PATIENT_ID),
            self.some_id(self.pick(4, 32), 1),
            self.some_id(8, 2),
            *(self.indicator(yes_weight) for yes_weight in (40, 8, 8)),
            self.live(),
            self.choice(_REASONS),
            self.mostly(appt_time),
            appt_time,
            self.mostly(
                appt_time - timedelta(days=self.pick(-1, 0, 0.5, 1, 2, 14, 15, 400))
            ),
            appt_time
            + timedelta(days=self.pick(-2, 0, 1, 1, 7, 8, 28, 29, 31, 32, 400)),
        )

    def patient(self, pat_id: int) -> tuple:
        birth_year = self.pick(
            1900, 1950, 1951, 1970, 1971, 1990, 1991, 1997, 1998, 2101
        )
        return (
            pat_id,
            self.some_id(4, 1),
            self.mostly(date(birth_year, 12, 31)),
            self.choice(_INCOMES),
            self.pick(None, -1, 0, 1, 2, 99),
            self.mostly(self.choice(_ZIPS)),
            self.pick(
                "Hispanic or Latino", "hispanic/latino ", "Not Hispanic or Latino", None
            ),
            self.pick(
                "BLACK/African American", "White ", "asian", "Hispanic or Latino", None
            ),
            self.pick(
                "English", "chinese", "Spanish", "Spanish; Castilian", " English", None
            ),
            self.pick("M", "m ", "F", "Male", None),
            "N" if pat_id == SKEWED_PATIENT_ID else self.live(),
        )

    def provider(self, prov_id: int) -> tuple:
        return (
            prov_id,
            self.choice(_SPECIALTIES),
            self.choice(_SPECIALTIES),
            self.some_id(8, 2),
        )

    def links(self) -> list[tuple]:
        """Generate links: two large overlapping persons, a hub patient, a chain and random rows."""
        pairs = [(pat_id, 0) for pat_id in range(10, 50)]
        pairs += [(pat_id, 1) for pat_id in range(42, 62)]
        pairs += [
            (pat_id, 100 + n)
            for n in range(25, 65)
            for pat_id in (SKEWED_PATIENT_ID, n)
        ]
        chain = self.sample(range(70, NUM_PATIENTS), NUM_PATIENTS - 70)
        pairs += [
            (pat_id, 70 + n + step) for n, pat_id in enumerate(chain) for step in (0, 1)
        ]
        random_links = [
            (
                self.some_id(70, 3),
                self.some_id(30, 5),
                self.pick("Y", "y ", "N", "1", None),
            )
            for _ in range(120)
        ]
        return [(*pair, "Y") for pair in pairs] + random_links

    def event(self) -> tuple:
        person_id = self.some_id(self.pick(30, 170), 0)
        return person_id, self.some_id(90, 2), self.mostly(self.moment()), self.moment()

    def diagnosis(self) -> tuple:
        pat_id = self.some_id(NUM_PATIENTS, SKEWED_PATIENT_ID)
        return (
            pat_id,
            self.choice(_DIAGNOSIS_CODES),
            "problem",
            self.mostly(self.moment()),
        )

    def policy(self) -> tuple:
        start = self.moment()
        durations = [timedelta(days=days) for days in (-1, 0, 0.3, 1, 1, 14, 14, 365)]
        end = self.choices(
            [start + self.choice(durations), self.moment(), None], [90, 6, 4]
        )[0]
        pat_id = self.some_id(NUM_PATIENTS, SKEWED_PATIENT_ID)
        return pat_id, self.some_id(6, 1), self.mostly(start), end, self.live()
