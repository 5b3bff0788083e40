"""Tests that linked-patient history is exact and avoids a pairwise join on hub persons."""

import random
from collections import defaultdict

import pytest

from tests.builders import appointment, create_df, write_tables
from tests.compare import assert_same_rows
from turnout.plans import identity
from turnout.plans.identity import circle_parts, person_level_history


@pytest.mark.parametrize("n_hubs", [1, 3])
def test_circle_parts_scale_linearly_with_hub_persons(spark, n_hubs):
    patients = range(17 * 1_000)
    links = [(patient, patient // 17) for patient in patients]
    links += [
        (patient, -hub) for hub in range(1, n_hubs + 1) for patient in patients[::hub]
    ]
    readers_df, members_df = circle_parts(
        create_df(spark, "pat_id long, person_id long", links)
    )
    assert readers_df.count() == len(links)
    assert members_df.count() == 2 * len(patients)


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(("small_person", "longest_name"), [(16, 32), (2, 2)])
def test_person_level_history_matches_brute_force(
    spark, tmp_path, monkeypatch, small_person, longest_name
):
    monkeypatch.setattr(identity, "_SMALL_PERSON", small_person)
    monkeypatch.setattr(identity, "_LONGEST_NAME", longest_name)
    rng = random.Random(1)
    sizes = (70, 45, 45, 20, 17, 16, *[4, 2, 1] * 12)
    patients_by_person = [rng.sample(range(120), size) for size in sizes]
    linked_patients = defaultdict(set)
    for patients in patients_by_person:
        for patient in patients:
            linked_patients[patient].update(patients)
    visits = [(rng.randrange(130), rng.randint(1, 9), n % 3 == 0) for n in range(400)]

    def reference_history(appt_id, patient, day):
        linked_ids = {patient} | linked_patients[patient]
        prior_visits = [
            (p, no_show) for p, d, no_show in visits if d < day and p in linked_ids
        ]
        return (
            appt_id,
            len(prior_visits),
            sum(no_show for _, no_show in prior_visits),
            sum(p != patient for p, _ in prior_visits),
        )

    source = write_tables(
        tmp_path,
        person_links=[
            (p, person_id, "Y")
            for person_id, patients in enumerate(patients_by_person)
            for p in patients
        ],
        appointments=[
            appointment(
                appt_id,
                f"2015-03-0{day} 09:00",
                "no_show" if no_show else "kept",
                patient,
            )
            for appt_id, (patient, day, no_show) in enumerate(visits)
        ],
    )
    expected = [
        reference_history(appt_id, patient, day)
        for appt_id, (patient, day, _) in enumerate(visits)
    ]
    assert_same_rows(person_level_history(spark, source).collect(), expected)
