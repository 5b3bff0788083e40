"""Test the target tables written by batch jobs, including after failures and reruns."""

import random
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_rows,
    appointment,
    ts,
    collect_by_key,
    patient,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import Stopped, stop_before_marking
from turnout import Study
from turnout.audits.feed import appointment_attrition
from turnout.definitions import get_sql_definition, with_shared_ctes
from turnout.plans.incremental import (
    attendance_summary_upsert,
    history_store,
    late_history_backfill,
)
from turnout.plans.layout import COLUMNS, KEYS
from turnout.plans.refresh import (
    feature_table_refresh,
    feature_table_with_keys,
    publish_features,
    summarize_published_months,
)
from turnout.sources import SchemaError
from turnout.sources.schemas import SCHEMAS
from turnout.sources.sinks import read_table


def test_refresh_overwrites_table_and_keeps_identical_feature_rows(spark, tmp_path):
    same_features = [appointment(n, "2015-03-02 09:00", patient=n) for n in (1, 2)]
    appointments = [*same_features, appointment(3, "2017-02-28 09:59", patient=3)]
    patients = [patient(n) for n in (1, 2, 3)]
    source = write_tables(
        tmp_path / "source", appointments=appointments, patients=patients
    )
    target = str(tmp_path / "features")

    report_df = feature_table_refresh(spark, source, target=target)
    assert_same_rows(report_df.collect(), [(1, 0, 0, 0, 2, 2)])
    published_df = read_table(spark, target)
    assert published_df.columns == list(COLUMNS)
    assert (published_df.count(), published_df.distinct().count()) == (2, 1)

    # Simulate the state left by an interrupted write.
    Path(target, "_SUCCESS").unlink()
    Path(target, "_temporary").mkdir()
    later_study = Study(start=ts("2016-01-01"), now=ts("2017-03-31 10:00"))
    published_df = publish_features(spark, source, later_study, target, keep_keys=True)
    assert published_df.columns == [*KEYS, *COLUMNS]
    expected = [(ts("2017-02-01").date(), 1, ts("2017-02-28").date(), 0)]
    assert_same_rows(summarize_published_months(published_df).collect(), expected)
    assert (
        summarize_published_months(published_df.union(published_df)).first().n_doubled
        == 1
    )


def test_refresh_counts_appointment_once_despite_join_fanout(spark, tmp_path):
    # The duplicate record, two incomes and two coordinate pairs each double appointment 2's rows.
    duplicates = [appointment(2, "2015-03-03 09:00", "no_show", appt_location_id=1)] * 2
    source = write_tables(
        tmp_path,
        appointments=[appointment(1, "2015-03-02 09:00"), *duplicates],
        patients=[patient(1, pat_zip="02101", pat_income="0")],
        locations=[(1, "North")],
        location_coords=[("North", "main", 42.0, -71.0)],
        zip_areas=[("02101", None, 42.01, -71.0), ("02101", 90000.0, 43.0, -71.0)],
    )
    report_df = feature_table_refresh(spark, source)
    assert_same_rows(report_df.collect(), [(1, 0, 0, 0, 1, 2), (0, 0, 0, 1, 1, 8)])


def test_refresh_without_appointments_returns_empty_report(spark, tmp_path):
    assert feature_table_refresh(spark, write_tables(tmp_path)).isEmpty()


def test_refresh_validates_source_schemas_before_writing_target(spark, tmp_path):
    source = write_tables(tmp_path / "source")
    spark.range(1).write.mode("overwrite").parquet(f"{source}/payers.parquet")
    with pytest.raises(SchemaError, match="payers.payer_name_id"):
        feature_table_refresh(spark, source, target=str(tmp_path / "features"))
    assert not (tmp_path / "features").exists()


def test_quarantine_contains_exactly_the_unpublished_rows(
    spark, awkward_source, tmp_path
):
    appointment_attrition(spark, awkward_source, target=str(tmp_path))
    unpublished_sql = """
        FROM appointments
        EXCEPT ALL
        SELECT DISTINCT * FROM appointments SEMI JOIN published_visits USING (appt_id)
    """
    quarantine_df = read_table(spark, str(tmp_path)).drop("fate")
    assert_matches_sql(quarantine_df, with_shared_ctes(unpublished_sql), awkward_source)


def test_refresh_does_not_overwrite_unrelated_table_with_shared_column(spark, tmp_path):
    target = str(tmp_path / "mailing-list")
    spark.range(3).toDF("pat_id").write.parquet(target)
    with pytest.raises(FileExistsError, match="other columns"):
        feature_table_with_keys(spark, write_tables(tmp_path / "source"), target=target)
    assert read_table(spark, target).count() == 3


def deliver_appointment_batches(source_dir, order):
    """Append the appointments in two batches, yielding the source path after each."""
    columns = SCHEMAS["appointments"].names
    rows = [
        dict(zip(columns, row))
        for row in generate_edge_case_tables(seed=3)["appointments"]
    ]
    if order == "tied":
        rows = [row | {"loaded_at": ts("2016-08-01 02:00")} for row in rows]
    if order == "newest first":
        rows.sort(key=lambda row: row["loaded_at"], reverse=True)
    else:
        random.Random(1).shuffle(rows)
    source = write_tables(source_dir)
    for batch in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        append_rows(source, "appointments", batch)
        yield source


def assert_matches_full_rebuild(spark, target, source):
    stored_df = (
        history_store(spark, target)
        .read("rows")
        .select("appt_id", "previous_appointments")
    )
    rebuild_sql = "SELECT DISTINCT appt_id, previous_appointments FROM visit_history"
    assert_matches_sql(stored_df, with_shared_ctes(rebuild_sql), source)


def test_summary_resumes_after_failure(spark, awkward_source, tmp_path):
    job = attendance_summary_upsert
    with stop_before_marking(skip=2), pytest.raises(Stopped):
        job(spark, awkward_source, target=str(tmp_path))
    for _ in range(2):
        summary_df = job(spark, awkward_source, target=str(tmp_path))
        assert_matches_sql(summary_df, get_sql_definition(job), awkward_source)


@pytest.mark.parametrize("order", ["shuffled", "tied", "newest first"])
def test_summary_matches_full_rebuild_for_any_arrival_order(spark, tmp_path, order):
    job = attendance_summary_upsert
    target = tmp_path / "summary"
    for source in deliver_appointment_batches(tmp_path / "source", order):
        assert_matches_sql(
            job(spark, source, target=str(target)), get_sql_definition(job), source
        )
    files_before = set(target.rglob("*"))
    job(spark, source, target=str(target))
    assert set(target.rglob("*")) == files_before


def test_summary_upsert_within_loaded_year_writes_only_affected_patients(
    spark, tmp_path
):
    initial_rows = [
        appointment(n, "2015-03-02 09:00", patient=n) for n in range(1, 2_001)
    ]
    source = write_tables(tmp_path / "source", appointments=initial_rows)
    target = tmp_path / "summary"
    attendance_summary_upsert(spark, source, target=str(target))
    files_before = set(target.glob("data/*/rows/part-*"))

    append_rows(source, "appointments", [appointment(0, "2015-09-02 09:00", "no_show")])
    summary = collect_by_key(
        attendance_summary_upsert(spark, source, target=str(target)), "pat_id"
    )
    assert len(summary) == 2_000
    assert summary[1] == (1, 2, 1, 1, ts("2015-03-02").date(), ts("2015-09-02").date())
    files_after = set(target.glob("data/*/rows/part-*"))
    assert files_before < files_after
    assert spark.read.parquet(*map(str, files_after - files_before)).count() == 1


@pytest.mark.parametrize("markers_written", [0, 1])
def test_backfill_returns_corrections_after_failures(
    spark, awkward_source, tmp_path, markers_written
):
    job = late_history_backfill
    for skip in (markers_written, 0, 1):
        with stop_before_marking(skip), pytest.raises(Stopped):
            job(spark, awkward_source, target=str(tmp_path))
    corrections_df = job(spark, awkward_source, target=str(tmp_path))
    assert_matches_sql(corrections_df, get_sql_definition(job), awkward_source)
    assert job(spark, awkward_source, target=str(tmp_path)).isEmpty()
    assert_matches_full_rebuild(spark, str(tmp_path), awkward_source)


@pytest.mark.parametrize("order", ["shuffled", "tied", "newest first"])
def test_backfill_matches_full_rebuild_for_any_arrival_order(spark, tmp_path, order):
    target = str(tmp_path / "history")
    for source in deliver_appointment_batches(tmp_path / "source", order):
        late_history_backfill(spark, source, target=target)
        assert_matches_full_rebuild(spark, target, source)
