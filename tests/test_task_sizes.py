"""Test that partition sizes stay bounded as data grows, even with few shuffle partitions set."""

import re
from collections import Counter
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    appointment,
    create_features_df,
    patient,
    session_settings,
    write_tables,
)
from turnout.jobs import JOBS
from turnout.models.risk import _score_held_out
from turnout.operators.joins import lookup_join
from turnout.operators.skew import HEAVY_ROWS_SETTING, TASK_ROWS_SETTING, SkewedKey
from turnout.plans import changes
from turnout.plans.features import _build_patient_attributes
from turnout.plans.refresh import summarize_published_months
from turnout.sources import Warehouse
from turnout.study import DEFAULT_STUDY

N_PATIENTS, TASK_ROWS = 600, 100


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write two visits per patient, with a nonstandard ``pat_sex`` value that triggers a repair."""
    visits = [
        appointment(10_000 * year + n, f"{year}-03-02 09:00", patient=n)
        for n in range(N_PATIENTS)
        for year in (2013, 2016)
    ]
    patients = [patient(n, pat_sex="Male") for n in range(N_PATIENTS)]
    return write_tables(
        tmp_path_factory.mktemp("visits"), appointments=visits, patients=patients
    )


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {TASK_ROWS_SETTING: str(TASK_ROWS), "spark.sql.shuffle.partitions": "1"}
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    "job",
    [
        "repair_impact",
        "appointment_features",
        "feature_table_with_keys",
        "feature_refresh_diff",
        "attendance_history",
        "history_at_booking",
    ],
)
def test_job_output_has_bounded_partitions(spark, source, job):
    rows = JOBS[job](spark, source).select(F.spark_partition_id(), "*").collect()
    partition_sizes = Counter(row[0] for row in rows)
    assert partition_sizes.total() == 2 * N_PATIENTS
    assert max(partition_sizes.values()) < 2 * TASK_ROWS


def test_skewed_key_estimates_row_count_and_detects_hot_keys(spark):
    key = SkewedKey(
        spark.range(300_000).selectExpr("if(id % 3 = 0, NULL, id) AS k"), "k"
    )
    assert key.n_rows == pytest.approx(300_000, rel=0.1)
    assert key.heavy_values == [None]


def test_published_months_summary_uses_bounded_partitions(spark, capsys):
    df = spark.range(20_000).selectExpr(
        "id % 19000 AS appt_id", "DATE '2015-03-02' AS appt_date"
    )
    monthly_df = summarize_published_months(df)
    monthly_df.explain()
    assert f", {20_000 // TASK_ROWS}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert monthly_df.select("n_appointments", "n_doubled").collect() == [
        (19_000, 1_000)
    ]


def assert_bounded_tasks(df, expected_count):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    assert partition_sizes.total() == expected_count
    assert max(partition_sizes.values()) < 2 * TASK_ROWS


def test_patient_attributes_use_bounded_partitions(spark, source):
    attributes_df = _build_patient_attributes(
        Warehouse(spark, source), DEFAULT_STUDY, DEFAULT_STUDY.end
    )
    assert_bounded_tasks(attributes_df, N_PATIENTS)


@pytest.fixture(scope="module")
def walk_ins(tmp_path_factory):
    """Write a skewed source where one placeholder patient has all visits, two per provider."""
    visits = [
        appointment(10_000 * year + n, f"{year}-03-02 09:00", appt_provider_id=n)
        for n in range(N_PATIENTS)
        for year in (2013, 2016)
    ]
    source_dir = tmp_path_factory.mktemp("walk-ins")
    return write_tables(source_dir, appointments=visits, patients=[patient(1)])


def test_refresh_writes_bounded_files_under_skew(spark, walk_ins, tmp_path):
    with session_settings(spark, {HEAVY_ROWS_SETTING: "50"}):
        JOBS["feature_table_refresh"](spark, walk_ins, target=str(tmp_path))
    file_counts = (
        spark.read.parquet(str(tmp_path))
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )
    rows_per_file = [count for _, count in file_counts]
    assert sum(rows_per_file) == 2 * N_PATIENTS
    assert max(rows_per_file) < 2 * TASK_ROWS


@pytest.mark.parametrize("key", ["id", "if(id % 10 = 0, 0, id)"])
def test_lookup_join_without_broadcast_uses_bounded_partitions(spark, key):
    fact_df = spark.range(0, 1200, numPartitions=12).selectExpr(f"{key} AS k")
    lookup_df = spark.range(1200).selectExpr("id AS k", "-id AS v")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", HEAVY_ROWS_SETTING: "50"}
    with session_settings(spark, settings):
        joined_df = lookup_join(fact_df, lookup_df, "k", n_rows=1200)
        assert_bounded_tasks(joined_df, 1200)
        assert all(row.v == -row.k for row in joined_df.collect())


def test_held_out_risk_scoring_uses_bounded_partitions(spark, source):
    assert_bounded_tasks(
        _score_held_out(Warehouse(spark, source), DEFAULT_STUDY), N_PATIENTS
    )


def test_no_show_classifier_uses_bounded_partitions_under_skew(spark, walk_ins):
    with session_settings(spark, {HEAVY_ROWS_SETTING: "50"}):
        assert_bounded_tasks(JOBS["no_show_classifier"](spark, walk_ins), N_PATIENTS)


def test_outcome_classifier_uses_bounded_partitions(spark, source):
    assert_bounded_tasks(JOBS["outcome_classifier"](spark, source), N_PATIENTS)


def get_planned_partition_counts(df, column, capsys):
    """Return the partition count of each explicit repartition by ``column`` in the query plan."""
    df.explain()
    shuffle_pattern = rf"hashpartitioning\({column}#\d+L, (\d+)\), REPARTITION_BY_NUM"
    return [int(n) for n in re.findall(shuffle_pattern, capsys.readouterr().out)]


def test_feature_level_rates_use_bounded_partitions_under_skew(spark, walk_ins, capsys):
    with session_settings(spark, {HEAVY_ROWS_SETTING: "50"}):
        rates_df = JOBS["feature_level_outcome_rates"](spark, walk_ins)
    [n_partitions] = get_planned_partition_counts(rates_df, "_subgroup", capsys)
    assert n_partitions >= 2 * N_PATIENTS // TASK_ROWS
    counts_df = rates_df.filter("feature = 'first_appt_w_prov'").select(
        "feature_level", "n_rows"
    )
    assert dict(counts_df.collect()) == {"0": N_PATIENTS, "1": N_PATIENTS}


def test_refresh_diff_builds_both_feature_tables_concurrently(
    spark, source, monkeypatch
):
    barrier = Barrier(2, timeout=20)

    def fake_study_features(tables, study):
        barrier.wait()
        return create_features_df(spark, [{"appt_id": study.start.year}])

    monkeypatch.setattr(changes, "study_features", fake_study_features)
    diff_df = changes.feature_refresh_diff(spark, source).select(
        "appt_id", "change_kind"
    )
    assert dict(diff_df.collect()) == {2013: "deleted", 2014: "inserted"}


def test_diff_aggregation_codegen_fits_jit_method_size_limit(spark, capsys):
    old_df, new_df = (create_features_df(spark, [{"race": race}]) for race in (1, 2))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        changes.diff_feature_tables(old_df, new_df).explain("codegen")
    codegen_stages = capsys.readouterr().out.split("maxMethodCodeSize:")[1:]
    [max_method_bytes] = [
        int(stage.partition(";")[0]) for stage in codegen_stages if "bit_or" in stage
    ]
    assert max_method_bytes <= 8_000


def test_attendance_history_uses_bounded_partitions_under_skew(spark, walk_ins):
    with session_settings(spark, {HEAVY_ROWS_SETTING: "50"}):
        history_df = JOBS["attendance_history"](spark, walk_ins)
    assert_bounded_tasks(history_df, 2 * N_PATIENTS)
    counts = Counter(
        history_df.select("previous_appointments", "first_appt_w_prov").collect()
    )
    assert counts == {(0, 0): N_PATIENTS, (N_PATIENTS, 1): N_PATIENTS}


def test_feature_redundancy_uses_bounded_partitions_under_skew(spark, walk_ins, capsys):
    with session_settings(spark, {HEAVY_ROWS_SETTING: "50"}):
        pairs_df = JOBS["feature_redundancy"](spark, walk_ins)
    [n_partitions] = get_planned_partition_counts(pairs_df, "_subgroup", capsys)
    assert n_partitions >= 2 * N_PATIENTS // TASK_ROWS
    cramers_v_by_pair = {
        (row.feature_a, row.feature_b): row.cramers_v for row in pairs_df.collect()
    }
    assert cramers_v_by_pair[
        "days_last_appointment", "first_appt_w_prov"
    ] == pytest.approx(1)
