"""Streaming jobs that maintain per-patient attendance, episodes of care and conditions.

Per-key streaming state would send all of a placeholder patient's rows to one task. To avoid that
skew, these jobs store state in tables and update it with aggregations that Spark can parallelize.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.encode import to_flag
from turnout.operators.joins import lookup_join
from turnout.plans.conditions import event_evidence
from turnout.plans.tallies import sum_count_aggs, count_aggs, with_no_show_rate
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize, new_scratch_path, release
from turnout.sources.store import MergeTableSpec, MergeStore
from turnout.streaming.runner import (
    read_appointment_stream,
    merge_batches,
    merge_stream,
)
from turnout.study import DEFAULT_STUDY, Study

EPISODE_GAP_DAYS = 14

_LATEST_VISITS_SCHEMA = (
    "pat_id bigint, visit struct<appt_at: timestamp_ntz, appt_id: bigint, outcome: string>, "
    "n_appointments bigint, n_no_show bigint"
)
_ATTENDANCE_SCHEMA = (
    "pat_id bigint, n_appointments bigint, no_show_rate double, "
    "last_appt_id bigint, last_outcome string, no_show_streak bigint"
)
_EPISODES_SCHEMA = "pat_id bigint, first_day date, last_day date, n_appointments bigint, n_no_show bigint"
_REGISTRY_SCHEMA = "pat_id bigint, condition_name string, first_at timestamp_ntz, last_at timestamp_ntz"


def stream_patient_attendance(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Maintain one row per patient with their latest outcome and current no-show streak.

    A late-arriving record can fall inside the streak and shorten it, so a second table stores one
    row per appointment in the streak and one aggregate row for all earlier appointments. Only
    patients with new records are recomputed from that table and upserted.
    """
    target = target or new_scratch_path(spark, "patient-attendance")
    visit = F.struct("appt_at", "appt_id", "outcome").alias("visit")
    stream = read_appointment_stream(Warehouse(spark, source), study, "pat_id", visit)

    def add_visit_counts(batch_df: DataFrame) -> DataFrame:
        counts = {"n_appointments": F.lit(1), "n_no_show": to_flag(_is_no_show())}
        return (
            batch_df.filter(F.isnotnull("pat_id")).drop("appt_id").withColumns(counts)
        )

    visit_store = MergeStore(
        spark,
        target,
        rows=MergeTableSpec(_LATEST_VISITS_SCHEMA, _compact_visit_history),
    )
    merge_batches(stream, visit_store, add_visit_counts)

    patient_store = MergeStore(
        spark,
        f"{target}/patients",
        rows=MergeTableSpec(_ATTENDANCE_SCHEMA, _get_latest_attendance),
    )
    last_applied_id = max(map(int, patient_store.batches()), default=-1)
    if new_batch_ids := [
        batch_id
        for batch_id in visit_store.batches()
        if int(batch_id) > last_applied_id
    ]:
        changed_keys = materialize(
            visit_store.changes("rows", *new_batch_ids).select("pat_id").distinct(),
            "touched",
        )
        patient_store.merge(
            new_batch_ids[-1],
            rows=_summarize_attendance(visit_store.read("rows", changed_keys)),
        )
        release(changed_keys)
    visit_store.compact()
    patient_store.compact()
    return patient_store.read("rows")


def _get_latest_attendance(versions: DataFrame) -> DataFrame:
    """Return the latest attendance record for each patient.

    Appointments are append-only, so the version with the highest count is the latest.
    """
    latest = F.max_by(F.struct("*"), "n_appointments").alias("latest")
    return versions.groupBy("pat_id").agg(latest).select("latest.*")


def _summarize_attendance(visits: DataFrame) -> DataFrame:
    summary_df = visits.groupBy("pat_id").agg(
        *sum_count_aggs(),
        F.max("visit").alias("last"),
        F.count_if(_is_no_show()).alias("no_show_streak"),
    )
    return with_no_show_rate(summary_df).select(
        "pat_id",
        "n_appointments",
        "no_show_rate",
        F.col("last.appt_id").alias("last_appt_id"),
        F.col("last.outcome").alias("last_outcome"),
        "no_show_streak",
    )


def _is_no_show() -> Column:
    return F.col("visit.outcome") == "no_show"


def _compact_visit_history(visits: DataFrame) -> DataFrame:
    """Roll up each patient's earlier visits into their latest visit that was not a no-show."""
    streak_breaks = (
        visits.filter(~_is_no_show())
        .groupBy("pat_id")
        .agg(F.max("visit").alias("last_break"))
    )
    visit_key = F.greatest("visit", "last_break").alias("visit")
    return (
        lookup_join(visits, streak_breaks, "pat_id")
        .groupBy("pat_id", visit_key)
        .agg(*sum_count_aggs())
    )


def stream_visit_episodes(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Sessionize each patient's appointments into episodes of care with gaps of at most 14 days.

    A late-arriving record can bridge two stored episodes, which are then merged into one.
    """
    target = target or new_scratch_path(spark, "visit-episodes")

    def build_daily_episodes(batch_df: DataFrame) -> DataFrame:
        bounds = [F.col("appt_day").alias(name) for name in ("first_day", "last_day")]
        return (
            batch_df.filter(F.isnotnull("pat_id"))
            .groupBy("pat_id", *bounds)
            .agg(*count_aggs())
        )

    columns = ["pat_id", "appt_day", "appt_no_show"]
    stream = read_appointment_stream(Warehouse(spark, source), study, *columns)
    return merge_stream(
        stream,
        target,
        MergeTableSpec(_EPISODES_SCHEMA, _merge_episodes),
        build_daily_episodes,
    )


def _merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each patient's episodes that overlap or are at most ``EPISODE_GAP_DAYS`` apart.

    Pre-aggregating by start date limits each window partition to one row per calendar day.
    """
    episode_aggs = [F.max("last_day").alias("last_day"), *sum_count_aggs()]
    window = Window.partitionBy("pat_id").orderBy("first_day")
    max_prior_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_episode = F.datediff("first_day", max_prior_end) <= EPISODE_GAP_DAYS
    return (
        episodes.groupBy("pat_id", "first_day")
        .agg(*episode_aggs)
        .withColumn("opens", 1 - to_flag(is_same_episode))
        .withColumn("episode", F.sum("opens").over(window))
        .groupBy("pat_id", "episode")
        .agg(F.min("first_day").alias("first_day"), *episode_aggs)
    )


def stream_condition_registry(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain the first and latest clinical event timestamps per patient and condition.

    Duplicate events cannot change either timestamp, so this stream needs no deduplication state.
    Events are attributed to patients using the identity links as of processing time.
    """
    warehouse = Warehouse(spark, source)
    target = target or new_scratch_path(spark, "condition-registry")
    stream = (
        warehouse.stream("clinical_events")
        .filter(F.isnotnull("startdate"))
        .drop("loaded_at")
    )
    spec = MergeTableSpec(_REGISTRY_SCHEMA, _merge_condition_date_ranges)
    return merge_stream(
        stream, target, spec, lambda events: event_evidence(events, warehouse)
    )


def _merge_condition_date_ranges(evidence: DataFrame) -> DataFrame:
    date_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    return evidence.groupBy("pat_id", "condition_name").agg(*date_range_aggs)
