"""Audits of history features that reflect artifacts of the extract rather than patient behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import to_calendar_date, timestamp_ntz_literal
from turnout.operators.sequences import with_preceding_aggregate
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import (
    LABELS,
    live_appointments,
    deduplicate_appointments,
    patient_appointments,
)
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study


def tied_last_outcomes(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return appointments whose ``last_appt_*`` features were decided by the ID tiebreaker.

    These features come from the patient's most recent prior appointment. When ``n_tied``
    appointments share that timestamp (``tied_at``) and their labels differ, the one with the
    largest ID is used. ``chosen_appt_id`` and ``chosen_no_show`` are its ID and label, and
    ``n_tied_no_shows`` counts the no-shows among all the tied appointments.
    """
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    labels = F.struct(*LABELS)
    tie_summary = F.struct(
        F.col("appt_at").alias("tied_at"),
        F.count("*").alias("n_tied"),
        F.max("appt_id").alias("chosen_appt_id"),
        F.max_by("appt_no_show", "appt_id").alias("chosen_no_show"),
        F.sum("appt_no_show").alias("n_tied_no_shows"),
        (F.min(labels) != F.max(labels)).alias("mixed"),
    )
    per_timestamp = (
        deduplicate_appointments(appointments, "pat_id", "appt_at", *LABELS)
        .groupBy("pat_id", "appt_at")
        .agg(F.min("appt_id").alias("appt_id"), tie_summary.alias("moment"))
    )
    patient_key = SkewedKey(appointments, "pat_id")
    with_previous = with_preceding_aggregate(
        per_timestamp, patient_key, ["appt_at"], "last", F.max, F.col("moment")
    )
    affected = with_previous.filter(
        F.col("last.mixed")
        & (to_calendar_date("last.tied_at") < to_calendar_date("appt_at"))
    )
    return affected.select("appt_id", "pat_id", "last.*").drop("mixed")


def history_before_window(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count first visits per month by patients whose history predates the study window.

    History is truncated at the window start, so every patient looks new on their first day in it.
    Of those ``n_first_visits``, ``n_returning`` are by patients with non-deleted appointments at or
    before the start (``mean_hidden_visits`` on average). The two no-show rates show the bias from
    pooling new and returning patients, and the month in which the returning count tapers off shows
    how long a warm-up period a model needs.
    """
    appointments = Warehouse(spark, source)["appointments"]
    visits = deduplicate_appointments(
        patient_appointments(appointments, study), "pat_id", "appt_day", "appt_no_show"
    )
    daily_counts = visits.groupBy("pat_id", "appt_day").agg(
        F.count("*").alias("n_visits"), F.sum("appt_no_show").alias("n_missed")
    )
    first_day = F.min(F.struct("appt_day", "n_visits", "n_missed")).alias("first_day")
    first_day_counts = (
        daily_counts.groupBy("pat_id").agg(first_day).select("pat_id", "first_day.*")
    )
    pre_window = live_appointments(appointments).filter(
        F.col("appt_at") <= timestamp_ntz_literal(study.start)
    )
    pre_window_counts = (
        deduplicate_appointments(pre_window, "pat_id")
        .groupBy("pat_id")
        .agg(F.count("*").alias("n_hidden"))
    )

    n_visits = F.col("n_visits")
    n_missed = F.col("n_missed")
    is_returning = F.isnotnull("n_hidden").cast("int")
    n_returning = F.sum(n_visits * is_returning)
    n_new = F.sum(n_visits * (1 - is_returning))
    weighted_pre_window_visits = F.sum(n_visits * F.col("n_hidden"))
    return (
        first_day_counts.join(pre_window_counts, "pat_id", "left")
        .groupBy(F.trunc("appt_day", "month").alias("appt_month"))
        .agg(
            F.sum(n_visits).alias("n_first_visits"),
            n_returning.alias("n_returning"),
            F.try_divide(weighted_pre_window_visits, n_returning).alias(
                "mean_hidden_visits"
            ),
            F.try_divide(F.sum(n_missed * (1 - is_returning)), n_new).alias(
                "new_no_show_rate"
            ),
            F.try_divide(F.sum(n_missed * is_returning), n_returning).alias(
                "returning_no_show_rate"
            ),
        )
    )
