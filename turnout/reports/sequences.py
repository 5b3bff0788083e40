"""Sequence reports on how a patient's appointment outcomes relate to later ones."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.dates import to_calendar_date, timestamp_ntz_literal
from turnout.functions.encode import to_flag
from turnout.functions.numbers import zero_if_null
from turnout.operators.history import Measure, HistorySpan, daily_history, with_history
from turnout.operators.sequences import with_preceding_aggregate
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import (
    in_study_window,
    live_appointments,
    deduplicate_appointments,
    patient_appointments,
)
from turnout.plans.tallies import count_aggs
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study

# Minimum number of days between two appointments for each gap band.
_GAP_BANDS = {1: 1, 2: 2, 3: 15, 4: 366}
_MISSED_OUTCOMES = ("no_show", "cancelled", "rescheduled")


def no_show_persistence_by_gap(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure how a past no-show's signal decays, over all pairs of a patient's appointments.

    Pairs are counted without a self-join, by multiplying daily counts by running totals of earlier
    days. ``patient_mean_rate`` weights all patients equally, so that a placeholder patient, who
    accounts for most of the pairs, does not dominate it.
    """
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    visits = deduplicate_appointments(
        appointments, "pat_id", "appt_day", "appt_no_show"
    )
    daily_counts = visits.groupBy("pat_id", F.unix_date("appt_day").alias("day")).agg(
        *count_aggs()
    )
    counts_by_label = {
        0: F.col("n_appointments") - F.col("n_no_show"),
        1: F.col("n_no_show"),
    }

    def count_in_band_or_older(gap_band: int, label: int) -> Column:
        if gap_band not in _GAP_BANDS:
            return F.lit(0)
        frame = (Window.unboundedPreceding, -_GAP_BANDS[gap_band])
        lookback_window = (
            Window.partitionBy("pat_id").orderBy("day").rangeBetween(*frame)
        )
        return zero_if_null(F.sum(counts_by_label[label]).over(lookback_window))

    prior_counts = [
        F.struct(
            F.lit(gap_band).alias("gap_band"),
            F.lit(label).alias("earlier_no_show"),
            (
                count_in_band_or_older(gap_band, label)
                - count_in_band_or_older(gap_band + 1, label)
            ).alias("n"),
        )
        for gap_band in _GAP_BANDS
        for label in counts_by_label
    ]
    patient_pair_counts = (
        daily_counts.withColumn("partners", F.array(*prior_counts))
        .select("pat_id", "n_appointments", "n_no_show", F.inline("partners"))
        .filter(F.col("n") > 0)
        .groupBy("pat_id", "gap_band", "earlier_no_show")
        .agg(
            F.sum(F.col("n") * F.col("n_appointments")).alias("pairs"),
            F.sum(F.col("n") * F.col("n_no_show")).alias("missed_pairs"),
        )
    )
    return patient_pair_counts.groupBy("gap_band", "earlier_no_show").agg(
        F.sum("pairs").alias("n_pairs"),
        (F.sum("missed_pairs") / F.sum("pairs")).alias("later_no_show_rate"),
        F.count("*").alias("n_patients"),
        F.avg(F.col("missed_pairs") / F.col("pairs")).alias("patient_mean_rate"),
    )


def outcome_transitions(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count outcome transitions from a patient's last appointment of a day to their next one."""
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    visit = F.struct("appt_at", "appt_id", "outcome")
    measures = {
        "before": Measure(F.max, visit),
        "after": Measure(F.min, visit, HistorySpan.SAME_DAY),
    }
    previous_outcome_total = F.sum("n_transitions").over(
        Window.partitionBy("previous_outcome")
    )
    return (
        daily_history(appointments, ["pat_id"], "appt_day", measures)
        .filter(F.isnotnull("before"))
        .groupBy(F.col("before.outcome").alias("previous_outcome"), "after.outcome")
        .agg(F.count("*").alias("n_transitions"))
        .withColumn("share", F.col("n_transitions") / previous_outcome_total)
    )


def no_show_streaks(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find streaks of two or more consecutive no-shows and flag those still ``ongoing``."""
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    # Gaps and islands: no-shows in one streak precede the same number of non-no-show appointments.
    streak_keyed_visits = with_preceding_aggregate(
        appointments.select("appt_id", "pat_id", "appt_at", "appt_no_show"),
        SkewedKey(appointments, "pat_id"),
        order=[F.desc("appt_at"), F.desc("appt_id")],
        name="others_after",
        combine=F.sum,
        value=1 - F.col("appt_no_show"),
        collapse=DataFrame.distinct,
    )
    streaks = (
        streak_keyed_visits.filter(F.col("appt_no_show") == 1)
        .groupBy("pat_id", zero_if_null("others_after").alias("others_after"))
        .agg(
            F.min(F.struct("appt_at", "appt_id")).alias("first"),
            F.max("appt_at").alias("last_at"),
            F.count("*").alias("n_no_shows"),
        )
    )
    return streaks.filter(F.col("n_no_shows") > 1).select(
        "pat_id",
        F.col("first.appt_id").alias("first_appt_id"),
        to_calendar_date("first.appt_at").alias("first_day"),
        to_calendar_date("last_at").alias("last_day"),
        "n_no_shows",
        to_flag(F.col("others_after") == 0).alias("ongoing"),
    )


def return_after_miss(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the patient's next kept appointment after each no-show, cancellation or reschedule.

    Uses the first kept appointment on a later day, even beyond the study window. Its columns are
    null if the patient never returned.
    """
    is_missed = in_study_window(study) & F.col("outcome").isin(*_MISSED_OUTCOMES)
    is_kept = F.col("outcome") == "kept"
    appointments = live_appointments(Warehouse(spark, source)["appointments"]).filter(
        F.isnotnull("pat_id")
        & (F.col("appt_at") > timestamp_ntz_literal(study.start))
        & (is_missed | is_kept)
    )
    visits = appointments.select(
        "appt_id", "pat_id", "appt_at", "appt_day", "appt_provider_id", "outcome"
    )
    kept_visit = F.when(is_kept, F.struct("appt_at", "appt_id", "appt_provider_id"))
    measures = {"back": Measure(F.min, kept_visit, HistorySpan.LATER)}
    is_same_provider = to_flag(
        F.col("back.appt_provider_id") == F.col("appt_provider_id")
    )
    return (
        with_history(visits, SkewedKey(appointments, "pat_id"), "appt_day", measures)
        .filter(~is_kept)
        .select(
            "appt_id",
            "outcome",
            F.col("back.appt_id").alias("next_appt_id"),
            F.datediff(to_calendar_date("back.appt_at"), "appt_day").alias(
                "days_to_return"
            ),
            F.when(F.isnotnull("back"), is_same_provider).alias("same_provider"),
        )
    )
