"""Attendance history as of booking time, for upcoming appointments, and by provider and clinic.

Unlike in the feature table, duplicate records of an appointment are counted only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.columns import alias_columns
from turnout.functions.dates import to_calendar_date, timestamp_ntz_literal
from turnout.functions.numbers import zero_if_null
from turnout.operators.history import (
    Measure,
    HistorySpan,
    past_year_sum,
    with_daily_history,
    with_history,
)
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import (
    in_study_window,
    live_appointments,
    deduplicate_appointments,
    study_appointments,
)
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study


def history_at_booking(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the patient's history as of each appointment's booking date.

    This is what the scheduler could have known, including history before the study window. If the
    booking date is null or later than the appointment, the appointment date is used instead.
    """
    appointments = live_appointments(Warehouse(spark, source)["appointments"]).filter(
        F.isnotnull("pat_id") & (F.col("appt_at") < timestamp_ntz_literal(study.end))
    )
    as_of_day = F.when(
        in_study_window(study),
        F.least(to_calendar_date("appt_create_timestamp"), "appt_day"),
    )
    # Explode each appointment into two timeline rows: a history event on the appointment date
    # and an as-of lookup on the booking date.
    entries = F.posexplode(F.array("appt_day", as_of_day)).alias("entry", "day")
    timeline = appointments.select("appt_id", "pat_id", "appt_no_show", entries).dropna(
        subset="day"
    )
    is_history = F.col("entry") == 0
    measures = {
        "n_prior": Measure(F.sum, F.when(is_history, 1)),
        "n_no_show": Measure(F.sum, F.when(is_history, F.col("appt_no_show"))),
        "last_day": Measure(F.max, F.when(is_history, F.col("day"))),
    }
    booking_history = with_history(
        timeline, SkewedKey(appointments, "pat_id"), "day", measures
    ).filter(~is_history)
    return booking_history.select(
        "appt_id",
        F.col("day").alias("as_of_day"),
        zero_if_null("n_prior").alias("n_prior"),
        zero_if_null("n_no_show").alias("n_no_show"),
        F.try_divide("n_no_show", "n_prior").alias("no_show_rate"),
        F.datediff("day", "last_day").alias("days_since_last"),
    )


def upcoming_appointment_history(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return future bookings with the patient's full settled history, for scoring and reminders.

    The last month is excluded because its outcomes have not all been recorded yet.
    """
    appointments = live_appointments(Warehouse(spark, source)["appointments"]).filter(
        F.isnotnull("pat_id")
    )
    settled = appointments.filter(
        F.col("appt_at") < timestamp_ntz_literal(study.settled_until)
    )
    history = (
        deduplicate_appointments(
            settled, "pat_id", "appt_at", "appt_kept", "appt_no_show", "outcome"
        )
        .groupBy("pat_id")
        .agg(
            F.count("*").alias("n_prior"),
            F.avg("appt_kept").alias("kept_rate"),
            F.avg("appt_no_show").alias("no_show_rate"),
            F.max(F.struct("appt_at", "appt_id", "outcome")).alias("last"),
        )
    )
    upcoming = appointments.filter(F.col("appt_at") >= timestamp_ntz_literal(study.now))
    return lookup_join(
        deduplicate_appointments(upcoming, "pat_id"),
        history,
        SkewedKey(upcoming, "pat_id"),
    ).select(
        "appt_id",
        "pat_id",
        zero_if_null("n_prior").alias("n_prior"),
        "kept_rate",
        "no_show_rate",
        to_calendar_date("last.appt_at").alias("last_day"),
        F.col("last.outcome").alias("last_outcome"),
    )


def provider_clinic_prior_rates(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return trailing-year volume and no-show rate for each appointment's provider and clinic."""
    keys = {"provider": "appt_provider_id", "location": "appt_location_id"}
    measures: dict[str, Measure] = {}
    output_columns: dict[str, Column] = {}
    for dimension, key in keys.items():
        for metric, value in (("all", F.lit(1)), ("missed", F.col("appt_no_show"))):
            measure_value = F.when(F.isnotnull(key), value)
            measures[f"{dimension}_{metric}"] = Measure(
                F.sum, measure_value, per=(key,)
            )
            measures[f"{dimension}_{metric}_old"] = Measure(
                F.sum, measure_value, HistorySpan.YEAR_OR_MORE_AGO, (key,)
            )
        volume = past_year_sum(f"{dimension}_all", f"{dimension}_all_old")
        no_shows = past_year_sum(f"{dimension}_missed", f"{dimension}_missed_old")
        output_columns |= {
            f"{dimension}_n": volume,
            f"{dimension}_no_show_rate": F.try_divide(no_shows, volume),
        }

    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    visits = deduplicate_appointments(
        appointments, *keys.values(), "appt_day", "appt_no_show"
    )
    return with_daily_history(visits, [], "appt_day", measures).select(
        "appt_id", *alias_columns(output_columns)
    )
