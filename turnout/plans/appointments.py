"""Appointment preprocessing for all jobs: drop deleted rows, label, filter to the study window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.columns import alias_columns
from turnout.functions.dates import (
    to_calendar_date,
    timestamp_ntz_literal,
    shift_months,
)
from turnout.functions.encode import bucketize, case_when, to_flag
from turnout.functions.numbers import zero_if_null
from turnout.functions.text import is_in, like_any
from turnout.operators.sequences import with_preceding_aggregate
from turnout.operators.skew import SkewedKey
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, HOLDBACK_MONTHS, Study

LABELS = ("appt_kept", "appt_can", "appt_resch", "appt_no_show")
OUTCOMES = ("kept", "rescheduled", "cancelled", "no_show")
UNKNOWN_OUTCOME = "unknown"


def live_appointments(appointments: DataFrame) -> DataFrame:
    """Return non-deleted source rows, including duplicates, with the shared derived columns.

    The four 0/1 ``LABELS`` are independent: contradictory indicators set several, and a null
    indicator rules out a no-show. ``appt_can`` follows the *rescheduled* indicator and
    ``appt_resch`` the *cancel* indicator, as consumers of the feature table expect.
    ``outcome`` is the first of ``OUTCOMES`` that applies, without that swap.
    """
    is_kept = is_in("appt_kept_ind", rules.KEPT_VALUES)
    is_rescheduled = is_in("appt_rescheduled_ind", rules.YES_VALUES)
    is_cancelled = is_in("appt_cancel_ind", rules.YES_VALUES)
    predicates = (
        is_kept,
        is_rescheduled,
        is_cancelled,
        ~(is_kept | is_rescheduled | is_cancelled),
    )
    day = to_calendar_date("appt_date")
    return (
        appointments.filter(is_in("appt_delete_ind", rules.NOT_DELETED_VALUES))
        .withColumns(
            {
                **{
                    label: to_flag(predicate)
                    for label, predicate in zip(LABELS, predicates, strict=True)
                },
                "outcome": case_when(
                    zip(predicates, OUTCOMES, strict=True), UNKNOWN_OUTCOME
                ),
                "appt_reason": F.replace("appt_reason", F.lit(",")),
                "appt_day": day,
                "appt_month": F.trunc(day, "month"),
                "lead_days": F.datediff(day, to_calendar_date("appt_create_timestamp")),
            }
        )
        .withColumnsRenamed({"appt_patient_id": "pat_id", "appt_date": "appt_at"})
    )


def study_appointments(appointments: DataFrame, study: Study) -> DataFrame:
    """Return ``live_appointments`` filtered to the study window."""
    return live_appointments(appointments).filter(in_study_window(study))


def patient_appointments(appointments: DataFrame, study: Study) -> DataFrame:
    """Return ``study_appointments`` with a non-null ``pat_id``, even if the patient is unknown."""
    return study_appointments(appointments, study).filter(F.isnotnull("pat_id"))


def in_study_window(study: Study) -> Column:
    """Return whether an appointment falls strictly between the study's start and end."""
    return (F.col("appt_at") > timestamp_ntz_literal(study.start)) & (
        F.col("appt_at") < timestamp_ntz_literal(study.end)
    )


def deduplicate_appointments(
    appointments: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``appt_id`` and the given columns, dropping duplicates of re-sent appointments.

    Rows with the same id are exact duplicates, so ``distinct`` is sufficient. It removes
    duplicates map-side and shuffles only the requested columns.
    """
    return appointments.select("appt_id", *columns).distinct()


def is_late_arriving() -> Column:
    """Return whether an appointment was loaded into the warehouse after the holdback period."""
    return F.col("loaded_at") > shift_months(F.col("appt_at"), HOLDBACK_MONTHS)


def is_still_booked() -> Column:
    """Return whether an appointment has been neither cancelled nor rescheduled."""
    return (F.col("appt_can") == 0) & (F.col("appt_resch") == 0)


def weekday(study: Study) -> Column:
    """Return the appointment's day of the week, 1 to 7 from the study's first weekday."""
    return (F.weekday("appt_day") + (7 - study.first_weekday)) % 7 + 1


def time_of_day() -> Column:
    """Bucket the appointment's start hour into a time-of-day band."""
    return bucketize(F.hour("appt_at"), rules.TIME_OF_DAY_BANDS)


def calendar_columns(study: Study) -> dict[str, Column]:
    """Build calendar features. If the week starts on Sunday, ``weekend`` is Friday and Saturday."""
    day_of_week = weekday(study)
    return {
        "time_of_day": time_of_day(),
        "season": bucketize(F.month("appt_day"), rules.SEASON_BANDS),
        **{
            f"weekday_{number}": to_flag(day_of_week == number)
            for number in range(1, 6)
        },
        "weekend": to_flag(day_of_week > 5),
        "days_made_in_advance": bucketize(F.col("lead_days"), rules.DAY_GAP_BANDS),
    }


def reason_columns() -> dict[str, Column]:
    """Build an independent 0/1 flag for each visit type."""
    return {
        name: to_flag(like_any("appt_reason", patterns))
        for name, patterns in rules.REASON_PATTERNS.items()
    }


def base_appointments(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return labelled appointments in the study window, numbered per patient, newest first.

    Duplicates are kept and get consecutive row numbers. Rows with a null ``pat_id`` are numbered
    as one group.
    """
    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    columns = [
        "pat_id",
        "appt_id",
        "appt_provider_id",
        "appt_location_id",
        *LABELS,
        "appt_reason",
    ]
    numbered = with_preceding_aggregate(
        appointments.select(*columns, "appt_at"),
        SkewedKey(appointments, "pat_id"),
        order=[F.desc("appt_at"), F.desc("appt_id")],
        name="n_newer",
        combine=F.sum,
        value=F.lit(1),
    )
    return numbered.select(
        *columns,
        to_calendar_date("appt_at").alias("appt_date"),
        (zero_if_null("n_newer") + 1).alias("rownum"),
    )


def calendar_features(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return calendar and booking lead time features for each appointment."""
    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    visits = deduplicate_appointments(appointments, "appt_at", "appt_day", "lead_days")
    return visits.select("appt_id", *alias_columns(calendar_columns(study)))


def reason_flags(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Derive visit type flags from the free-text reason, for appointments that have one."""
    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    return deduplicate_appointments(
        appointments.filter(F.isnotnull("appt_reason")),
        *alias_columns(reason_columns()),
    )
