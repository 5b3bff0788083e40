"""Patient attendance history before each appointment, as defined by the feature table.

History consists of the patient's rows on strictly earlier days of the study window. A re-sent
(duplicate) row counts twice in the rates and the past-year count, but only once in the number of
appointments.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.columns import alias_columns
from turnout.functions.dates import to_calendar_date, timestamp_ntz_literal
from turnout.functions.encode import bucketize, to_flag
from turnout.functions.numbers import zero_if_null
from turnout.operators.history import Measure, HistorySpan, past_year_sum, with_history
from turnout.operators.skew import SkewedKey, Transform
from turnout.plans.appointments import LABELS, patient_appointments
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study

# Column names for each label's historical rate and previous value, in the order of LABELS.
RATES = ("kept_perc", "can_perc", "resch_perc", "no_show_perc")
LAST_LABELS = ("last_appt_kept", "last_appt_can", "last_appt_resc", "last_appt_no_show")


def weighted_visits(
    appointments: DataFrame, study: Study, *columns: Column | str
) -> DataFrame:
    """Select the columns needed to compute history, plus the given columns.

    A row's ``weight`` in the history of later rows is 1, or 0 if its outcome is not yet final.
    """
    weight = to_flag(
        F.col("appt_at") < timestamp_ntz_literal(study.settled_until)
    ).alias("weight")
    required_columns = ["appt_id", "pat_id", "appt_at", "appt_day", *LABELS, weight]
    return appointments.select(*required_columns, *columns)


def with_prior_rates(appointments: DataFrame, study: Study) -> DataFrame:
    """Return one row per appointment with its labels and only the history counts and ``RATES``."""
    visits = weighted_visits(appointments, study)
    patient_key = SkewedKey(appointments, "pat_id")
    history = with_history(
        visits,
        patient_key,
        "appt_day",
        _volume_measures(),
        collapse=_sum_duplicate_weights,
    )
    return history.withColumns(_volume_columns())


def with_attendance(
    visits: DataFrame, patient_key: SkewedKey, per_day: Transform | None = None
) -> DataFrame:
    """Collapse duplicate rows and add the ``attendance_history`` columns.

    Args:
        visits: Output of ``weighted_visits``, including ``appt_provider_id``.
        per_day: Passed through to ``with_history``.
    """
    is_settled = F.col("weight") > 0
    measures = _volume_measures() | {
        "previous": Measure(
            F.max, F.when(is_settled, F.struct("appt_at", "appt_id", *LABELS))
        ),
        "first_of_day": Measure(
            F.min, F.struct("appt_at", "appt_id"), HistorySpan.SAME_DAY
        ),
        "met_provider": Measure(F.max, is_settled, per=("appt_provider_id",)),
    }
    days_since_previous = F.datediff("appt_day", to_calendar_date("previous.appt_at"))
    history = with_history(
        visits, patient_key, "appt_day", measures, per_day, _sum_duplicate_weights
    )
    history = history.withColumns(
        {
            **_volume_columns(),
            "no_prev_appt": to_flag(F.isnull("previous")),
            "first_appt_w_prov": to_flag(
                F.isnotnull("appt_provider_id") & F.col("met_provider")
            ),
            "days_last_appointment": bucketize(
                days_since_previous, rules.DAY_GAP_BANDS
            ),
        }
    )
    return _with_last_labels(history).drop(*measures)


def _sum_duplicate_weights(visits: DataFrame) -> DataFrame:
    group_keys = [name for name in visits.columns if name != "weight"]
    return visits.groupBy(*group_keys).agg(F.sum("weight").alias("weight"))


def _volume_measures() -> dict[str, Measure]:
    weight = F.col("weight")
    return {
        "n_visits": Measure(F.sum, to_flag(weight > 0)),
        "n_rows": Measure(F.sum, weight),
        "n_old_rows": Measure(F.sum, weight, HistorySpan.YEAR_OR_MORE_AGO),
        **{f"n_{label}": Measure(F.sum, weight * F.col(label)) for label in LABELS},
    }


def _volume_columns() -> dict[str, Column]:
    return {
        "previous_appointments": zero_if_null("n_visits"),
        "appointment_within_year": past_year_sum("n_rows", "n_old_rows"),
        **{
            rate: F.try_divide(f"n_{label}", "n_rows")
            for rate, label in zip(RATES, LABELS, strict=True)
        },
    }


def _with_last_labels(history: DataFrame) -> DataFrame:
    """Add the labels of the immediately preceding row, if that row is on an earlier day.

    Only the first row of a day qualifies. Its duplicates do not, so where their values would
    differ, the appointment gets a second row with zeros. ``copy_no`` is zero-based.
    """
    has_labels = F.greatest(*(f"previous.{label}" for label in LABELS)) == 1
    inherits_labels = to_flag(
        (F.col("appt_id") == F.col("first_of_day.appt_id")) & has_labels
    )
    last_duplicate_inherits = F.when(F.col("weight") > 1, 0).otherwise(inherits_labels)
    last_labels = {
        name: F.col("inherits") * zero_if_null(f"previous.{label}")
        for name, label in zip(LAST_LABELS, LABELS, strict=True)
    }
    variants = F.posexplode(F.sequence(last_duplicate_inherits, inherits_labels)).alias(
        "copy_no", "inherits"
    )
    return history.select("*", variants).withColumns(last_labels).drop("inherits")


def rate_band_columns() -> dict[str, Column]:
    """Bucket the past-year visit count and the four prior rates into their published bands."""
    visits_in_year = F.col("appointment_within_year")
    return {
        "appt_within_year": bucketize(visits_in_year, rules.YEARLY_VISIT_BANDS),
        "kept_perc": _rate_band(F.col("kept_perc"), F.col("previous_appointments") > 1),
        **{
            rate: _rate_band(F.col(rate), visits_in_year > 1)
            for rate in ("resch_perc", "can_perc", "no_show_perc")
        },
    }


def _rate_band(rate: Column, has_enough_history: Column) -> Column:
    band = bucketize(rate, rules.RATE_BANDS, rules.OTHER_RATE)
    return F.when((rate == 0) & has_enough_history, rules.NEVER_RATE).otherwise(band)


def attendance_history(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the patient's visit frequency, recency and outcome rates before each appointment.

    Despite its name, ``first_appt_w_prov`` is 1 if the patient has had this provider before.
    The rates are null when there is no history.
    """
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    visits = weighted_visits(appointments, study, "appt_provider_id")
    return with_attendance(visits, SkewedKey(appointments, "pat_id")).select(
        "appt_id",
        "previous_appointments",
        "no_prev_appt",
        "first_appt_w_prov",
        "days_last_appointment",
        "appointment_within_year",
        *RATES,
        *LAST_LABELS,
    )


def prior_rate_bands(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the patient's banded prior outcome rates and past-year visit count per appointment."""
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    return with_prior_rates(appointments, study).select(
        "appt_id", *alias_columns(rate_band_columns())
    )
