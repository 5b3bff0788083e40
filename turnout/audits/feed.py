"""Audits of the appointment feed: dropped rows, invalid outcomes and late-arriving data."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.dates import to_calendar_date, timestamp_ntz_literal
from turnout.functions.encode import case_when, to_flag
from turnout.functions.text import is_in
from turnout.operators.joins import lookup_join
from turnout.operators.sequences import repeat_rows
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import (
    LABELS,
    is_late_arriving,
    deduplicate_appointments,
    study_appointments,
)
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import new_scratch_path
from turnout.sources.sinks import overwrite_table
from turnout.study import DEFAULT_STUDY, Study

_STATUS_INDICATOR_COLUMNS = ("appt_kept_ind", "appt_rescheduled_ind", "appt_cancel_ind")
_PUBLISHED = "published"


def appointment_attrition(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Count source rows by filter outcome: published, or the first rejection reason that applies.

    Rejected rows are written to a quarantine table with all their columns and the reason in
    ``fate``. The counts per ``fate`` sum to the source row count.

    Args:
        target: The quarantine table. Defaults to a new directory under ``spark.checkpoint.dir``.
    """
    tables = Warehouse(spark, source)
    appointments = tables["appointments"]
    patient_key = SkewedKey(appointments, "appt_patient_id")

    row_counts = appointments.groupBy(*appointments.columns).count()
    duplicates = repeat_rows(row_counts, F.col("count") - 1).withColumn(
        "fate", F.lit("repeat")
    )
    rejected = _with_filter_outcome(row_counts, patient_key, tables, study).filter(
        F.col("fate") != _PUBLISHED
    )
    quarantine = overwrite_table(
        rejected.unionByName(duplicates).select(*appointments.columns, "fate"),
        target or new_scratch_path(spark, "quarantine"),
    )

    published = _with_filter_outcome(appointments, patient_key, tables, study).filter(
        F.col("fate") == _PUBLISHED
    )
    filter_outcomes = quarantine.select("fate").union(
        deduplicate_appointments(published, "fate").select("fate")
    )
    return filter_outcomes.groupBy("fate").agg(F.count("*").alias("n_rows"))


def _with_filter_outcome(
    df: DataFrame, patient_key: SkewedKey, tables: Warehouse, study: Study
) -> DataFrame:
    patients = tables["patients"].select(
        F.col("pat_id").alias(patient_key.name),
        to_flag(is_in("pat_delete_ind", rules.NOT_DELETED_VALUES)).alias(
            "patient_live"
        ),
    )
    rejection_rules = (
        (to_flag(is_in("appt_delete_ind", rules.NOT_DELETED_VALUES)) == 0, "deleted"),
        (F.isnull("appt_date"), "no_date"),
        (F.col("appt_date") <= timestamp_ntz_literal(study.start), "before_window"),
        (F.col("appt_date") >= timestamp_ntz_literal(study.end), "after_window"),
        (F.isnull("patient_live"), "unknown_patient"),
        (F.col("patient_live") == 0, "deleted_patient"),
        (F.isnull("appt_reason"), "no_reason"),
    )
    joined = lookup_join(df, patients.distinct(), patient_key)
    return joined.select(
        *df.columns, case_when(rejection_rules, _PUBLISHED).alias("fate")
    )


def outcome_indicator_audit(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count appointments per clinic with no label, multiple labels or an unexpected indicator."""
    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    n_labels = sum(F.col(label) for label in LABELS)
    has_unexpected_value = reduce(
        or_,
        (
            ~is_in(name, rules.EXPECTED_INDICATOR_VALUES)
            for name in _STATUS_INDICATOR_COLUMNS
        ),
    )
    visits = deduplicate_appointments(
        appointments,
        "appt_location_id",
        n_labels.alias("n_labels"),
        has_unexpected_value.alias("odd"),
    )
    return visits.groupBy("appt_location_id").agg(
        F.count("*").alias("n_appointments"),
        F.count_if(F.col("n_labels") == 0).alias("n_unlabelled"),
        F.count_if(F.col("n_labels") > 1).alias("n_contradictory"),
        F.count_if("odd").alias("n_odd_value"),
    )


def late_arrival_profile(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize the delay between the appointment date and the warehouse load, per month.

    ``n_after_holdback`` counts rows that a refresh can miss despite holding back the last month.
    """
    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    delay_days = F.datediff(to_calendar_date("loaded_at"), "appt_day")
    visits = deduplicate_appointments(
        appointments,
        "appt_month",
        delay_days.alias("delay"),
        is_late_arriving().alias("late"),
    )
    return visits.groupBy("appt_month").agg(
        F.count("*").alias("n_appointments"),
        F.count_if(F.col("delay") > 7).alias("n_over_week"),
        F.count_if("late").alias("n_after_holdback"),
        F.max("delay").alias("max_delay_days"),
    )
