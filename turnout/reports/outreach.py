"""Patient outreach lists for care teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.aggregates import sum_if
from turnout.functions.dates import to_calendar_date, timestamp_ntz_literal
from turnout.functions.encode import to_flag
from turnout.operators.joins import lookup_join
from turnout.operators.sequences import top_n_per_group
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import (
    live_appointments,
    deduplicate_appointments,
    patient_appointments,
    is_still_booked,
)
from turnout.plans.conditions import condition_flag_aggs, chart_evidence
from turnout.plans.patients import live_patients, is_responsible_provider
from turnout.plans.tallies import count_aggs
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study, add_months

_CHRONIC_CONDITIONS = ("diabetes", "depression")


def top_no_show_patients(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY, places: int = 20
) -> DataFrame:
    """Return each clinic's top live patients by no-shows, breaking ties by fewest appointments."""
    tables = Warehouse(spark, source)
    appointments = patient_appointments(tables["appointments"], study)
    last_no_show_day = F.max(F.when(F.col("appt_no_show") == 1, F.col("appt_day")))
    no_show_patients = (
        deduplicate_appointments(
            appointments, "pat_id", "appt_location_id", "appt_day", "appt_no_show"
        )
        .filter(F.isnotnull("appt_location_id"))
        .groupBy("appt_location_id", "pat_id")
        .agg(*count_aggs(), last_no_show_day.alias("last_no_show_day"))
        .filter(F.col("n_no_show") > 0)
        .join(live_patients(tables["patients"]), "pat_id", "semi")
    )
    sort_order = [F.desc("n_no_show"), "n_appointments", "pat_id"]
    return top_n_per_group(
        no_show_patients, ["appt_location_id"], sort_order, places
    ).select(
        "appt_location_id",
        "place",
        "pat_id",
        "n_appointments",
        "n_no_show",
        "last_no_show_day",
    )


def lapsed_chronic_patients(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY, months: int = 12
) -> DataFrame:
    """Find patients with diabetes or depression and no recent kept visit or upcoming booking."""
    tables = Warehouse(spark, source)
    chronic_patients = (
        chart_evidence(tables["diagnoses"])
        .filter(F.col("condition_name").isin(*_CHRONIC_CONDITIONS))
        .groupBy("pat_id")
        .agg(*condition_flag_aggs(_CHRONIC_CONDITIONS))
        .join(live_patients(tables["patients"]), "pat_id", "semi")
    )
    is_past = F.col("appt_at") < timestamp_ntz_literal(study.now)
    patient_activity = (
        live_appointments(tables["appointments"])
        .groupBy("pat_id")
        .agg(
            F.max(F.when(is_past & (F.col("appt_kept") == 1), F.col("appt_at"))).alias(
                "last_kept"
            ),
            F.max(~is_past & is_still_booked()).alias("booked"),
        )
    )
    has_recent_visit = F.col("last_kept") >= timestamp_ntz_literal(
        add_months(study.now, -months)
    )
    return (
        chronic_patients.join(patient_activity, "pat_id", "left")
        .filter(to_flag(has_recent_visit | F.col("booked")) == 0)
        .select(
            "pat_id",
            *_CHRONIC_CONDITIONS,
            to_calendar_date("last_kept").alias("last_kept_day")
        )
    )


def continuity_of_care(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each patient's share of kept visits with their responsible and most-seen providers.

    A large gap between the two suggests that the wrong provider is on record.
    """
    tables = Warehouse(spark, source)
    appointments = patient_appointments(tables["appointments"], study).filter(
        (F.col("appt_kept") == 1) & F.isnotnull("appt_provider_id")
    )
    visit_counts = (
        deduplicate_appointments(appointments, "pat_id", "appt_provider_id")
        .groupBy("pat_id", "appt_provider_id")
        .count()
    )
    patients = live_patients(tables["patients"], "pat_responsible_provider_id")
    top_provider = F.min(F.struct(-F.col("count"), "appt_provider_id"))
    return (
        lookup_join(visit_counts, patients, SkewedKey(appointments, "pat_id"), "inner")
        .groupBy("pat_id")
        .agg(
            F.sum("count").alias("n_visits"),
            F.count("*").alias("n_providers"),
            top_provider.appt_provider_id.alias("top_provider_id"),
            (F.max("count") / F.sum("count")).alias("top_provider_share"),
            (sum_if(is_responsible_provider(), "count") / F.sum("count")).alias(
                "responsible_share"
            ),
        )
    )
