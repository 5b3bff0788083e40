"""Audits of individual feature rules for ambiguity, incomplete coverage and data leakage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.columns import explode_entries
from turnout.functions.dates import to_calendar_date
from turnout.functions.encode import case_when, to_flag
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import deduplicate_appointments, patient_appointments
from turnout.plans.attendance import RATES, rate_band_columns, with_prior_rates
from turnout.plans.conditions import (
    ALL_CONDITIONS,
    PUBLISHED_CONDITIONS,
    chart_evidence,
    event_evidence,
    union_evidence,
)
from turnout.plans.insurance import active_coverage, visits_with_coverage
from turnout.plans.patients import live_patients
from turnout.sources import Source, Warehouse
from turnout.sources.literals import literal_dataframe
from turnout.study import DEFAULT_STUDY, Study


def insurance_conflicts(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return appointments with multiple active insurance types, and the two highest-ranked types.

    ``tied`` flags rows where both policies started together, so code order was the tiebreaker.
    """
    tables = Warehouse(spark, source)
    appointments = patient_appointments(tables["appointments"], study)
    with_coverage = visits_with_coverage(appointments, tables, study).withColumn(
        "cover", active_coverage()
    )
    first = F.get("cover", 0)
    second = F.get("cover", 1)
    return with_coverage.filter(F.array_size("cover") > 1).select(
        "appt_id",
        F.array_size("cover").alias("n_kinds"),
        first.insurance.alias("insurance"),
        second.insurance.alias("second_insurance"),
        to_flag(first.policy_start_dt == second.policy_start_dt).alias("tied"),
    )


def last_rate_band_audit(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Break down the last (catch-all) band of each prior-rate feature by cause, with no-show rates.

    The band mixes high rates, patients with no history, zero rates based on too little history,
    and rates that fall between the other bands. If the no-show rates of these groups differ
    widely, the band hides signal from a model.
    """
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    bands = rate_band_columns()
    max_banded_rate = max(upper_bound for _, upper_bound, _ in rules.RATE_BANDS)

    def classify_cause(rate_name: str) -> Column:
        rate = F.col(rate_name)
        causes = (
            (rate.isNull(), "no_history"),
            (rate == 0, "little_history"),
            (rate > max_banded_rate, "high_rate"),
        )
        return F.when(
            bands[rate_name] == rules.OTHER_RATE, case_when(causes, "between_bands")
        )

    feature_causes = explode_entries(
        "feature", {name: {"cause": classify_cause(name)} for name in RATES}
    )
    return (
        with_prior_rates(appointments, study)
        .select(feature_causes, "appt_no_show")
        .filter(F.isnotnull("cause"))
        .groupBy("feature", "cause")
        .agg(
            F.count("*").alias("n_appointments"),
            F.avg("appt_no_show").alias("no_show_rate"),
        )
    )


def condition_source_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-deleted patients per condition with evidence in the chart, in events or in both.

    A site with low chart-only and events-only counts can drop one of the two sources.
    """
    tables = Warehouse(spark, source)
    evidence = union_evidence(
        chart_evidence(tables["diagnoses"]),
        event_evidence(tables["clinical_events"], tables),
    )
    in_chart = F.col("by_chart")
    in_events = F.col("by_events")
    counts = (
        evidence.groupBy("pat_id", "condition_name")
        .agg(
            F.max("charted").alias("by_chart"),
            F.max(~F.col("charted")).alias("by_events"),
        )
        .join(live_patients(tables["patients"]), "pat_id", "semi")
        .groupBy("condition_name")
        .agg(
            F.count_if(in_chart & in_events).alias("n_both"),
            F.count_if(~in_events).alias("n_chart_only"),
            F.count_if(~in_chart).alias("n_events_only"),
        )
    )
    conditions = literal_dataframe(spark, zip(ALL_CONDITIONS), "condition_name string")
    return conditions.join(counts, "condition_name", "left").fillna(0)


def diagnosis_leakage(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the chart flags based only on future diagnoses, per condition and year.

    The feature table uses diagnoses regardless of date. A flag has *leaked* if its earliest dated
    diagnosis is on or after the appointment date, and so was not available at prediction time.
    """
    tables = Warehouse(spark, source)
    onsets = (
        chart_evidence(tables["diagnoses"])
        .filter(F.col("condition_name").isin(*PUBLISHED_CONDITIONS))
        .groupBy("pat_id", "condition_name")
        .agg(F.min(to_calendar_date("first_at")).alias("first_day"))
    )
    appointments = patient_appointments(tables["appointments"], study)
    flagged = lookup_join(
        deduplicate_appointments(appointments, "pat_id", "appt_day"),
        onsets,
        SkewedKey(appointments, "pat_id"),
        "inner",
    )
    return (
        flagged.groupBy("condition_name", F.year("appt_day").alias("appt_year"))
        .agg(
            F.count("*").alias("n_flagged"),
            F.count_if(F.isnull("first_day")).alias("n_undated"),
            F.count_if(F.col("first_day") >= F.col("appt_day")).alias("n_leaked"),
        )
        .withColumn("leaked_share", F.try_divide("n_leaked", "n_flagged"))
    )
