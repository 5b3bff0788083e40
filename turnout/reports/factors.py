"""No-show rates by potential explanatory factor."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.aggregates import sum_if
from turnout.functions.columns import alias_columns, explode_entries
from turnout.plans.appointments import (
    LABELS,
    calendar_columns,
    deduplicate_appointments,
    patient_appointments,
    study_appointments,
)
from turnout.plans.conditions import ALL_CONDITIONS, condition_flag_aggs, chart_evidence
from turnout.plans.features import appointment_features
from turnout.plans.insurance import visits_with_coverage, insurance_code
from turnout.plans.layout import FEATURES
from turnout.plans.patients import (
    age_band,
    demographic_columns,
    home_zip,
    live_patient_visits,
    live_patients,
)
from turnout.plans.places import ROUTE_KEYS, distance_band, with_distance_miles
from turnout.plans.tallies import (
    sum_count_aggs,
    label_rate_aggs,
    count_aggs,
    with_no_show_rate,
)
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study


def feature_level_outcome_rates(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the row count and the four label rates for each level of every feature."""
    return level_outcome_rates(appointment_features(spark, source, study))


def level_outcome_rates(features: DataFrame) -> DataFrame:
    """Compute ``feature_level_outcome_rates`` for an existing feature table in a single pass.

    Levels are returned as strings. Null is treated as its own level.
    """

    def build_level_fields(name: str, dtype: str) -> dict[str, Column]:
        null_fields = {
            "word": F.lit(None).cast("string"),
            "code": F.lit(None).cast("int"),
        }
        return null_fields | {"word" if dtype == "string" else "code": F.col(name)}

    levels = {
        name: build_level_fields(name, dtype)
        for name, dtype in features.select(*FEATURES).dtypes
    }
    level_string = F.coalesce("word", F.col("code").cast("string")).alias(
        "feature_level"
    )
    return (
        features.select(*LABELS, explode_entries("feature", levels))
        .groupBy("feature", "word", "code")
        .agg(level_string, F.count("*").alias("n_rows"), *label_rate_aggs())
        .drop("word", "code")
    )


def calendar_feature_drift(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the yearly share and no-show rate for each level of three calendar features."""
    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    calendar = calendar_columns(study)
    tracked_features = {
        name: calendar[name]
        for name in ("time_of_day", "season", "days_made_in_advance")
    }
    levels = {
        name: {
            "feature_level": F.coalesce(F.col(name).cast("string"), F.lit("unknown"))
        }
        for name in tracked_features
    }
    counts = (
        deduplicate_appointments(
            appointments, "appt_at", "appt_day", "lead_days", "appt_no_show"
        )
        .groupBy(
            F.year("appt_day").alias("appt_year"), *alias_columns(tracked_features)
        )
        .agg(*count_aggs())
        .select(
            explode_entries("feature", levels),
            "appt_year",
            "n_appointments",
            "n_no_show",
        )
        .groupBy("feature", "feature_level", "appt_year")
        .agg(*sum_count_aggs())
    )
    yearly_total = F.sum("n_appointments").over(
        Window.partitionBy("feature", "appt_year")
    )
    shares = counts.withColumn("share", F.col("n_appointments") / yearly_total)
    return with_no_show_rate(shares).drop("n_no_show")


def no_show_by_insurance_and_age(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the no-show rate by insurance as of the appointment date and patient age band."""
    tables = Warehouse(spark, source)
    appointments = patient_appointments(tables["appointments"], study)
    patients = live_patients(tables["patients"], "pat_date_of_birth")
    visits = visits_with_coverage(
        appointments, tables, study, "appt_no_show", patients=patients
    )
    grouped_visits = visits.groupBy(insurance_code(), age_band().alias("pat_age"))
    return with_no_show_rate(grouped_visits.agg(*count_aggs()))


def no_show_by_distance(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each clinic's no-show rate by patient travel distance.

    If coordinates conflict, the shortest distance is used, so each appointment is counted once.
    """
    tables = Warehouse(spark, source)
    visits = live_patient_visits(
        tables, study, ["appt_location_id", "appt_no_show"], [home_zip()]
    )
    route_counts = visits.groupBy(*ROUTE_KEYS).agg(*count_aggs())
    distances_by_route = with_distance_miles(route_counts, tables, study).groupBy(
        *route_counts.columns
    )
    total_miles = F.sum(F.col("miles") * F.col("n_appointments"))
    mean_miles = F.try_divide(
        total_miles, sum_if(F.isnotnull("miles"), "n_appointments")
    )
    return (
        distances_by_route.agg(F.min("miles").alias("miles"))
        .groupBy("appt_location_id", distance_band(F.col("miles")).alias("appt_dist"))
        .agg(
            *sum_count_aggs(),
            (F.sum("n_no_show") / F.sum("n_appointments")).alias("no_show_rate"),
            mean_miles.alias("mean_miles"),
        )
    )


def no_show_by_demographics(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute no-show rates by race, language and gender, to assess these features' fairness."""
    tables = Warehouse(spark, source)
    demographics = demographic_columns()
    levels = {
        name: {"feature_level": demographics[name]}
        for name in ("race", "language", "gender")
    }
    patients = live_patients(tables["patients"], "pat_race", "pat_language", "pat_sex")
    return with_no_show_rate(
        _count_by_patient(tables, study)
        .join(patients, "pat_id")
        .select(explode_entries("feature", levels), "n_appointments", "n_no_show")
        .groupBy("feature", "feature_level")
        .agg(F.count("*").alias("n_patients"), *sum_count_aggs())
    )


def no_show_by_condition(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the no-show rates of patients with and without each charted condition."""
    tables = Warehouse(spark, source)
    evidence_by_patient = chart_evidence(tables["diagnoses"]).groupBy("pat_id")
    patients = _count_by_patient(tables, study).join(
        evidence_by_patient.agg(*condition_flag_aggs(ALL_CONDITIONS)), "pat_id", "left"
    )

    def build_rate_agg(predicate: Column) -> Column:
        return F.try_divide(
            sum_if(predicate, "n_no_show"), sum_if(predicate, "n_appointments")
        )

    def build_comparison_aggs(has_condition: Column) -> dict[str, Column]:
        return {
            "n_appointments": sum_if(has_condition, "n_appointments"),
            "rate_with": build_rate_agg(has_condition),
            "rate_without": build_rate_agg(~has_condition),
        }

    comparisons = {
        name: build_comparison_aggs(F.col(name).eqNullSafe(1))
        for name in ALL_CONDITIONS
    }
    rates = patients.agg(explode_entries("condition_name", comparisons))
    return rates.withColumn("risk_ratio", F.try_divide("rate_with", "rate_without"))


def _count_by_patient(tables: Warehouse, study: Study) -> DataFrame:
    appointments = patient_appointments(tables["appointments"], study)
    return (
        deduplicate_appointments(appointments, "pat_id", "appt_no_show")
        .groupBy("pat_id")
        .agg(*count_aggs())
    )
