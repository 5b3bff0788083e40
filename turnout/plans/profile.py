"""Patient-level features that do not depend on a particular appointment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.columns import alias_columns
from turnout.functions.encode import to_flag
from turnout.functions.numbers import finite_or_null, zero_if_null
from turnout.functions.text import fold
from turnout.operators.joins import lookup_join
from turnout.plans.conditions import with_event_conditions
from turnout.plans.patients import (
    DEMOGRAPHICS,
    demographic_columns,
    home_zip,
    study_patients,
    with_income_band,
)
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study


def patient_profile(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per study patient: demographics, income band, location and past conditions.

    If a ZIP has conflicting rows, the most complete one is used, with ties broken by highest
    income. ``n_zip_versions`` is the number of distinct rows for the ZIP, or 0 if none matched.
    """
    tables = Warehouse(spark, source)
    zip_areas = _select_best_zip_rows(tables["zip_areas"])
    registration_cols = ["pat_responsible_provider_id", "pat_date_of_birth"]
    patients = study_patients(
        tables,
        study,
        *registration_cols,
        *alias_columns(demographic_columns()),
        "pat_income",
        home_zip(),
    )
    profiles = lookup_join(
        with_income_band(patients, zip_areas), zip_areas.drop("income"), "zip"
    ).select(
        "pat_id",
        *registration_cols,
        *DEMOGRAPHICS,
        "income",
        "imputed",
        F.col("lat").alias("pat_lat"),
        F.col("lng").alias("pat_lng"),
        zero_if_null("n_zip_versions").alias("n_zip_versions"),
    )
    return with_event_conditions(profiles, tables, study)


def _select_best_zip_rows(zip_areas: DataFrame) -> DataFrame:
    value_cols = ("income", "lat", "lng")
    n_populated = sum(to_flag(finite_or_null(name).isNotNull()) for name in value_cols)
    return (
        zip_areas.select(fold("zip").alias("zip"), *value_cols)
        .distinct()
        .groupBy("zip")
        .agg(
            F.count("*").alias("n_zip_versions"),
            F.max(F.struct(n_populated, *value_cols)).alias("best"),
        )
        .select("zip", "n_zip_versions", *(f"best.{name}" for name in value_cols))
    )
