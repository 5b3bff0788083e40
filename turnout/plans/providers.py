"""Provider features: specialty flags and whether an appointment is at the usual clinic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.columns import alias_columns
from turnout.functions.encode import to_flag
from turnout.functions.text import like_any
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import deduplicate_appointments, study_appointments
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study

SPECIALTIES = tuple(rules.TYPED_SPECIALTY_PATTERNS)


def with_provider(
    visits: DataFrame, providers: DataFrame, provider_key: SkewedKey, n_rows: int = 0
) -> DataFrame:
    """Add ``appt_prov_usual_loc`` and ``specialties``, a struct of flags or null if unknown.

    Specialty patterns are evaluated once per provider, not once per appointment.

    Args:
        n_rows: Passed through to ``lookup_join``.
    """
    specialty_flags = {
        name: to_flag(
            like_any("prov_specialty_1", rules.CLEANED_SPECIALTY_PATTERNS[name])
            | like_any(
                "prov_specialty_unscrubbed", rules.TYPED_SPECIALTY_PATTERNS[name]
            )
        )
        for name in SPECIALTIES
    }
    provider_lookup = providers.select(
        F.col("prov_id").alias(provider_key.name),
        "prov_usual_location_id",
        F.struct(*alias_columns(specialty_flags)).alias("specialties"),
    )
    at_usual_clinic = F.col("appt_location_id") == F.col("prov_usual_location_id")
    return (
        lookup_join(visits, provider_lookup, provider_key, n_rows=n_rows)
        .withColumn("appt_prov_usual_loc", to_flag(at_usual_clinic))
        .drop("prov_usual_location_id")
    )


def provider_features(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the provider's specialty flags and usual-clinic flag for each appointment."""
    tables = Warehouse(spark, source)
    appointments = study_appointments(tables["appointments"], study)
    visits = deduplicate_appointments(
        appointments, "appt_provider_id", "appt_location_id"
    )
    enriched_visits = with_provider(
        visits, tables["providers"], SkewedKey(appointments, "appt_provider_id")
    )
    return enriched_visits.select("appt_id", "appt_prov_usual_loc", "specialties.*")
