"""Patient registration attributes: demographics, age, income and responsible provider."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.columns import alias_columns
from turnout.functions.encode import bucketize, to_flag, recode
from turnout.functions.numbers import finite_or_null, parse_nonzero_amount
from turnout.functions.text import fold, is_in
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import deduplicate_appointments, patient_appointments
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study

DEMOGRAPHICS = ("pat_family_size", "ethnicity", "race", "language", "gender")


def live_patients(patients: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per non-deleted patient, with ``pat_id`` and the given columns."""
    non_deleted = patients.filter(is_in("pat_delete_ind", rules.NOT_DELETED_VALUES))
    return non_deleted.select("pat_id", *columns).distinct()


def study_patients(
    tables: Warehouse, study: Study, *columns: Column | str
) -> DataFrame:
    """Return the ``live_patients`` with an appointment in the study window."""
    patient_ids = (
        patient_appointments(tables["appointments"], study).select("pat_id").distinct()
    )
    return live_patients(tables["patients"], *columns).join(
        patient_ids, "pat_id", "semi"
    )


def live_patient_visits(
    tables: Warehouse,
    study: Study,
    visit_columns: Sequence[Column | str],
    patient_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Join deduplicated study appointments to non-deleted patients, with columns from both."""
    appointments = patient_appointments(tables["appointments"], study)
    patients = live_patients(tables["patients"], *patient_columns)
    visits = deduplicate_appointments(appointments, "pat_id", *visit_columns)
    return lookup_join(visits, patients, SkewedKey(appointments, "pat_id"), "inner")


def home_zip() -> Column:
    """Return the join key for ``zip_areas``: the normalized first five characters of the raw ZIP."""
    return fold(F.substring("pat_zip", 1, 5)).alias("zip")


def demographic_columns() -> dict[str, Column]:
    """Return expressions that encode patient demographics as category codes."""
    is_hispanic = is_in("pat_ethnicity", rules.HISPANIC_ETHNICITIES)
    return {
        "pat_family_size": bucketize(F.col("pat_family_size"), rules.FAMILY_SIZE_BANDS),
        "ethnicity": to_flag(is_hispanic | is_in("pat_race", rules.HISPANIC_RACES)),
        "race": recode("pat_race", rules.RACE_CODES, rules.OTHER_CATEGORY),
        "language": recode("pat_language", rules.LANGUAGE_CODES, rules.OTHER_CATEGORY),
        "gender": to_flag(is_in("pat_sex", rules.MALE_VALUES)),
    }


def age() -> Column:
    """Return the patient's age as the appointment year minus the birth year."""
    return F.year("appt_day") - F.year("pat_date_of_birth")


def age_band() -> Column:
    """Bucketize ``age`` into its published band."""
    return bucketize(age(), rules.AGE_BANDS, rules.OTHER_AGE)


def is_responsible_provider() -> Column:
    """Return whether the appointment is with the patient's responsible provider."""
    return F.col("appt_provider_id") == F.col("pat_responsible_provider_id")


def with_income_band(patients: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Replace ``pat_income`` with an ``income`` band and an ``imputed`` flag.

    Missing or invalid amounts are imputed from the typical income of the patient's ``zip``. If the
    ZIP has incomes in several bands, the patient gets one row per band. ``income_no`` is the
    zero-based index of those rows, and is null if no ZIP income was used.
    """

    def bucketize_income(amount: Column) -> Column:
        return bucketize(finite_or_null(amount), rules.INCOME_BANDS)

    distinct_bands = F.collect_set(
        F.struct(bucketize_income(F.round("income")).alias("band"))
    )
    bands_by_zip = zip_areas.groupBy(fold("zip").alias("income_zip")).agg(
        distinct_bands.alias("listed")
    )
    reported_income = F.col("pat_income")
    keyed_patients = patients.withColumn(
        "pat_income", parse_nonzero_amount(reported_income)
    ).withColumn("income_zip", F.when(reported_income.isNull(), F.col("zip")))
    income_columns = {
        "income": F.coalesce(bucketize_income(reported_income), "typical"),
        "imputed": to_flag(reported_income.isNull()),
    }
    return (
        lookup_join(keyed_patients, bands_by_zip, "income_zip")
        .select(
            "*",
            F.posexplode_outer(F.sort_array("listed.band")).alias(
                "income_no", "typical"
            ),
        )
        .withColumns(income_columns)
        .drop("pat_income", "income_zip", "listed", "typical")
    )


def patient_demographics(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return family size, ethnicity, race, language and gender codes for study patients."""
    return study_patients(
        Warehouse(spark, source), study, *alias_columns(demographic_columns())
    )


def patient_income_band(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return income bands for study patients, imputing missing values from their ZIP."""
    tables = Warehouse(spark, source)
    patients = study_patients(tables, study, "pat_income", home_zip())
    return with_income_band(patients, tables["zip_areas"]).select(
        "pat_id", "income", "imputed"
    )


def age_and_own_provider(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the patient's age and a responsible-provider flag for each appointment."""
    visits = live_patient_visits(
        Warehouse(spark, source),
        study,
        visit_columns=["appt_day", "appt_provider_id"],
        patient_columns=["pat_date_of_birth", "pat_responsible_provider_id"],
    )
    return visits.select(
        "appt_id",
        age().alias("age"),
        age_band().alias("pat_age"),
        to_flag(is_responsible_provider()).alias("appt_w_resp_prov"),
    )
