"""Build the feature table: four outcome labels and 53 categorical features per appointment.

Patient attributes are first consolidated into one row. Appointments are then shuffled by patient
only once, for both the history calculation and the join to those attributes.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.columns import alias_columns
from turnout.functions.dates import timestamp_ntz_literal
from turnout.functions.encode import to_flag
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import (
    calendar_columns,
    live_appointments,
    patient_appointments,
    reason_columns,
)
from turnout.plans.attendance import rate_band_columns, weighted_visits, with_attendance
from turnout.plans.conditions import is_recently_pregnant, with_merged_conditions
from turnout.plans.insurance import (
    insurance_code,
    policy_holder_key,
    build_policy_index,
    with_policy_starts,
)
from turnout.plans.layout import COLUMNS, KEYS
from turnout.plans.patients import (
    DEMOGRAPHICS,
    age_band,
    demographic_columns,
    home_zip,
    live_patients,
    is_responsible_provider,
    with_income_band,
)
from turnout.plans.places import clinic_points, with_distance_band, with_home_points
from turnout.plans.providers import with_provider
from turnout.session import limit_codegen_method_size
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize
from turnout.study import DEFAULT_STUDY, Study


def appointment_features(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    keep_keys: bool = False,
) -> DataFrame:
    """Return labels and features for appointments with a non-deleted patient and a reason.

    Distinct appointments with identical features are not deduplicated. An appointment has multiple
    rows only if its duplicate records, or conflicting lookup rows, produce different features.

    Args:
        keep_keys: Prepend the five key columns to the 57 published columns.
    """
    features = study_features(Warehouse(spark, source), study)
    return features.select(*(KEYS if keep_keys else ()), *COLUMNS)


def study_features(tables: Warehouse, study: Study) -> DataFrame:
    """Return the feature table with its key columns, ``appt_location_id`` and ``first_row``.

    ``first_row`` is true for exactly one row of each appointment.
    """
    appointments = patient_appointments(tables["appointments"], study)
    # Appointments without a reason count toward history but are excluded from the output.
    return _build_features(appointments, tables, study, until=study.end).filter(
        F.isnotnull("appt_reason")
    )


def upcoming_features(tables: Warehouse, study: Study) -> DataFrame:
    """Return the ``study_features`` columns for upcoming appointments, with or without a reason.

    History is based on appointments settled since the study start. Labels are not meaningful
    yet, except to identify cancelled bookings.
    """
    appt_at = F.col("appt_at")
    is_settled = (appt_at > timestamp_ntz_literal(study.start)) & (
        appt_at < timestamp_ntz_literal(study.settled_until)
    )
    is_upcoming = appt_at >= timestamp_ntz_literal(study.now)
    appointments = live_appointments(tables["appointments"]).filter(
        F.isnotnull("pat_id")
    )
    features = _build_features(
        appointments.filter(is_settled | is_upcoming), tables, study, until=datetime.max
    )
    return features.filter(F.col("appt_date") >= study.now.date())


def _build_features(
    appointments: DataFrame, tables: Warehouse, study: Study, until: datetime
) -> DataFrame:
    limit_codegen_method_size(tables.spark)

    @inheritable_thread_target(tables.spark)
    def materialize_patients() -> DataFrame:
        return materialize(_build_patient_attributes(tables, study, until), "patients")

    # Run the many small patient stages concurrently with the appointment scan for skewed keys.
    with ThreadPoolExecutor(max_workers=1) as pool:
        patients_future = pool.submit(materialize_patients)
        patient_key = policy_holder_key(appointments, tables)
        clinics = clinic_points(tables, study)
        derived_columns = _derived_columns(study)
        columns = ["appt_provider_id", "appt_location_id", "appt_reason", "lead_days"]
        history = with_attendance(
            weighted_visits(appointments, study, *columns),
            patient_key,
            per_day=lambda patient_days: _join_patient_features(
                patient_days, patients_future.result()
            ),
        )

    provider_key = SkewedKey(appointments, "appt_provider_id")
    clinic_key = SkewedKey(appointments, "appt_location_id")
    provider_joined = with_provider(
        history, tables["providers"], provider_key, patient_key.n_rows
    )
    enriched = with_distance_band(
        lookup_join(provider_joined, clinics, clinic_key, n_rows=patient_key.n_rows)
    )
    flattened = enriched.select("*", "traits.*", "specialties.*").withColumns(
        derived_columns
    )
    is_first_row = F.greatest("copy_no", "income_no", "distance_no") == 0
    return flattened.select(
        *KEYS, "appt_location_id", is_first_row.alias("first_row"), *COLUMNS
    )


def _derived_columns(study: Study) -> dict[str, Column]:
    """Return the feature expressions to apply after history and lookups have been added."""
    return {
        **calendar_columns(study),
        **reason_columns(),
        **rate_band_columns(),
        "appt_date": F.col("appt_day"),
        "appt_w_resp_prov": to_flag(is_responsible_provider()),
        "insurance": insurance_code(),
    }


def _join_patient_features(patient_days: DataFrame, patients: DataFrame) -> DataFrame:
    """Join the output of ``_build_patient_attributes`` and compute date-dependent features.

    Computed features are packed into a single ``traits`` struct. As separate columns they make
    Spark's generated code for the downstream joins too large for the JVM to optimise.
    """
    static_columns = ["income", *DEMOGRAPHICS, *rules.LASTING_CONDITIONS]
    daily_columns = {
        "pat_age": age_band(),
        "preg": to_flag((F.col("preg") == 1) | is_recently_pregnant()),
    }
    return (
        with_policy_starts(patient_days.join(patients, "pat_id"))
        .withColumn("traits", F.struct(*static_columns, *alias_columns(daily_columns)))
        .drop(*static_columns, "preg")
    )


def _build_patient_attributes(
    tables: Warehouse, study: Study, until: datetime
) -> DataFrame:
    """Build patient-level feature inputs, with one row per non-deleted patient and income band."""
    patients = live_patients(
        tables["patients"],
        "pat_responsible_provider_id",
        "pat_date_of_birth",
        "pat_income",
        home_zip(),
        *alias_columns(demographic_columns()),
    )
    patients_with_income = with_income_band(patients, tables["zip_areas"]).drop(
        "imputed"
    )
    # Both joins run in the same tasks, so all their inputs are sized from the same row count.
    n_rows = tables["patients"].count() + tables["policies"].count()
    policies = build_policy_index(tables, study.start, until, n_rows)
    geocoded = with_home_points(patients_with_income, tables)
    return with_merged_conditions(geocoded, tables, study, n_rows).join(
        policies, "pat_id", "left"
    )
