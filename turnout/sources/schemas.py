"""The declared schemas of the warehouse tables.

The jobs assume only these constraints: ``appt_id``, ``patients.pat_id`` and ``loaded_at`` are
non-null; rows that share one of these ids are exact duplicates; and ``providers``, ``payers``,
``event_codes`` and ``locations`` have a unique, non-null first column.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID_TYPE = LongType()
_TEXT_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()
_DOUBLE_TYPE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "appointments": _build_schema(
        appt_id=_ID_TYPE,
        appt_patient_id=_ID_TYPE,
        appt_provider_id=_ID_TYPE,
        appt_location_id=_ID_TYPE,
        appt_kept_ind=_TEXT_TYPE,
        appt_rescheduled_ind=_TEXT_TYPE,
        appt_cancel_ind=_TEXT_TYPE,
        appt_delete_ind=_TEXT_TYPE,
        appt_reason=_TEXT_TYPE,
        appt_date=_TIMESTAMP_TYPE,
        appt_begintime=_TIMESTAMP_TYPE,
        appt_create_timestamp=_TIMESTAMP_TYPE,
        loaded_at=_TIMESTAMP_TYPE,
    ),
    "patients": _build_schema(
        pat_id=_ID_TYPE,
        pat_responsible_provider_id=_ID_TYPE,
        pat_date_of_birth=DateType(),
        pat_income=_TEXT_TYPE,
        pat_family_size=IntegerType(),
        pat_zip=_TEXT_TYPE,
        pat_ethnicity=_TEXT_TYPE,
        pat_race=_TEXT_TYPE,
        pat_language=_TEXT_TYPE,
        pat_sex=_TEXT_TYPE,
        pat_delete_ind=_TEXT_TYPE,
    ),
    "providers": _build_schema(
        prov_id=_ID_TYPE,
        prov_specialty_1=_TEXT_TYPE,
        prov_specialty_unscrubbed=_TEXT_TYPE,
        prov_usual_location_id=_ID_TYPE,
    ),
    "person_links": _build_schema(
        pat_id=_ID_TYPE, person_id=_ID_TYPE, active_ind=_TEXT_TYPE
    ),
    "clinical_events": _build_schema(
        personid=_ID_TYPE,
        eventcodeid=_ID_TYPE,
        startdate=_TIMESTAMP_TYPE,
        loaded_at=_TIMESTAMP_TYPE,
    ),
    "diagnoses": _build_schema(
        patient_id=_ID_TYPE,
        icd9_code=_TEXT_TYPE,
        diag_list=_TEXT_TYPE,
        diag_date=_TIMESTAMP_TYPE,
    ),
    "policies": _build_schema(
        patient_id=_ID_TYPE,
        payer_name_id=_ID_TYPE,
        policy_start_dt=_TIMESTAMP_TYPE,
        policy_end_dt=_TIMESTAMP_TYPE,
        payer_delete_ind=_TEXT_TYPE,
    ),
    "payers": _build_schema(
        payer_name_id=_ID_TYPE,
        payer_name=_TEXT_TYPE,
        payer_type_id=_ID_TYPE,
        payer_type_name=_TEXT_TYPE,
    ),
    "event_codes": _build_schema(
        eventcodeid=_ID_TYPE, codevalue=_TEXT_TYPE, codeset=_TEXT_TYPE
    ),
    "locations": _build_schema(location_id=_ID_TYPE, location_display_name=_TEXT_TYPE),
    "location_coords": _build_schema(
        location_name=_TEXT_TYPE,
        site_tag=_TEXT_TYPE,
        lat=_DOUBLE_TYPE,
        lng=_DOUBLE_TYPE,
    ),
    "zip_areas": _build_schema(
        zip=_TEXT_TYPE, income=_DOUBLE_TYPE, lat=_DOUBLE_TYPE, lng=_DOUBLE_TYPE
    ),
}
