"""Patient insurance: point-in-time insurance type and continuous coverage periods."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.dates import to_calendar_date
from turnout.functions.encode import case_when, recode
from turnout.functions.text import is_in
from turnout.operators.history import with_history
from turnout.operators.joins import lookup_join
from turnout.operators.periods import active_periods, merge_periods, build_period_index
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import study_appointments
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study

_HEAVY_POLICY_THRESHOLD = 400


def insured_periods(tables: Warehouse) -> DataFrame:
    """Return non-deleted policies whose payer type maps to an ``insurance`` code, with the code."""
    payer_codes = tables["payers"].select(
        "payer_name_id",
        recode("payer_type_name", rules.INSURANCE_CODES).alias("insurance"),
    )
    policies = tables["policies"].filter(
        is_in("payer_delete_ind", rules.NOT_DELETED_VALUES)
    )
    return lookup_join(
        policies, payer_codes.filter(F.isnotnull("insurance")), "payer_name_id", "inner"
    ).select(
        F.col("patient_id").alias("pat_id"),
        "insurance",
        "policy_start_dt",
        "policy_end_dt",
    )


def build_policy_index(
    tables: Warehouse, start: datetime, end: datetime, n_rows: int = 0
) -> DataFrame:
    """Collect each patient's policies into one row, valid for dates from ``start`` to ``end``.

    Args:
        n_rows: See ``build_period_index``.
    """
    return build_period_index(
        insured_periods(tables),
        key="pat_id",
        start="policy_start_dt",
        end="policy_end_dt",
        days=(start.date(), end.date()),
        kind=["insurance"],
        n_rows=n_rows,
    )


def with_policy_starts(df: DataFrame) -> DataFrame:
    """Replace a joined policy index with one start column per insurance type.

    Each column holds the latest start among that type's policies active on ``appt_day``.
    """

    def get_latest_start(code: int) -> Column:
        matching_policies = F.filter("periods", lambda policy: policy.insurance == code)
        return F.array_max(matching_policies.policy_start_dt)

    return (
        df.withColumn("periods", active_periods("appt_day"))
        .withColumns(
            {
                _policy_start_column_name(code): get_latest_start(code)
                for code in rules.INSURANCE_CODES
            }
        )
        .drop("periods")
    )


def policy_holder_key(appointments: DataFrame, tables: Warehouse) -> SkewedKey:
    """Return a patient key that detects skew in either appointment or policy counts.

    A large policy index is then searched once per day, not once per appointment.
    """
    policy_key = SkewedKey(
        tables["policies"], "patient_id", heavy_rows=_HEAVY_POLICY_THRESHOLD
    )
    return SkewedKey(appointments, "pat_id", also=policy_key)


def visits_with_coverage(
    appointments: DataFrame,
    tables: Warehouse,
    study: Study,
    *columns: str,
    patients: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated appointments with the given columns and ``with_policy_starts`` applied.

    If ``patients`` is given, it is inner-joined to filter the appointments and add its columns.
    """
    policy_index = build_policy_index(tables, study.start, study.end)

    def join_coverage(patient_days: DataFrame) -> DataFrame:
        matched = (
            patient_days if patients is None else patient_days.join(patients, "pat_id")
        )
        return with_policy_starts(matched.join(policy_index, "pat_id", "left"))

    visits = appointments.select("appt_id", "pat_id", "appt_day", *columns)
    return with_history(
        visits, policy_holder_key(appointments, tables), "appt_day", {}, join_coverage
    )


def active_coverage() -> Column:
    """Return an array of the insurance types active at 00:00, with their policy starts.

    Sorted by start descending, then code ascending. Requires ``with_policy_starts``.
    """
    coverages = [
        F.struct(
            F.col(_policy_start_column_name(code)).alias("policy_start_dt"),
            F.lit(-code).alias("precedence"),
            F.lit(code).alias("insurance"),
        )
        for code in rules.INSURANCE_CODES
    ]
    active = F.filter(
        F.array(*coverages), lambda coverage: coverage.policy_start_dt.isNotNull()
    )
    return F.sort_array(active, asc=False)


def insurance_code() -> Column:
    """Return the published ``insurance``: the first type in ``active_coverage``, or uninsured."""
    # Higher-order array functions lack codegen, so select the same type with plain comparisons.
    latest_start = F.greatest(*map(_policy_start_column_name, rules.INSURANCE_CODES))
    cases = (
        (F.col(_policy_start_column_name(code)) == latest_start, code)
        for code in sorted(rules.INSURANCE_CODES)
    )
    return case_when(cases, rules.UNINSURED).alias("insurance")


def _policy_start_column_name(code: int) -> str:
    return f"insured_{code}_since"


def insurance_as_of(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the active insurance type and its policy start as of each appointment date."""
    tables = Warehouse(spark, source)
    appointments = study_appointments(tables["appointments"], study)
    visits = visits_with_coverage(appointments, tables, study)
    policy_start = F.get(active_coverage(), 0).policy_start_dt.alias("policy_start_dt")
    return visits.select("appt_id", insurance_code(), policy_start)


def coverage_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's continuous coverage periods, with the gap in days before each.

    Overlapping or adjacent policies are merged into one period, regardless of payer.
    """
    is_empty = F.col("policy_end_dt") <= F.col("policy_start_dt")
    periods = (
        insured_periods(Warehouse(spark, source))
        .dropna(subset=["pat_id", "policy_start_dt"])
        .filter(F.isnull("policy_end_dt") | ~is_empty)
    )
    patient_key = SkewedKey(periods, "pat_id")
    return merge_periods(
        periods, patient_key, "policy_start_dt", "policy_end_dt"
    ).select(
        F.col("pat_id").alias("patient_id"),
        "spell_start",
        "spell_end",
        F.datediff(
            to_calendar_date("spell_start"), to_calendar_date("previous_end")
        ).alias("gap_days"),
    )
