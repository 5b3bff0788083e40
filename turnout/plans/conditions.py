"""Patient conditions derived from coded clinical events and chart diagnoses.

Both sources are normalized to a common *evidence* schema: ``pat_id``, ``condition_name``,
``first_at`` and ``last_at``, with any number of rows per patient and condition. Undated evidence
has null timestamps.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.columns import alias_columns
from turnout.functions.dates import (
    to_calendar_date,
    timestamp_ntz_literal,
    start_of_day,
)
from turnout.functions.encode import case_when, to_flag
from turnout.functions.text import is_in, like_any
from turnout.operators.joins import lookup_join
from turnout.operators.linked import with_linked_history
from turnout.operators.skew import SkewedKey, repartition_by_row_count
from turnout.plans.appointments import deduplicate_appointments, patient_appointments
from turnout.plans.identity import active_links
from turnout.plans.patients import study_patients
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study

ALL_CONDITIONS = tuple(rules.ICD9_CONDITIONS)
PUBLISHED_CONDITIONS = (*rules.LASTING_CONDITIONS, "preg")


def condition_for_code(code_col: str, patterns: Mapping[str, Iterable[str]]) -> Column:
    """Map a code to its condition name, or null if no pattern matches."""
    return case_when(
        (like_any(code_col, codes), name) for name, codes in patterns.items()
    )


def is_condition(condition: str) -> Column:
    """Return whether a row's ``condition_name`` equals the given condition."""
    return F.col("condition_name") == condition


def condition_codes(event_codes: DataFrame) -> DataFrame:
    """Return ``eventcodeid`` and ``condition_name`` for codes matching a rule of their code set."""
    condition = case_when(
        (is_in("codeset", [code_set]), condition_for_code("codevalue", patterns))
        for code_set, patterns in rules.CODE_SETS.items()
    )
    return event_codes.select("eventcodeid", condition.alias("condition_name")).dropna()


def condition_events(events: DataFrame, tables: Warehouse) -> DataFrame:
    """Return events that map to a condition: ``person_id``, ``condition_name``, ``startdate``."""
    matched = lookup_join(
        events, condition_codes(tables["event_codes"]), "eventcodeid", "inner"
    )
    return matched.select(
        F.col("personid").alias("person_id"), "condition_name", "startdate"
    )


def event_evidence(events: DataFrame, tables: Warehouse) -> DataFrame:
    """Build evidence from clinical events for every patient actively linked to the event's person.

    Events are pre-aggregated per person before the join to the many-to-many links.
    """
    per_person = (
        condition_events(events, tables)
        .groupBy("person_id", "condition_name")
        .agg(F.min("startdate").alias("first_at"), F.max("startdate").alias("last_at"))
    )
    links = tables["person_links"]
    person_key = SkewedKey(links, "person_id")
    return lookup_join(active_links(links), per_person, person_key, "inner").drop(
        "person_id"
    )


def old_event_evidence(tables: Warehouse, study: Study) -> DataFrame:
    """Return ``event_evidence`` before the study's event cutoff, as used by the feature table."""
    events = tables["clinical_events"].filter(
        F.col("startdate") < timestamp_ntz_literal(study.event_cutoff)
    )
    return event_evidence(events, tables)


def chart_evidence(diagnoses: DataFrame) -> DataFrame:
    """Build evidence from chart diagnoses, covering both problem lists and assessments."""
    return diagnoses.select(
        F.col("patient_id").alias("pat_id"),
        condition_for_code("icd9_code", rules.ICD9_CONDITIONS).alias("condition_name"),
        F.col("diag_date").alias("first_at"),
        F.col("diag_date").alias("last_at"),
    ).dropna(subset=["pat_id", "condition_name"])


def union_evidence(chart: DataFrame, events: DataFrame) -> DataFrame:
    """Union chart and event evidence, marking the source with a boolean ``charted`` column."""
    tagged_chart = chart.withColumn("charted", F.lit(True))
    return tagged_chart.unionByName(events.withColumn("charted", F.lit(False)))


def condition_flag_aggs(conditions: Iterable[str]) -> list[Column]:
    """Build aggregate expressions that reduce evidence to a 0/1 flag per condition."""
    return [F.max(to_flag(is_condition(name))).alias(name) for name in conditions]


def with_event_conditions(
    patients: DataFrame, tables: Warehouse, study: Study
) -> DataFrame:
    """Add chronic condition flags and the latest ``preg_date``, using only pre-cutoff events."""
    last_pregnancy = F.max(F.when(is_condition("preg"), F.col("last_at"))).alias(
        "preg_date"
    )
    conditions = (
        old_event_evidence(tables, study)
        .groupBy("pat_id")
        .agg(*condition_flag_aggs(rules.LASTING_CONDITIONS), last_pregnancy)
    )
    return patients.join(conditions, "pat_id", "left").fillna(
        0, rules.LASTING_CONDITIONS
    )


def with_merged_conditions(
    patients: DataFrame, tables: Warehouse, study: Study, n_rows: int = 0
) -> DataFrame:
    """Add the published condition flags and the latest ``preg_date`` from pre-cutoff events.

    Events count only for patients whose chart has at least one listed code. Any of the eight
    conditions qualifies, including the two that are never published. ``preg`` comes from the chart.

    Args:
        n_rows: Estimated row count for ``repartition_by_row_count``, if known. Only affects the
            number of partitions.
    """
    is_charted = F.col("charted")
    chart = chart_evidence(tables["diagnoses"])
    conditions = (
        union_evidence(chart, old_event_evidence(tables, study))
        .groupBy("pat_id")
        .agg(
            *condition_flag_aggs(rules.LASTING_CONDITIONS),
            F.max(to_flag(is_condition("preg") & is_charted)).alias("preg"),
            F.max(F.when(is_condition("preg") & ~is_charted, F.col("last_at"))).alias(
                "preg_date"
            ),
            F.max(is_charted).alias("charted"),
        )
        .filter(is_charted)
        .drop("charted")
    )
    patients, conditions = (
        repartition_by_row_count(df, "pat_id", n_rows) for df in (patients, conditions)
    )
    return patients.join(conditions, "pat_id", "left").fillna(0, PUBLISHED_CONDITIONS)


def is_recently_pregnant() -> Column:
    """Return whether ``preg_date`` is after the start of the day two years before ``appt_day``."""
    lookback_start = F.add_months("appt_day", -rules.RECENT_PREGNANCY_MONTHS)
    return F.col("preg_date") > start_of_day(lookback_start)


def condition_code_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the event codes that map to one of the eight conditions, with a flag per condition."""
    flags = {name: to_flag(is_condition(name)) for name in ALL_CONDITIONS}
    codes = condition_codes(Warehouse(spark, source)["event_codes"])
    return codes.select("eventcodeid", *alias_columns(flags))


def chart_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Return eight condition flags for every patient with a listed code anywhere in their chart."""
    evidence = chart_evidence(Warehouse(spark, source)["diagnoses"])
    return evidence.groupBy(F.col("pat_id").alias("patient_id")).agg(
        *condition_flag_aggs(ALL_CONDITIONS)
    )


def event_conditions(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each study patient's conditions based on clinical events before the event cutoff."""
    tables = Warehouse(spark, source)
    return with_event_conditions(study_patients(tables, study), tables, study)


def merged_conditions(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the six condition flags published in the feature table for each study patient."""
    tables = Warehouse(spark, source)
    return with_merged_conditions(study_patients(tables, study), tables, study).drop(
        "preg_date"
    )


def point_in_time_conditions(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return condition flags per appointment, using only evidence recorded before its day.

    The published flags leak later diagnoses, which a model will not have at prediction time.
    """
    tables = Warehouse(spark, source)
    onset_aggs = {
        name: F.min(F.when(is_condition(name), to_calendar_date("first_at")))
        for name in rules.LASTING_CONDITIONS
    }
    onsets = (
        chart_evidence(tables["diagnoses"])
        .unionByName(event_evidence(tables["clinical_events"], tables))
        .groupBy("pat_id")
        .agg(*alias_columns(onset_aggs))
    )
    appointments = patient_appointments(tables["appointments"], study)
    visits = lookup_join(
        deduplicate_appointments(appointments, "pat_id", "appt_day"),
        onsets,
        SkewedKey(appointments, "pat_id"),
    )
    flags = {name: to_flag(F.col(name) < F.col("appt_day")) for name in onset_aggs}
    return visits.select("appt_id", *alias_columns(flags))


def recent_pregnancy(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the latest pregnancy event before each appointment's day, flagged if within two years.

    Unlike the feature table, this uses all events, not just those before the event cutoff.
    """
    tables = Warehouse(spark, source)
    pregnancies = (
        condition_events(tables["clinical_events"], tables)
        .filter(
            is_condition("preg")
            & (F.col("startdate") < timestamp_ntz_literal(study.end))
        )
        .groupBy(
            F.col("person_id").alias("owner"),
            to_calendar_date("startdate").alias("appt_day"),
        )
        .agg(F.max("startdate").alias("preg_date"))
    )
    appointments = patient_appointments(tables["appointments"], study)
    history = with_linked_history(
        appointments.select("appt_id", "pat_id", "appt_day"),
        SkewedKey(appointments, "pat_id"),
        "appt_day",
        links=active_links(tables["person_links"]).withColumnRenamed(
            "person_id", "owner"
        ),
        series=pregnancies,
        totals={"preg_date": F.max},
    )
    return history.select(
        "appt_id", "preg_date", to_flag(is_recently_pregnant()).alias("preg")
    )
