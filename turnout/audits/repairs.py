"""Corrections for the issues found by the coding and position audits.

Three jobs list corrections for the owners of the source tables. Until they are fixed upstream,
``RepairedSource`` applies the corrections on read so that any batch job can run on repaired tables,
and ``repair_impact`` previews the effect on the feature table. Source tables are never modified.

Spellings are corrected row by row and each distinct code is evaluated once, so a repair does not
shuffle a large table unless its near-miss codes exceed the broadcast threshold.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.audits.coding import (
    CATEGORIES,
    CHART_CODE_SET,
    normalize_event_codes,
    fuzzy_match_code,
    find_near_miss_codes,
    normalize_code,
)
from turnout.audits.positions import clinic_position_check
from turnout.functions.encode import case_when, recode
from turnout.functions.text import fold, is_in
from turnout.operators.joins import lookup_join
from turnout.plans.changes import diff_feature_tables
from turnout.plans.conditions import condition_codes
from turnout.plans.features import study_features
from turnout.plans.patients import live_patients
from turnout.plans.places import clinic_names
from turnout.sources import Source, Warehouse
from turnout.sources.schemas import SCHEMAS
from turnout.sources.scratch import materialize
from turnout.study import DEFAULT_STUDY, Study

# Words indicating a negated, withheld or multi-valued answer. Values with one are not corrected.
_AMBIGUOUS_WORDS_PATTERN = (
    r"(?<!\p{L})(and|declined|missing|mixed|multiple|no|non|not|other|unknown)(?!\p{L})"
)

# Beyond this median patient distance, another site's entry is assumed to be a different clinic
# with the same name.
_MAX_PLAUSIBLE_MILES = 90


class RepairedSource(Mapping[str, DataFrame]):
    """A source with corrections applied. Each table is repaired lazily on first access."""

    def __init__(
        self, spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
    ) -> None:
        self._tables = Warehouse(spark, source)
        self._names = list(source if isinstance(source, Mapping) else SCHEMAS)
        self._mended: dict[str, DataFrame] = {}
        self._repairs = {
            "patients": lambda df: df.withColumns(correct_demographic_spellings()),
            "diagnoses": repaired_diagnoses,
            "event_codes": repaired_event_codes,
            "location_coords": lambda df: repair_location_coords(
                df, settled_clinic_positions(spark, source, study), study.site
            ),
        }

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._repairs:
            return self._tables[table]
        if table not in self._mended:
            self._mended[table] = self._repairs[table](self._tables[table])
        return self._mended[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def demographic_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """List corrections for misspelled ethnicity, race, language and sex of non-deleted patients.

    Each row holds one ``field`` of a patient, with its original value in ``typed``. ``corrected``
    is the first accepted spelling of the likely category reported by ``demographic_spellings``.
    Values that negate or withhold an answer, or combine two with "and", are not corrected.
    """
    corrected_columns = correct_demographic_spellings()
    field_structs = (
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("typed"),
            corrected.alias("corrected"),
        )
        for field, corrected in corrected_columns.items()
    )
    patients = live_patients(Warehouse(spark, source)["patients"], *corrected_columns)
    unpivoted = patients.select("pat_id", F.inline_outer(F.array(*field_structs)))
    return unpivoted.filter(F.col("typed") != F.col("corrected"))


def diagnosis_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """List each patient's near-miss diagnosis codes with their corrected values.

    ``code`` and ``repair`` are as in ``condition_code_near_misses``. The patient has ``n_rows``
    with that code, the earliest dated ``first_at``. A code that matches several conditions after
    repair has one row for each. Codes are never moved to another code set, because the same value
    can mean different things in different sets.
    """
    miscoded = _find_miscoded_diagnoses(Warehouse(spark, source)["diagnoses"])
    return (
        miscoded.withColumnsRenamed({"patient_id": "pat_id", "reading": "corrected"})
        .dropna(subset="pat_id")
        .groupBy("pat_id", "code", "corrected", "condition_name", "repair")
        .agg(F.count("*").alias("n_rows"), F.min("diag_date").alias("first_at"))
    )


def settled_clinic_positions(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select one position per clinic name, based on the distance to the clinic's patients.

    Picks the lowest ``median_miles`` among the site's ``n_own_positions``, breaking ties by lowest
    latitude and then longitude. If the site has none, falls back to another site's position within
    90 miles. When clinics share a name, the one with the most appointments takes precedence. Names
    with no usable candidate are omitted.
    """
    names = clinic_names(Warehouse(spark, source)["locations"])
    position_stats = clinic_position_check(spark, source, study)
    is_study_site = F.col("in_use") == 1
    candidates = position_stats.filter(
        is_study_site | (F.col("median_miles") <= _MAX_PLAUSIBLE_MILES)
    )
    sort_key = F.struct(
        ~is_study_site,
        -F.col("n_appointments"),
        "location_id",
        "median_miles",
        "lat",
        "lng",
    )
    n_site_positions = F.count_distinct(F.when(is_study_site, F.struct("lat", "lng")))
    return (
        candidates.join(names, F.col("location_id") == F.col("appt_location_id"))
        .groupBy("clinic_name")
        .agg(F.min(sort_key).alias("best"), n_site_positions.alias("n_own_positions"))
        .select(
            "clinic_name",
            "best.lat",
            "best.lng",
            "best.median_miles",
            "n_own_positions",
        )
    )


def repair_impact(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the appointments whose features would change if all corrections were applied.

    No appointments are added or removed, so ``change_kind`` is dropped. The other columns are those
    of ``diff_feature_tables``; ``n_new_rows`` is lower where conflicting clinic positions had
    duplicated an appointment through join fan-out.
    """
    tables = Warehouse(spark, source)
    original_features = study_features(tables, study)
    repaired_features = study_features(
        Warehouse(spark, RepairedSource(spark, source, study)), study
    )
    changes = diff_feature_tables(
        original_features, repaired_features, tables["appointments"].count()
    )
    return changes.drop("change_kind")


def correct_demographic_spellings() -> dict[str, Column]:
    """Map the four demographic fields of ``patients`` to their corrected or original values."""
    corrected_columns = {}
    for field, spellings, default_code in CATEGORIES.values():
        is_repairable = (
            recode(field, spellings, default_code) == default_code
        ) & ~fold(field).rlike(_AMBIGUOUS_WORDS_PATTERN)
        canonical_spelling = case_when(
            (fuzzy_match_code(fold(field), {code: variants}).isNotNull(), variants[0])
            for code, variants in spellings.items()
        )
        corrected_columns[field] = F.coalesce(
            F.when(is_repairable, canonical_spelling), field
        )
    return corrected_columns


def repaired_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return all diagnoses, plus a corrected row for each condition a near-miss code matches."""
    corrected_rows = _find_miscoded_diagnoses(diagnoses).withColumn(
        "icd9_code", F.col("reading")
    )
    return diagnoses.union(corrected_rows.select(diagnoses.columns))


def repaired_event_codes(event_codes: DataFrame) -> DataFrame:
    """Return the event code lookup table with its unmapped near-miss codes corrected.

    Each ID has a single row, so a code with several possible corrections takes the lowest one.
    """
    unmapped = event_codes.join(condition_codes(event_codes), "eventcodeid", "anti")
    near_misses = _find_near_misses_within_code_set(normalize_event_codes(unmapped))
    corrections = near_misses.groupBy("eventcodeid").agg(
        F.min("reading").alias("reading")
    )
    repaired = event_codes.join(corrections, "eventcodeid", "left")
    repaired = repaired.withColumn("codevalue", F.coalesce("reading", "codevalue"))
    return materialize(repaired.select(event_codes.columns), "event-codes")


def repair_location_coords(
    location_coords: DataFrame, resolved_positions: DataFrame, site: str
) -> DataFrame:
    """Upsert the ``settled_clinic_positions`` into the coordinates table for the given site."""
    resolved_positions = materialize(
        resolved_positions.select("clinic_name", "lat", "lng"), "settled-positions"
    )
    join_condition = (fold("location_name") == F.col("clinic_name")) & is_in(
        "site_tag", [site]
    )
    unchanged = location_coords.join(
        resolved_positions.select("clinic_name"), join_condition, "anti"
    )
    upserts = resolved_positions.withColumnRenamed("clinic_name", "location_name")
    return unchanged.unionByName(upserts.withColumn("site_tag", F.lit(site)))


def _find_miscoded_diagnoses(diagnoses: DataFrame) -> DataFrame:
    normalized = diagnoses.withColumn("code", normalize_code("icd9_code"))
    distinct_codes = normalized.select(
        F.lit(CHART_CODE_SET).alias("code_set"), "code"
    ).distinct()
    return lookup_join(
        normalized, _find_near_misses_within_code_set(distinct_codes), "code", "inner"
    )


def _find_near_misses_within_code_set(codes: DataFrame) -> DataFrame:
    return find_near_miss_codes(codes).filter(F.col("repair") != "other_code_set")
