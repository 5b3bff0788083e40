"""Warehouse-wide data quality audits: completeness, referential integrity and lookup keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.aggregates import sum_if
from turnout.functions.columns import explode_entries
from turnout.functions.encode import to_flag
from turnout.functions.numbers import finite_or_null
from turnout.functions.text import fold
from turnout.plans.appointments import deduplicate_appointments, study_appointments
from turnout.plans.patients import home_zip
from turnout.plans.places import clinic_names, clinic_positions
from turnout.sources import Source, Warehouse
from turnout.sources.literals import literal_dataframe
from turnout.sources.schemas import SCHEMAS
from turnout.study import DEFAULT_STUDY, Study

# Maps each referenced (table, column) to the foreign keys that the feature table joins to it.
FOREIGN_KEYS = {
    ("patients", "pat_id"): (
        ("appointments", "appt_patient_id"),
        ("person_links", "pat_id"),
        ("diagnoses", "patient_id"),
        ("policies", "patient_id"),
    ),
    ("providers", "prov_id"): (
        ("appointments", "appt_provider_id"),
        ("patients", "pat_responsible_provider_id"),
    ),
    ("locations", "location_id"): (
        ("appointments", "appt_location_id"),
        ("providers", "prov_usual_location_id"),
    ),
    ("person_links", "person_id"): (("clinical_events", "personid"),),
    ("event_codes", "eventcodeid"): (("clinical_events", "eventcodeid"),),
    ("payers", "payer_name_id"): (("policies", "payer_name_id"),),
}

_LOOKUP_JOIN_KEYS = ["lookup_name", "lookup_key"]


def source_schema_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the source schemas and count null and blank values per column.

    Useful before a refresh. Raises ``SchemaError`` if a column is missing or has the wrong type.
    Each table is scanned once.
    """
    tables = Warehouse(spark, source)
    tables.check()
    return reduce(
        DataFrame.union, (_profile_completeness(name, tables[name]) for name in SCHEMAS)
    )


def _profile_completeness(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    totals_df = df.agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(F.isnull(name)).alias(f"null_{name}") for name in df.columns),
        *(
            F.count_if(F.rtrim(name) == "").alias(f"blank_{name}")
            for name in string_columns
        ),
    )
    column_metrics = {
        name: {
            "n_rows": F.col("n_rows"),
            "n_null": F.col(f"null_{name}"),
            "n_blank": (
                F.col(f"blank_{name}")
                if name in string_columns
                else F.lit(0).cast("long")
            ),
        }
        for name in df.columns
    }
    return totals_df.select(
        F.lit(table_name).alias("table_name"),
        explode_entries("column_name", column_metrics),
    )


def unmatched_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows with a null or unmatched id for each foreign key in ``FOREIGN_KEYS``.

    Deleted and duplicate rows are included. Ids are aggregated before the lookup, so all foreign
    keys share a single join in which each id occurs at most a few times.
    """
    tables = Warehouse(spark, source)
    foreign_keys = [
        (target_idx, table, column)
        for target_idx, columns in enumerate(FOREIGN_KEYS.values())
        for table, column in columns
    ]
    child_key_dfs = [
        tables[table]
        .select(F.lit(fk_idx), F.lit(target_idx), column)
        .toDF("pointer", "target", "id")
        for fk_idx, (target_idx, table, column) in enumerate(foreign_keys)
    ]
    parent_key_dfs = [
        tables[table]
        .select(F.lit(target_idx), column, F.lit(True))
        .toDF("target", "id", "found")
        for target_idx, (table, column) in enumerate(FOREIGN_KEYS)
    ]
    is_unmatched = F.isnotnull("id") & F.isnull("found")
    counts_df = (
        reduce(DataFrame.union, child_key_dfs)
        .groupBy("pointer", "target", "id")
        .count()
        .join(
            reduce(DataFrame.union, parent_key_dfs).distinct(), ["target", "id"], "left"
        )
        .groupBy("pointer")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_if(F.isnull("id"), "count").alias("n_null"),
            sum_if(is_unmatched, "count").alias("n_unmatched"),
            F.count_if(is_unmatched).alias("n_unmatched_ids"),
        )
    )
    fk_names_df = literal_dataframe(
        spark,
        [
            (fk_idx, table, column)
            for fk_idx, (_, table, column) in enumerate(foreign_keys)
        ],
        "pointer int, table_name string, column_name string",
    )
    return fk_names_df.join(counts_df, "pointer", "left").drop("pointer").fillna(0)


def lookup_key_conflicts(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find ZIPs and clinic names with conflicting lookup values and count affected appointments.

    An appointment that joins to such a key can fan out to several rows in the feature table.
    """
    tables = Warehouse(spark, source)
    entries_df = _get_lookup_entries(tables, study)
    return (
        entries_df.groupBy(*entries_df.columns)
        .count()
        .groupBy(*_LOOKUP_JOIN_KEYS)
        .agg(F.count("*").alias("n_versions"), F.sum("count").alias("n_rows"))
        .filter(F.col("n_versions") > 1)
        .join(_count_lookup_references(tables, study), _LOOKUP_JOIN_KEYS, "left")
        .fillna(0)
    )


def lookup_key_gaps(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find ZIPs and clinic names that appointments reference but that have no coordinates.

    Maintainers of the two lookup tables should fill these in: every appointment counted here has
    an unknown distance. ``listed`` is 1 if the key has rows, but none with both coordinates.
    """
    tables = Warehouse(spark, source)
    has_coordinates = (
        finite_or_null("lat").isNotNull() & finite_or_null("lng").isNotNull()
    )
    by_key = _get_lookup_entries(tables, study).groupBy(*_LOOKUP_JOIN_KEYS)
    return (
        _count_lookup_references(tables, study)
        .join(
            by_key.agg(F.max(has_coordinates).alias("placed")),
            _LOOKUP_JOIN_KEYS,
            "left",
        )
        .filter(to_flag(F.col("placed")) == 0)
        .select(
            *_LOOKUP_JOIN_KEYS,
            to_flag(F.isnotnull("placed")).alias("listed"),
            "n_appointments",
        )
    )


def _get_lookup_entries(tables: Warehouse, study: Study) -> DataFrame:
    """Return rows with a non-null key from both manually maintained lookups, keeping duplicates."""
    zips_df = tables["zip_areas"].select(
        fold("zip").alias("lookup_key"), "income", "lat", "lng"
    )
    clinics_df = clinic_positions(tables["location_coords"], study)
    return _union_lookups(
        zips_df, clinics_df.withColumnRenamed("clinic_name", "lookup_key")
    )


def _count_lookup_references(tables: Warehouse, study: Study) -> DataFrame:
    """Return ``n_appointments`` per lookup key, including appointments of deleted patients."""
    appointments_df = deduplicate_appointments(
        study_appointments(tables["appointments"], study), "pat_id", "appt_location_id"
    )

    def count_and_map_to_keys(id_column: str, mapping_df: DataFrame) -> DataFrame:
        counts_df = appointments_df.groupBy(id_column).count()
        return counts_df.join(mapping_df.toDF(id_column, "lookup_key"), id_column).drop(
            id_column
        )

    zips_df = count_and_map_to_keys(
        "pat_id", tables["patients"].select("pat_id", home_zip()).distinct()
    )
    clinics_df = count_and_map_to_keys(
        "appt_location_id", clinic_names(tables["locations"])
    )
    by_key = _union_lookups(zips_df, clinics_df).groupBy(*_LOOKUP_JOIN_KEYS)
    return by_key.agg(F.sum("count").alias("n_appointments"))


def _union_lookups(zips_df: DataFrame, clinics_df: DataFrame) -> DataFrame:
    zips_df = zips_df.withColumn("lookup_name", F.lit("zip_areas"))
    clinics_df = clinics_df.withColumn("lookup_name", F.lit("location_coords"))
    return zips_df.unionByName(clinics_df, allowMissingColumns=True).filter(
        F.isnotnull("lookup_key")
    )
