"""Clinic and home coordinates, and patient travel distances.

Both coordinate lookup tables are manually maintained and have no primary key. Duplicate rows are
ignored. Conflicting rows are all used, so an appointment can fan out to multiple rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.encode import bucketize
from turnout.functions.geo import haversine_miles
from turnout.functions.text import fold, is_in
from turnout.operators.joins import lookup_join
from turnout.operators.nearest import find_nearest_site
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import (
    deduplicate_appointments,
    patient_appointments,
    study_appointments,
)
from turnout.plans.patients import home_zip, live_patients
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize
from turnout.study import DEFAULT_STUDY, Study

# A route is a (clinic, home ZIP) pair.
ROUTE_KEYS = ("appt_location_id", "zip")


def clinic_names(locations: DataFrame) -> DataFrame:
    """Map each ``appt_location_id`` to ``clinic_name``, the join key for its coordinates."""
    return locations.select(
        F.col("location_id").alias("appt_location_id"),
        fold("location_display_name").alias("clinic_name"),
    )


def clinic_positions(location_coords: DataFrame, study: Study) -> DataFrame:
    """Return clinic coordinates for the study site, including duplicates."""
    site_coords = location_coords.filter(is_in("site_tag", [study.site]))
    return site_coords.select(fold("location_name").alias("clinic_name"), "lat", "lng")


def home_positions(zip_areas: DataFrame) -> DataFrame:
    """Return the distinct coordinates for each ``zip``."""
    return zip_areas.select(fold("zip").alias("zip"), "lat", "lng").distinct()


def with_clinic_position(df: DataFrame, tables: Warehouse, study: Study) -> DataFrame:
    """Add ``appt_lat`` and ``appt_lng`` for the ``appt_location_id``, or nulls if unmatched."""
    clinic_coords = clinic_positions(tables["location_coords"], study).distinct()
    with_names = lookup_join(df, clinic_names(tables["locations"]), "appt_location_id")
    return (
        lookup_join(with_names, clinic_coords, "clinic_name")
        .withColumnsRenamed({"lat": "appt_lat", "lng": "appt_lng"})
        .drop("clinic_name")
    )


def with_distance_miles(
    routes: DataFrame, tables: Warehouse, study: Study
) -> DataFrame:
    """Add the distance in ``miles``, with one row per route and clinic/home coordinate pair."""
    clinics = with_clinic_position(routes, tables, study)
    endpoints = lookup_join(clinics, home_positions(tables["zip_areas"]), "zip")
    miles = haversine_miles("appt_lat", "appt_lng", "lat", "lng")
    return endpoints.select(*routes.columns, miles.alias("miles"))


def distance_band(miles: Column) -> Column:
    """Bucketize a distance into its published band."""
    return bucketize(miles, rules.DISTANCE_BANDS, rules.UNKNOWN_DISTANCE)


def with_home_points(patients: DataFrame, tables: Warehouse) -> DataFrame:
    """Replace each patient's ``zip`` with ``home_points``, an array of that ZIP's coordinates."""
    points_by_zip = (
        home_positions(tables["zip_areas"])
        .groupBy("zip")
        .agg(_collect_points("home_points"))
    )
    zip_key = SkewedKey(tables["patients"].select(home_zip()), "zip")
    return lookup_join(patients, points_by_zip, zip_key).drop("zip")


def clinic_points(tables: Warehouse, study: Study) -> DataFrame:
    """Return ``clinic_points`` per location, materialized so the planner knows the table is small."""
    clinic_coords = clinic_positions(tables["location_coords"], study)
    clinics = clinic_names(tables["locations"]).join(clinic_coords, "clinic_name")
    return materialize(
        clinics.groupBy("appt_location_id").agg(_collect_points("clinic_points")),
        "clinics",
    )


def with_distance_band(visits: DataFrame) -> DataFrame:
    """Replace ``clinic_points`` and ``home_points`` with ``miles`` and its band, ``appt_dist``.

    Conflicting coordinates produce one row per distinct band, with the minimum distance in it.
    ``distance_no`` is the zero-based index of those rows. Higher-order array functions lack
    codegen, so the common case of one point per endpoint uses plain arithmetic instead.
    """

    def compute_miles(clinic: Column, home: Column) -> Column:
        return haversine_miles(clinic.lat, clinic.lng, home.lat, home.lng)

    def transform_points(column: str, func: Callable[[Column], Column]) -> Column:
        return F.transform(F.coalesce(column, F.array(F.lit(None))), func)

    def compute_home_distances(clinic: Column) -> Column:
        return transform_points("home_points", lambda home: compute_miles(clinic, home))

    point_columns = ("clinic_points", "home_points")
    has_conflicts = F.greatest(*map(F.array_size, point_columns)) > 1
    distances = {
        "miles": compute_miles(*(F.get(column, 0) for column in point_columns)),
        "all_miles": F.when(
            has_conflicts,
            F.flatten(transform_points("clinic_points", compute_home_distances)),
        ),
    }
    all_bands = F.array_distinct(F.transform("all_miles", distance_band))
    bands = F.posexplode(F.coalesce(all_bands, F.array(distance_band(F.col("miles")))))
    miles_in_band = F.filter(
        "all_miles", lambda miles: distance_band(miles) == F.col("appt_dist")
    )
    min_miles = F.when(F.isnull("all_miles"), F.col("miles")).otherwise(
        F.array_min(miles_in_band)
    )
    return (
        visits.withColumns(distances)
        .select("*", bands.alias("distance_no", "appt_dist"))
        .withColumn("miles", min_miles)
        .drop("all_miles", *point_columns)
    )


def _collect_points(name: str) -> Column:
    return F.collect_set(F.struct("lat", "lng")).alias(name)


def clinic_coordinates(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each appointment's clinic coordinates, or nulls if missing from the site's lookup."""
    tables = Warehouse(spark, source)
    visits = deduplicate_appointments(
        study_appointments(tables["appointments"], study), "appt_location_id"
    )
    return with_clinic_position(visits, tables, study).select(
        "appt_id", "appt_lat", "appt_lng"
    )


def travel_distance_band(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the distance from the patient's home ZIP to each appointment's clinic, and its band."""
    tables = Warehouse(spark, source)
    appointments = patient_appointments(tables["appointments"], study)
    homes = with_home_points(live_patients(tables["patients"], home_zip()), tables)
    visits = deduplicate_appointments(appointments, "pat_id", "appt_location_id")
    visits = lookup_join(visits, homes, SkewedKey(appointments, "pat_id"), "inner")
    visits = lookup_join(
        visits,
        clinic_points(tables, study),
        SkewedKey(appointments, "appt_location_id"),
    )
    return with_distance_band(visits).select("appt_id", "appt_dist", "miles")


def nearest_clinic(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the clinic nearest each non-deleted patient's home, as a baseline for actual travel.

    The search runs once per ZIP coordinate. Patients without valid coordinates are excluded.
    """
    tables = Warehouse(spark, source)
    clinic_coords = clinic_positions(tables["location_coords"], study)
    clinics = clinic_names(tables["locations"]).join(clinic_coords, "clinic_name")
    home_coords = home_positions(tables["zip_areas"])
    nearest_by_zip = (
        home_coords.join(
            find_nearest_site(home_coords, clinics, "appt_location_id"), ["lat", "lng"]
        )
        .groupBy("zip")
        .agg(F.min(F.struct("miles", "appt_location_id")).alias("nearest"))
    )
    patients = live_patients(tables["patients"], home_zip())
    return lookup_join(
        patients, materialize(nearest_by_zip, "nearest"), "zip", "inner"
    ).select(
        "pat_id",
        F.col("nearest.appt_location_id").alias("location_id"),
        "nearest.miles",
    )
