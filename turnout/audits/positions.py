"""Validation of manually maintained clinic coordinates against patients' home locations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.encode import to_flag
from turnout.functions.geo import haversine_miles
from turnout.functions.text import fold, is_in
from turnout.operators.joins import lookup_join
from turnout.plans.patients import home_zip, live_patient_visits
from turnout.plans.places import ROUTE_KEYS, clinic_names, home_positions
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize
from turnout.study import DEFAULT_STUDY, Study


def clinic_position_check(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the median patient distance to each candidate clinic position, to help select one.

    Returns one row per position listed under the clinic's name, regardless of site tag, because
    another site's entry may fill a gap. ``in_use`` flags positions listed for the study's site.
    ``median_miles`` is computed over the ``n_appointments`` of non-deleted patients with a geocoded
    home ZIP, using the ZIP's nearest position. ``closest`` flags each clinic's lowest median.
    Positions with invalid coordinates are excluded.

    Appointments are pre-aggregated by clinic and ZIP so that each distance is computed only once.
    """
    tables = Warehouse(spark, source)
    visits = live_patient_visits(tables, study, ["appt_location_id"], [home_zip()])
    route_counts = materialize(visits.groupBy(*ROUTE_KEYS).count(), "routes")
    clinic_coords = (
        tables["location_coords"]
        .groupBy(
            fold("location_name").alias("clinic_name"),
            F.struct("lat", "lng").alias("listed"),
        )
        .agg(F.max(to_flag(is_in("site_tag", [study.site]))).alias("in_use"))
    )
    candidates = clinic_names(tables["locations"]).join(clinic_coords, "clinic_name")
    geocoded_routes = lookup_join(
        route_counts, home_positions(tables["zip_areas"]), "zip", "inner"
    )

    position_keys = ["appt_location_id", "listed", "in_use"]
    min_miles = F.min(haversine_miles("listed.lat", "listed.lng", "lat", "lng")).alias(
        "miles"
    )
    per_route = lookup_join(geocoded_routes, candidates, "appt_location_id", "inner")
    per_route = (
        per_route.groupBy(*position_keys, "zip", "count")
        .agg(min_miles)
        .dropna(subset="miles")
    )
    medians = per_route.groupBy(*position_keys).agg(
        F.sum("count").alias("n_appointments"),
        F.percentile("miles", 0.5, F.col("count")).alias("median_miles"),
    )
    min_median = F.min("median_miles").over(Window.partitionBy("appt_location_id"))
    return medians.select(
        F.col("appt_location_id").alias("location_id"),
        "listed.*",
        "in_use",
        "n_appointments",
        "median_miles",
        to_flag(F.col("median_miles") == min_median).alias("closest"),
    )
