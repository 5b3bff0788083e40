"""Clinic reports: attendance by slot, monthly trends, distinct patients and wait times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.columns import explode_entries
from turnout.operators.history import Measure, with_history
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import (
    deduplicate_appointments,
    patient_appointments,
    study_appointments,
    time_of_day,
    weekday,
)
from turnout.plans.tallies import count_aggs, with_no_show_rate
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14
_PERCENTILES = (25, 50, 75, 90, 99)


def attendance_by_slot(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate attendance by clinic, weekday and time of day. A null key marks a subtotal."""
    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    visits = deduplicate_appointments(
        appointments.filter(F.isnotnull("appt_location_id")),
        "appt_location_id",
        weekday(study).alias("weekday"),
        time_of_day().alias("time_of_day"),
        "appt_kept",
        "appt_no_show",
    )
    slot_keys = ["appt_location_id", "weekday", "time_of_day"]
    # Pre-aggregate by slot, because the cube expands each input row into eight.
    slot_counts = visits.groupBy(*slot_keys).agg(
        *count_aggs(), F.sum("appt_kept").alias("n_kept")
    )
    total_aggs = [
        F.sum(name).alias(name) for name in ("n_appointments", "n_kept", "n_no_show")
    ]
    return with_no_show_rate(slot_counts.cube(*slot_keys).agg(*total_aggs))


def clinic_monthly_trend(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each known clinic's monthly volume, no-show rate and rate a year earlier.

    Months without appointments are included, so that a closure or a broken feed is visible.
    """
    tables = Warehouse(spark, source)
    appointments = study_appointments(tables["appointments"], study)
    counts = (
        deduplicate_appointments(
            appointments,
            F.col("appt_location_id").alias("location_id"),
            "appt_month",
            "appt_no_show",
        )
        .groupBy("location_id", "appt_month")
        .agg(*count_aggs())
    )
    first_month, last_month = (
        F.lit(ts.date().replace(day=1)) for ts in (study.start, study.end)
    )
    months = F.explode(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    ).alias("appt_month")
    month_spine = tables["locations"].select("location_id", months)
    trend = with_no_show_rate(
        month_spine.join(counts, ["location_id", "appt_month"], "left").fillna(0)
    )
    clinic_window = Window.partitionBy("location_id").orderBy("appt_month")
    return trend.withColumn(
        "rate_year_before", F.lag("no_show_rate", 12).over(clinic_window)
    )


def approx_distinct_patients(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate distinct attending patients per clinic and month. A null key marks a subtotal.

    Builds a HyperLogLog sketch per clinic and month, and unions the sketches for subtotals.
    This avoids shuffling patient IDs.
    """
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    group_keys = ["appt_location_id", "appt_month"]
    return (
        appointments.filter((F.col("appt_kept") == 1) & F.isnotnull("appt_location_id"))
        .groupBy(*group_keys)
        .agg(F.hll_sketch_agg("pat_id", _SKETCH_BITS).alias("patients"))
        .cube(*group_keys)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("n_patients"))
    )


def approx_wait_quantiles(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute per-clinic percentiles of booking lead time and days since the patient's last visit.

    Use these to check that the band boundaries still fit the data. Waits are whole days, so a
    histogram is as compact and mergeable as a quantile sketch, and gives exact results.
    """
    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    visits = appointments.select(
        "appt_id", "pat_id", "appt_day", "appt_location_id", "lead_days"
    )
    measures = {
        "last_day": Measure(F.max, F.when(F.isnotnull("pat_id"), F.col("appt_day")))
    }
    wait_metrics = {
        "lead_time": {"n_days": F.col("lead_days")},
        "since_last": {"n_days": F.datediff("appt_day", "last_day")},
    }
    group_keys = ["appt_location_id", "measure_name"]
    histogram = (
        with_history(visits, SkewedKey(appointments, "pat_id"), "appt_day", measures)
        .select("appt_location_id", explode_entries("measure_name", wait_metrics))
        .filter(F.isnotnull("appt_location_id") & (F.col("n_days") >= 0))
        .groupBy(*group_keys, "n_days")
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumn("n_values", F.sum("count").over(group_window))
        .withColumn("n_up_to", F.sum("count").over(group_window.orderBy("n_days")))
        .withColumn("pct", F.explode(F.lit(list(_PERCENTILES))))
        .filter(F.col("n_up_to") * 100 >= F.col("n_values") * F.col("pct"))
        .groupBy(*group_keys, "pct", "n_values")
        .agg(F.min("n_days").alias("n_days"))
    )
