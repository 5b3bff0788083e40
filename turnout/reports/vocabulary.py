"""Profile free-text specialties and appointment reasons to identify missing matching rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.text import fold
from turnout.operators.sequences import with_count_rank
from turnout.plans.appointments import (
    deduplicate_appointments,
    reason_columns,
    study_appointments,
)
from turnout.plans.patients import live_patient_visits
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize
from turnout.study import DEFAULT_STUDY, Study

_WORD_SEPARATOR_PATTERN = r"[ \t\r\n]+"

# Critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def specialty_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Count providers per free-text specialty, most frequent first."""
    providers = Warehouse(spark, source)["providers"]
    counts = providers.groupBy(
        fold("prov_specialty_unscrubbed").alias("specialty")
    ).agg(F.count("*").alias("n_providers"))
    return with_count_rank(counts, "n_providers").orderBy("count_rank", "specialty")


def no_show_rate_by_reason(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return live patients' appointment count and no-show rate per reason, most frequent first."""
    columns = [fold("appt_reason").alias("reason"), "appt_no_show"]
    visits = live_patient_visits(Warehouse(spark, source), study, columns)
    counts = visits.groupBy("reason").agg(
        F.count("*").alias("n_appointments"),
        F.avg("appt_no_show").alias("no_show_rate"),
    )
    return with_count_rank(counts, "n_appointments").orderBy("count_rank", "reason")


def reason_rule_gaps(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List unclassified reasons and flag those whose no-show rate may justify a new rule.

    The feature table cannot distinguish these appointments by reason. ``rate_low`` and
    ``rate_high`` bound the 95% Wilson interval of a reason's no-show rate. ``stands_out`` is 1 if
    the interval is above the rate of all unclassified appointments, -1 if below, and 0 otherwise.
    """
    is_classified = F.greatest(*reason_columns().values()).alias("classified")
    columns = [fold("appt_reason").alias("reason"), is_classified, "appt_no_show"]
    visits = live_patient_visits(Warehouse(spark, source), study, columns)
    unclassified = visits.filter((F.col("classified") == 0) & F.isnotnull("reason"))
    total_aggs = F.count("*").alias("n_appointments"), F.sum("appt_no_show").alias(
        "n_missed"
    )
    counts = materialize(unclassified.groupBy("reason").agg(*total_aggs), "reasons")

    n = F.col("n_appointments")
    n_missed = F.col("n_missed")
    rate = n_missed / n
    baseline_rate = counts.agg(F.sum(n_missed) / F.sum(n)).scalar()
    center = (n_missed + _Z_SCORE_95**2 / 2) / (n + _Z_SCORE_95**2)
    half_width = (
        _Z_SCORE_95
        * F.sqrt(n_missed * (1 - rate) + _Z_SCORE_95**2 / 4)
        / (n + _Z_SCORE_95**2)
    )
    is_significant = F.abs(baseline_rate - center) > half_width
    reason_rates = counts.select(
        "reason",
        n,
        rate.alias("no_show_rate"),
        F.greatest(center - half_width, F.lit(0.0)).alias("rate_low"),
        F.least(center + half_width, F.lit(1.0)).alias("rate_high"),
        F.when(is_significant, F.sign(rate - baseline_rate))
        .otherwise(0)
        .cast("int")
        .alias("stands_out"),
    )
    return with_count_rank(reason_rates, "n_appointments").orderBy(
        "count_rank", "reason"
    )


def approx_frequent_reason_words(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY, one_in: int = 200
) -> DataFrame:
    """Find words that occur in at least one in ``one_in`` reasons, as candidates for new rules.

    Approximate counts would suffice, but exact counts cost no more here: most reasons are standard
    phrases, and each distinct string is tokenized only once.
    """
    appointments = study_appointments(Warehouse(spark, source)["appointments"], study)
    visits = deduplicate_appointments(
        appointments.filter(F.isnotnull("appt_reason")),
        F.lower("appt_reason").alias("reason"),
    )
    reason_counts = materialize(visits.groupBy("reason").count(), "reasons")
    words = F.array_distinct(
        F.array_remove(F.split("reason", _WORD_SEPARATOR_PATTERN), "")
    )
    return (
        reason_counts.select(F.explode(words).alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("n_appointments"))
        .filter(
            F.col("n_appointments") * one_in
            >= reason_counts.agg(F.sum("count")).scalar()
        )
    )
