"""Appointment count and rate aggregations shared by reports, streams and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.plans.appointments import LABELS

LABEL_RATES = ("kept_rate", "can_rate", "resch_rate", "no_show_rate")


def count_aggs() -> list[Column]:
    """Return ``n_appointments`` and ``n_no_show`` aggregates for deduplicated appointments."""
    return [
        F.count("*").alias("n_appointments"),
        F.sum("appt_no_show").alias("n_no_show"),
    ]


def sum_count_aggs() -> list[Column]:
    """Return aggregates that sum the partial counts produced by ``count_aggs``."""
    return [F.sum(name).alias(name) for name in ("n_appointments", "n_no_show")]


def label_rate_aggs() -> list[Column]:
    """Return aggregates for the mean of each label, named as in ``LABEL_RATES``."""
    return [
        F.avg(label).alias(rate_name)
        for label, rate_name in zip(LABELS, LABEL_RATES, strict=True)
    ]


def with_no_show_rate(counts: DataFrame) -> DataFrame:
    """Add ``no_show_rate``, which is null when there are no appointments."""
    return counts.withColumn(
        "no_show_rate", F.try_divide("n_no_show", "n_appointments")
    )
