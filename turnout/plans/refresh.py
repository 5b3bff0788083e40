"""Refresh and publish the feature table."""

from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from turnout.operators.skew import repartition_by_row_count
from turnout.plans.appointments import LABELS
from turnout.plans.features import appointment_features, study_features
from turnout.plans.layout import COLUMNS, KEYS
from turnout.sources import Source, Warehouse
from turnout.sources.literals import literal_dataframe
from turnout.sources.scratch import new_scratch_path
from turnout.sources.sinks import overwrite_table
from turnout.study import DEFAULT_STUDY, Study

# A refresh may only overwrite a feature table, with or without the key columns.
_LAYOUTS = (COLUMNS, (*KEYS, *COLUMNS))

# All label combinations. The index of each equals its labels read as a binary number.
_LABEL_COMBINATIONS = list(product((0, 1), repeat=len(LABELS)))


def publish_features(
    spark: SparkSession,
    source: Source,
    study: Study,
    target: str,
    keep_keys: bool = False,
) -> DataFrame:
    """Rebuild the feature table, overwrite the Parquet table at ``target`` and read it back.

    Parameters and source schemas are validated before the target is modified. An interrupted
    run needs no cleanup: the next run overwrites any partial output.
    """
    return overwrite_table(
        appointment_features(spark, source, study, keep_keys), target, _LAYOUTS
    )


def feature_table_refresh(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Publish the 57 columns without identifiers and return reconciliation counts.

    The target is overwritten as in ``publish_features``. For each label combination,
    ``n_appointments`` is counted during the write, and ``n_rows`` is read back from the target.
    Rows exceed appointments only where duplicate appointment records or conflicting lookup rows
    produced different features.

    Args:
        target: Output path. Defaults to a new directory under ``spark.checkpoint.dir``.
    """
    target = target or new_scratch_path(spark, "features")
    label_bitmask = sum(
        F.shiftleft(label, bit) for bit, label in enumerate(reversed(LABELS))
    )
    counts = (
        F.count_if(F.col("first_row") & (label_bitmask == n))
        for n in range(len(_LABEL_COMBINATIONS))
    )
    observation = Observation()
    features = study_features(Warehouse(spark, source), study).select(
        "first_row", *COLUMNS
    )
    observed = features.observe(observation, F.array(*counts).alias("counts"))
    published = overwrite_table(observed.drop("first_row"), target, _LAYOUTS)

    count_rows = [
        (*labels, n)
        for labels, n in zip(
            _LABEL_COMBINATIONS, observation.get["counts"], strict=True
        )
        if n
    ]
    schema = ", ".join([*(f"{label} int" for label in LABELS), "n_appointments long"])
    expected_counts = literal_dataframe(spark, count_rows, schema)
    written_counts = published.groupBy(*LABELS).agg(F.count("*").alias("n_rows"))
    return expected_counts.join(written_counts, list(LABELS), "full").fillna(0)


def feature_table_with_keys(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Publish the table with its key columns, so that scores can be traced to appointments.

    Returns one row per published appointment, with its keys and labels read from the target.

    Args:
        target: Output path. Defaults to a new directory under ``spark.checkpoint.dir``.
    """
    target = target or new_scratch_path(spark, "keyed-features")
    published = publish_features(spark, source, study, target, keep_keys=True)
    return repartition_by_row_count(
        published.select(*KEYS, *LABELS), "appt_id", published.count()
    ).distinct()


def summarize_published_months(keyed_features: DataFrame) -> DataFrame:
    """Summarize a keyed feature table by month, to verify that a rerun was idempotent.

    ``n_doubled`` counts exact duplicate rows and should be 0.
    """
    return (
        repartition_by_row_count(keyed_features, "appt_id", keyed_features.count())
        .groupBy(*keyed_features.columns)
        .agg((F.count("*") - 1).alias("n_doubled"))
        .groupBy(F.trunc("appt_date", "month").alias("appt_month"))
        .agg(
            F.count_distinct("appt_id").alias("n_appointments"),
            F.max("appt_date").alias("last_day"),
            F.sum("n_doubled").alias("n_doubled"),
        )
    )
