"""Re-identification and attribute disclosure risk in the feature table with identifiers removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.plans.features import appointment_features
from turnout.plans.layout import FEATURE_GROUPS
from turnout.sources import Source
from turnout.study import DEFAULT_STUDY, Study


def reidentification_risk(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the patients (k-anonymity) and disclosed conditions per demographic combination."""
    return compute_reidentification_risk(
        appointment_features(spark, source, study, keep_keys=True)
    )


def compute_reidentification_risk(keyed_features: DataFrame) -> DataFrame:
    """Compute ``reidentification_risk`` from an existing feature table that includes ``pat_id``.

    Returns one row per observed demographic combination, treating null as a distinct value, with
    no identifiers. A patient whose rows span several combinations (e.g. as they age) counts in
    each. ``top_patient_share`` is the largest share of rows belonging to a single patient.
    ``n_disclosed`` counts the conditions present in every row, which the combination alone
    therefore reveals.
    """
    quasi_identifiers = FEATURE_GROUPS["demographics"]
    sensitive_columns = FEATURE_GROUPS["conditions"]
    per_patient = keyed_features.groupBy(*quasi_identifiers, "pat_id").agg(
        F.count("*").alias("own_rows"),
        *(F.every(F.col(name).eqNullSafe(1)).alias(name) for name in sensitive_columns),
    )
    return per_patient.groupBy(*quasi_identifiers).agg(
        F.sum("own_rows").alias("n_rows"),
        F.count("pat_id").alias("n_patients"),
        (F.max("own_rows") / F.sum("own_rows")).alias("top_patient_share"),
        sum(F.every(name).cast("int") for name in sensitive_columns).alias(
            "n_disclosed"
        ),
    )
