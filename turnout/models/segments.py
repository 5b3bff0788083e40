"""Patient segmentation by appointment outcome rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.models.convergence import warn_not_converged
from turnout.plans.appointments import (
    LABELS,
    deduplicate_appointments,
    patient_appointments,
)
from turnout.plans.tallies import LABEL_RATES, label_rate_aggs
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize
from turnout.study import DEFAULT_STUDY, Study

N_SEGMENTS = 4
MIN_APPOINTMENTS = 5

_MAX_STEPS = 200


def attendance_segments(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster patients into four segments by k-means on label rates. Segment IDs are arbitrary.

    Patients with fewer than five appointments are excluded because their rates are noisy. Many
    patients have identical rates, so the model is fitted on distinct points weighted by count.
    """
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    patient_rates = (
        deduplicate_appointments(appointments, "pat_id", *LABELS)
        .groupBy("pat_id")
        .agg(*label_rate_aggs(), F.count("*").alias("n_appointments"))
        .filter(F.col("n_appointments") >= MIN_APPOINTMENTS)
        .drop("n_appointments")
    )
    patients = materialize(patient_rates, "habits")
    points = patients.groupBy(*LABEL_RATES).count()
    if points.limit(2).count() < 2:
        return patients.withColumn("segment", F.lit(0))

    rate_vector = array_to_vector(F.array(*LABEL_RATES))
    kmeans = KMeans(
        k=N_SEGMENTS, weightCol="count", initSteps=4, maxIter=_MAX_STEPS, seed=0
    )
    model = kmeans.setPredictionCol("segment").fit(
        points.withColumn("features", rate_vector)
    )
    if model.summary.numIter >= _MAX_STEPS:
        warn_not_converged("the segments", _MAX_STEPS)
    return model.transform(patients.withColumn("features", rate_vector)).drop(
        "features"
    )
