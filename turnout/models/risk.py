"""No-show risk models: evaluation on the study's last year and scoring of upcoming bookings."""

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.encode import case_when
from turnout.models import logistic
from turnout.operators.sequences import top_n_per_group
from turnout.plans.appointments import LABELS, OUTCOMES, is_still_booked
from turnout.plans.features import study_features, upcoming_features
from turnout.plans.layout import FEATURES
from turnout.plans.tallies import count_aggs
from turnout.sources import Source, Warehouse
from turnout.sources.folders import Folder
from turnout.sources.scratch import materialize, new_scratch_path
from turnout.sources.sinks import is_write_complete
from turnout.study import DEFAULT_STUDY, Study, add_months

HELD_OUT_MONTHS = 12

# A booking's history ends at the hold-back cutoff, which inflates the time since the last visit.
# Exclude that feature from the booking model to avoid training-serving skew.
BOOKING_FEATURES = tuple(name for name in FEATURES if name != "days_last_appointment")

_NO_SHOW_CLASSES = ("other", "no_show")


def no_show_classifier(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict no-show risk per appointment in the study's last year, training on earlier data."""
    scored = _score_held_out(Warehouse(spark, source), study)
    return scored.select("appt_id", "appt_no_show", "p_no_show")


def no_show_calibration(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare predicted and actual no-show rates for the held-out year in 5% probability bins.

    Overbooking and call lists assume calibrated probabilities; this shows where that holds.
    """
    return compute_calibration(_score_held_out(Warehouse(spark, source), study))


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compute ``no_show_calibration`` for appointments with ``p_no_show`` and ``appt_no_show``."""
    bin_index = F.least(F.floor(F.col("p_no_show") * 20), F.lit(19))
    return scored.groupBy((bin_index * 5).cast("int").alias("from_percent")).agg(
        *count_aggs(),
        F.avg("p_no_show").alias("predicted_rate"),
        F.avg("appt_no_show").alias("no_show_rate"),
    )


def clinic_no_show_forecast(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare expected and actual no-shows per clinic and week of the held-out year.

    The forecast, used to plan overbooking, is the sum of that week's no-show probabilities.
    """
    week_start = F.trunc("appt_date", "week").alias("week_start")
    clinic_weeks = _score_held_out(Warehouse(spark, source), study).groupBy(
        "appt_location_id", week_start
    )
    return clinic_weeks.agg(
        *count_aggs(), F.sum("p_no_show").alias("expected_no_shows")
    )


def outcome_classifier(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict each outcome's probability as in ``no_show_classifier``, skipping unknown ones."""
    outcome = case_when(
        (F.col(label) == 1, name) for label, name in zip(LABELS, OUTCOMES, strict=True)
    )
    features = study_features(Warehouse(spark, source), study).withColumn(
        "outcome", outcome
    )
    training, held_out = split_by_time(features.filter(F.isnotnull("outcome")), study)
    label = F.array_position(F.lit(list(OUTCOMES)), F.col("outcome")) - 1
    model = logistic.fit(training, FEATURES, label, len(OUTCOMES))
    return logistic.predict(
        model, held_out, FEATURES, ["outcome"], OUTCOMES, held_out.count()
    )


def reminder_call_list(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
    places: int = 10,
    exclude: Collection[int] = (),
) -> DataFrame:
    """Return the patients most likely to miss an open booking, per clinic and upcoming day.

    Each patient appears once per clinic and day, ranked by the highest-risk of their
    ``n_bookings`` there, which is the one listed. Bookings without a clinic are excluded.

    Args:
        target: Directory of saved models. The latest is used, or one is trained if none exists.
            Defaults to a new directory under ``spark.checkpoint.dir``.
        places: Maximum number of calls per clinic and day.
        exclude: ``pat_id`` values to exclude, such as a placeholder for walk-ins.
    """
    warehouse = Warehouse(spark, source)
    target = target or new_scratch_path(spark, "booking-models")
    model_path = _find_latest_model_path(spark, target) or save_booking_model(
        warehouse, study, target
    )
    is_eligible = ~F.col("pat_id").isin(list(exclude)) & F.isnotnull("appt_location_id")
    clinic_day = ["appt_location_id", "appt_date"]
    scored = logistic.predict(
        LogisticRegressionModel.load(model_path),
        upcoming_features(warehouse, study).filter(is_still_booked() & is_eligible),
        BOOKING_FEATURES,
        [*clinic_day, "pat_id"],
        _NO_SHOW_CLASSES,
    )
    calls = scored.groupBy(*clinic_day, "pat_id").agg(
        F.min_by("appt_id", F.struct(-F.col("p_no_show"), "appt_id")).alias("appt_id"),
        F.max("p_no_show").alias("p_no_show"),
        F.count("*").alias("n_bookings"),
    )
    top_calls = top_n_per_group(
        calls, clinic_day, [F.desc("p_no_show"), "appt_id"], places
    )
    return top_calls.select(
        *clinic_day, "place", "appt_id", "pat_id", "p_no_show", "n_bookings"
    )


def save_booking_model(warehouse: Warehouse, study: Study, target: str) -> str:
    """Train a no-show model for bookings on the whole study and save it under ``target``.

    Existing models are kept. Returns the timestamped path of the new model.
    """
    features = study_features(warehouse, study).select(
        "appt_no_show", *BOOKING_FEATURES
    )
    training = materialize(features, "features")
    model = logistic.fit(
        training, BOOKING_FEATURES, F.col("appt_no_show"), len(_NO_SHOW_CLASSES)
    )
    path = f"{target}/{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}"
    model.save(path)
    return path


def _find_latest_model_path(spark: SparkSession, target: str) -> str | None:
    """Return the path of the latest fully saved model, or None if there is none.

    Coefficients are written last, so they indicate whether the save completed.
    """
    paths = [f"{target}/{name}" for name in Folder(spark, target).names()]
    return max(
        (path for path in paths if is_write_complete(spark, f"{path}/data")),
        default=None,
    )


def _score_held_out(warehouse: Warehouse, study: Study) -> DataFrame:
    training, held_out = split_by_time(study_features(warehouse, study), study)
    model = logistic.fit(
        training, FEATURES, F.col("appt_no_show"), len(_NO_SHOW_CLASSES)
    )
    passthrough_cols = ["appt_location_id", "appt_date", "appt_no_show"]
    return logistic.predict(
        model, held_out, FEATURES, passthrough_cols, _NO_SHOW_CLASSES, held_out.count()
    )


def split_by_time(features: DataFrame, study: Study) -> tuple[DataFrame, DataFrame]:
    """Materialize the features once and split them by date into training and held-out sets."""
    materialized = materialize(
        features.drop("pat_id", "appt_provider_id", "appt_reason"), "features"
    )
    is_held_out = F.col("appt_date") >= add_months(study.end, -HELD_OUT_MONTHS).date()
    return materialized.filter(~is_held_out), materialized.filter(is_held_out)
