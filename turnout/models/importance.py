"""Feature group importance for the no-show model, measured by ablation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.columns import alias_columns, explode_entries
from turnout.models import logistic
from turnout.models.risk import split_by_time
from turnout.plans.features import study_features
from turnout.plans.layout import FEATURE_GROUPS, FEATURES
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study

_NO_GROUP = "none"


def feature_group_importance(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure how much dropping each feature group degrades no-show predictions for the last year.

    This shows which data sources a site needs, and the cost of excluding demographics.
    """
    return group_importance(
        *split_by_time(study_features(Warehouse(spark, source), study), study)
    )


def group_importance(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit the no-show model with all features and without each group, and evaluate all in one pass.

    The models are optimised independently but share each pass over the training data.

    Returns:
        One row per ``left_out`` group, plus the ``none`` baseline, with ``n_features``,
        ``n_test_rows``, the mean ``log_loss`` and its ``loss_increase`` over the baseline, which
        may be negative. The last two are null if the test set is empty.
    """
    label = F.col("appt_no_show")
    feature_sets = {
        group: [name for name in FEATURES if name not in excluded]
        for group, excluded in {_NO_GROUP: (), **FEATURE_GROUPS}.items()
    }
    models = logistic.fit_models(
        train_df, list(feature_sets.values()), label, n_classes=2
    )
    losses = {
        group: F.avg(logistic.log_loss(model, features, label))
        for (group, features), model in zip(feature_sets.items(), models, strict=True)
    }

    report = {
        group: {
            "n_features": F.lit(len(features)),
            "n_test_rows": F.col("n_test_rows"),
            "log_loss": F.col(group),
            "loss_increase": F.col(group) - F.col(_NO_GROUP),
        }
        for group, features in feature_sets.items()
    }
    metrics = test_df.agg(F.count("*").alias("n_test_rows"), *alias_columns(losses))
    return metrics.select(explode_entries("left_out", report))
