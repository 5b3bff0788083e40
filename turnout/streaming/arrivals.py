"""Streaming jobs that label incoming appointments and count them per clinic and per payer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.aggregates import sum_if
from turnout.plans.appointments import LABELS, is_late_arriving
from turnout.plans.insurance import (
    insurance_code,
    build_policy_index,
    with_policy_starts,
)
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize, new_scratch_path
from turnout.sources.store import MergeTableSpec
from turnout.streaming.runner import (
    read_appointment_stream,
    run_available_now,
    merge_stream,
)
from turnout.study import DEFAULT_STUDY, Study

_DAILY_OUTCOMES_SCHEMA = (
    "appt_location_id bigint, appt_day date, "
    "n_appointments bigint, n_kept bigint, n_no_show bigint, n_late bigint"
)
_INSURANCE_MIX_SCHEMA = "appt_month date, insurance int, n_appointments bigint"


def stream_labelled_appointments(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Label appointments as they arrive and append each exactly once to a table."""
    target = target or new_scratch_path(spark, "labelled-appointments")
    columns = ["pat_id", F.col("appt_day").alias("appt_date"), "appt_reason", *LABELS]
    labelled_df = read_appointment_stream(Warehouse(spark, source), study, *columns)
    path = f"{target}/rows"
    run_available_now(
        spark, labelled_df.writeStream.format("parquet").option("path", path), target
    )
    return spark.read.schema(labelled_df.schema).parquet(path)


def stream_clinic_daily_outcomes(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Maintain daily attendance counts per clinic, which are final after the holdback period.

    An appointment that arrives after that period only increments ``n_late`` and is written to the
    side output table ``late`` under ``target``.
    """
    target = target or new_scratch_path(spark, "clinic-daily-outcomes")
    group_keys = ["appt_location_id", "appt_day"]
    is_on_time = ~F.col("late")

    def count_outcomes(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*group_keys).agg(
            F.count_if(is_on_time).alias("n_appointments"),
            sum_if(is_on_time, "appt_kept").alias("n_kept"),
            sum_if(is_on_time, "appt_no_show").alias("n_no_show"),
            F.count_if("late").alias("n_late"),
        )

    def select_late_records(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("late").drop("late")

    columns = [*group_keys, "pat_id", "loaded_at", "appt_kept", "appt_no_show"]
    stream = read_appointment_stream(
        Warehouse(spark, source), study, *columns, is_late_arriving().alias("late")
    )
    return merge_stream(
        stream,
        target,
        _build_additive_spec(_DAILY_OUTCOMES_SCHEMA, group_keys),
        count_outcomes,
        late=select_late_records,
    )


def stream_insurance_mix(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Maintain monthly appointment counts per insurance type.

    Policies are indexed once per run. An appointment keeps the insurance type it was first
    assigned, even if the policies are corrected later.
    """
    warehouse = Warehouse(spark, source)
    target = target or new_scratch_path(spark, "insurance-mix")
    policies = materialize(
        build_policy_index(warehouse, study.start, study.end), "policies"
    )

    def count_by_insurance(batch_df: DataFrame) -> DataFrame:
        daily_counts = batch_df.groupBy("pat_id", "appt_day").count()
        return (
            with_policy_starts(daily_counts.join(policies, "pat_id", "left"))
            .groupBy(F.trunc("appt_day", "month").alias("appt_month"), insurance_code())
            .agg(F.sum("count").alias("n_appointments"))
        )

    stream = read_appointment_stream(warehouse, study, "pat_id", "appt_day")
    spec = _build_additive_spec(_INSURANCE_MIX_SCHEMA, ["appt_month", "insurance"])
    return merge_stream(stream, target, spec, count_by_insurance)


def _build_additive_spec(schema: str, keys: Sequence[str]) -> MergeTableSpec:
    """Build a table spec that merges rows by summing all non-key columns."""

    def sum_by_key(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
        return counts.groupBy(*keys).agg(*sums)

    return MergeTableSpec(schema, sum_by_key)
