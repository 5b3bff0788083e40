"""Persisted tables that are updated incrementally by merging in new records.

New records are detected by ``appt_id``, never by ``loaded_at``. Rows can therefore arrive in any
order and any batch size, even with a load timestamp that an earlier run has already processed.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import timestamp_ntz_literal
from turnout.operators.history import Measure, with_history
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import deduplicate_appointments, patient_appointments
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize, new_scratch_path, release
from turnout.sources.store import MergeTableSpec, MergeStore
from turnout.study import DEFAULT_STUDY, Study, add_months

_SUMMARY_SCHEMA = (
    "pat_id bigint, n_appointments bigint, n_kept bigint, n_no_show bigint, "
    "first_day date, last_day date"
)
_HISTORY_SCHEMA = (
    "appt_id bigint, pat_id bigint, appt_day date, "
    "previous_appointments bigint, old_previous_appointments bigint"
)
_VISIT_COLUMNS = ["appt_id", "pat_id", "appt_day"]
_COUNT = "previous_appointments"
_OLD_COUNT = "old_previous_appointments"


def summary_store(spark: SparkSession, target: str) -> MergeStore:
    """Open the ``attendance_summary_upsert`` store: per-patient ``rows`` and ``counted`` IDs."""
    summary_spec = MergeTableSpec(_SUMMARY_SCHEMA, _merge_summaries)
    return MergeStore(
        spark,
        target,
        rows=summary_spec,
        counted=MergeTableSpec("appt_id bigint, load_year int"),
    )


def attendance_summary_upsert(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Upsert new appointments into a per-patient attendance table and return the table.

    Unprocessed appointments are batched by the calendar year of ``loaded_at``. Each batch's summary
    and IDs are committed atomically, so interrupted runs resume, reruns are idempotent, and new
    rows for an already processed year are added incrementally. The source is read once.

    Args:
        target: Table path. Defaults to a new directory under ``spark.checkpoint.dir``.
    """
    store = summary_store(
        spark, target or new_scratch_path(spark, "attendance-summary")
    )
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    load_year = F.year("loaded_at").alias("load_year")
    visits = deduplicate_appointments(
        appointments, load_year, "pat_id", "appt_day", "appt_kept", "appt_no_show"
    )
    new_visits = materialize(
        visits.join(store.read("counted"), "appt_id", "anti"), "arrivals"
    )

    for (year,) in (
        new_visits.select("load_year").distinct().orderBy("load_year").collect()
    ):
        batch = new_visits.filter(F.col("load_year").eqNullSafe(year))
        batch_name = f"load-{len(store.batches())}-of-{year}"
        store.merge(
            batch_name,
            rows=_summarize_visits(batch),
            counted=batch.select("appt_id", "load_year"),
        )
    release(new_visits)
    store.compact()
    return store.read("rows")


def _summarize_visits(visits: DataFrame) -> DataFrame:
    return visits.groupBy("pat_id").agg(
        F.count("*").alias("n_appointments"),
        F.sum("appt_kept").alias("n_kept"),
        F.sum("appt_no_show").alias("n_no_show"),
        F.min("appt_day").alias("first_day"),
        F.max("appt_day").alias("last_day"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    sum_aggs = [
        F.sum(name).alias(name) for name in ("n_appointments", "n_kept", "n_no_show")
    ]
    date_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    return summaries.groupBy("pat_id").agg(*sum_aggs, *date_aggs)


def history_store(spark: SparkSession, target: str) -> MergeStore:
    """Open the ``late_history_backfill`` store, whose ``rows`` hold current and previous counts."""
    return MergeStore(
        spark, target, rows=MergeTableSpec(_HISTORY_SCHEMA, _latest_counts)
    )


def late_history_backfill(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    target: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Backfill prior-appointment counts for late-arriving data and return the changed rows.

    A new target is initialized from rows loaded before the cutoff. Each run then merges in the
    missing appointments, giving the same result as a full rebuild. Only affected patients are
    recomputed. Changes are committed last, so the run that returns them is the one that applied
    them, regardless of how many earlier runs were interrupted.

    Args:
        target: Table path. Defaults to a new directory under ``spark.checkpoint.dir``.
        cutoff: Defaults to one year before ``study.now``.
    """
    store = history_store(spark, target or new_scratch_path(spark, "history"))
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    store.compact()
    is_before_cutoff = F.col("loaded_at") < timestamp_ntz_literal(
        cutoff or add_months(study.now, -12)
    )
    is_initial_load = (
        F.lit(not store.batches()) & F.ifnull(is_before_cutoff, F.lit(False))
    ).alias("founding")
    visits = deduplicate_appointments(
        appointments, "pat_id", "appt_day", is_initial_load
    )
    new_visits = materialize(
        visits.join(store.read("rows"), "appt_id", "anti"), "arrivals"
    )
    patient_key = SkewedKey(
        new_visits, "pat_id", also=SkewedKey(store.read("rows"), "pat_id")
    )

    def merge_batch(batch_name: str, batch: DataFrame) -> None:
        store.merge(
            batch_name,
            rows=_repairs(
                store.read("rows"), batch.select(*_VISIT_COLUMNS), patient_key
            ),
        )

    if not store.batches():
        merge_batch("as-of-cutoff", new_visits.filter("founding"))
    batch_name = f"repair-{len(store.batches())}"
    late_visits = new_visits.filter(~F.col("founding"))
    if not late_visits.isEmpty():
        merge_batch(batch_name, late_visits)
    release(new_visits)
    change_kind = (
        F.when(F.isnull(_OLD_COUNT), "inserted")
        .otherwise("updated")
        .alias("change_kind")
    )
    return store.changes("rows", batch_name).select(
        "appt_id", change_kind, _OLD_COUNT, _COUNT
    )


def _repairs(
    history: DataFrame, new_visits: DataFrame, patient_key: SkewedKey
) -> DataFrame:
    """Return the history rows to upsert: new visits and existing rows whose count increases."""
    affected = lookup_join(
        history, new_visits.select("pat_id").distinct(), patient_key, "semi"
    )
    existing_visits = affected.select(*_VISIT_COLUMNS, F.col(_COUNT).alias(_OLD_COUNT))
    visits = existing_visits.unionByName(new_visits, allowMissingColumns=True)
    recomputed = with_history(
        visits, patient_key, "appt_day", {_COUNT: Measure(F.sum, F.lit(1))}
    )
    return recomputed.fillna(0, _COUNT).filter(
        ~F.col(_OLD_COUNT).eqNullSafe(F.col(_COUNT))
    )


def _latest_counts(versions: DataFrame) -> DataFrame:
    """Return the latest count per visit, which is the maximum since backfills only increase it."""
    latest = F.max(F.struct(_COUNT, _OLD_COUNT)).alias("latest")
    return (
        versions.groupBy(*_VISIT_COLUMNS)
        .agg(latest)
        .select(*_VISIT_COLUMNS, "latest.*")
    )
