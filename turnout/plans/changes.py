"""Feature table diffs, for previewing a refresh before it overwrites the table.

Only each row's id and bit-encoded values are shuffled. An appointment has at most a few rows, one
per variant produced by duplicates and conflicting lookups, so the key is not skewed.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.columns import alias_columns
from turnout.operators.skew import repartition_by_row_count
from turnout.plans.features import study_features
from turnout.plans.layout import COLUMNS
from turnout.plans.levels import N_WORDS, column_mask, level_bits
from turnout.session import limit_codegen_method_size
from turnout.sources import Source, Warehouse
from turnout.study import DEFAULT_STUDY, Study, add_months


def feature_refresh_diff(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY, months: int = 12
) -> DataFrame:
    """Return the appointments that a later study start would insert, delete or update.

    A later start also shifts the window's end, shortens every history and includes later clinical
    events. The output schema is the same as for ``diff_feature_tables``.

    Args:
        months: Number of months to shift the start forward.
    """
    tables = Warehouse(spark, source)
    shifted_study = replace(study, start=add_months(study.start, months))

    @inheritable_thread_target(spark)
    def build_shifted_features() -> DataFrame:
        return study_features(tables, shifted_study)

    # Run concurrently so one build uses the cluster while the other plans or waits on stragglers.
    with ThreadPoolExecutor(max_workers=1) as pool:
        new_future = pool.submit(build_shifted_features)
        old_df = study_features(tables, study)
    return diff_feature_tables(
        old_df, new_future.result(), tables["appointments"].count()
    )


def diff_feature_tables(
    old_df: DataFrame, new_df: DataFrame, n_appointments: int = 0
) -> DataFrame:
    """Compare two feature tables that include ``appt_id``, such as tables published with keys.

    Args:
        n_appointments: Estimated appointment count, if known. Only affects the number of
            partitions.

    Returns:
        One row per appointment whose set of rows differs under null-safe equality: ``appt_id``,
        ``change_kind`` (``inserted``, ``deleted`` or ``updated``), ``n_old_rows``, ``n_new_rows``
        and, for updates, ``changed_columns``. This is a comma-separated list of the columns whose
        set of values differs, in published order. It is empty if the same values are only
        combined into different rows.
    """
    limit_codegen_method_size(old_df.sparkSession)
    words = {f"word_{n}": F.col("bits")[n] for n in range(N_WORDS)}
    in_old = F.col("n_old") > 0
    in_new = F.col("n_new") > 0

    def diff_bits(word: str) -> Column:
        old_bits, new_bits = (
            F.bit_or(F.when(in_table, F.col(word))) for in_table in (in_old, in_new)
        )
        return old_bits.bitwiseXOR(new_bits)

    encoded = old_df.select("appt_id", level_bits(), F.lit(False).alias("is_new"))
    encoded = encoded.union(new_df.select("appt_id", level_bits(), F.lit(True)))
    versions = (
        repartition_by_row_count(encoded, "appt_id", n_appointments)
        .groupBy("appt_id", *alias_columns(words))
        .agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
    )
    compared = versions.groupBy("appt_id").agg(
        F.sum("n_old").alias("n_old_rows"),
        F.sum("n_new").alias("n_new_rows"),
        F.bool_or(in_old != in_new).alias("differs"),
        F.array(*map(diff_bits, words)).alias("in_one_run"),
    )

    def get_name_if_changed(column: str) -> Column:
        word_index, mask = column_mask(column)
        return F.when(F.col("in_one_run")[word_index].bitwiseAND(mask) != 0, column)

    change_kind = F.when(F.col("n_old_rows") == 0, "inserted").when(
        F.col("n_new_rows") == 0, "deleted"
    )
    # ``array_compact`` keeps this step out of whole-stage codegen. Fused with this many conditions,
    # the aggregations would generate code too large to compile.
    changed_columns = F.array_join(
        F.array_compact(F.array(*map(get_name_if_changed, COLUMNS))), ","
    )
    return compared.filter("differs").select(
        "appt_id",
        change_kind.otherwise("updated").alias("change_kind"),
        "n_old_rows",
        "n_new_rows",
        F.when(change_kind.isNull(), changed_columns).alias("changed_columns"),
    )
