"""Skew-aware joins between fact tables and lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.columns import alias_columns
from turnout.operators.skew import (
    SkewedKey,
    get_shuffle_partitions,
    repartition_by_row_count,
    estimate_num_partitions,
)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | SkewedKey,
    how: str = "left",
    n_rows: int = 0,
) -> DataFrame:
    """Join an arbitrarily skewed fact table to a lookup table with one or a few rows per key.

    The lookup table is broadcast if it fits the session's threshold. Otherwise a shuffle join is
    used, in which heavy keys are salted and only their lookup rows are replicated per salt value.
    Adaptive query execution alone is not enough: it cannot split a skewed join whose other side
    has just been aggregated by the same key.

    Args:
        key: The join key. If given as a column name, skew is measured on ``facts``.
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        n_rows: Approximate row count of ``facts``, if known. Sets the partition count of a
            shuffle join, as in ``repartition_by_row_count``.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if isinstance(key, str):
        key = SkewedKey(facts, key)
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key.name, how)
    n_partitions = estimate_num_partitions(facts, n_rows)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if n_partitions > 1:
            left = repartition_by_row_count(left, join_keys, n_rows)
            right = repartition_by_row_count(right, join_keys, n_rows)
        return left.join(right, join_keys, how)

    if not key.heavy_values:
        return shuffle_join(facts, lookup, [key.name])

    n_salts = F.when(
        key.is_heavy, max(get_shuffle_partitions(facts), n_partitions)
    ).otherwise(1)
    # Salting by partition ID separates even identical rows and, unlike a random salt, is
    # deterministic across task retries.
    salted = facts.withColumn("_lane", F.spark_partition_id() % n_salts)
    replicated = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return shuffle_join(salted, replicated, [key.name, "_lane"]).drop("_lane")


def join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join group-level columns to each row, using null-safe equality to match ``groupBy``."""
    # The planner cannot tell that the groups are the smaller side. If it broadcast the rows
    # instead, a single task would produce all the join output for a heavy key.
    if _fits_broadcast(df):
        groups = F.broadcast(groups)
    key_aliases = {key: f"_group_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(groups.withColumnsRenamed(key_aliases), conditions).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, key: SkewedKey, aggs: Mapping[str, Column]
) -> DataFrame:
    """Add aggregate columns to each row, computed over all rows with the same key."""

    def aggregate_over_window(subset: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(key.name)
        return subset.withColumns(
            {name: agg.over(key_window) for name, agg in aggs.items()}
        )

    def aggregate_and_broadcast(subset: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per heavy value, capped by MAX_HEAVY_VALUES.
        groups = F.broadcast(subset.groupBy(key.name).agg(*alias_columns(aggs)))
        return join_groups(subset, groups, [key.name])

    return key.route(df, ordinary=aggregate_over_window, heavy=aggregate_and_broadcast)


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size for the table is within ``autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()
