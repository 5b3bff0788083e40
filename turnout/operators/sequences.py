"""Running aggregates over a strict row order, ranking and row replication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turnout.functions.aggregates import AggregateFunction, merge_partial_aggregates
from turnout.functions.numbers import zero_if_null
from turnout.operators.joins import join_groups, lookup_join
from turnout.operators.skew import SkewedKey, Transform, get_shuffle_partitions
from turnout.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_COPIES_PER_CHUNK = 10_000


def with_preceding_aggregate(
    df: DataFrame,
    key: SkewedKey,
    order: SortOrder,
    name: str,
    combine: AggregateFunction,
    value: Column,
    collapse: Transform = lambda df: df,
) -> DataFrame:
    """Add ``combine(value)`` over each key's preceding rows as ``name``; null for its first row.

    Non-skewed keys use a single window. Heavy keys are range-partitioned into evenly sized slices,
    and each slice's running aggregate is merged with the aggregate of all earlier slices.
    Duplicate rows are kept unless a ``collapse`` transform is given, as in ``with_history``.
    """

    def aggregate_unsliced(subset: DataFrame) -> DataFrame:
        collapsed = collapse(subset.repartition(key.name))
        return collapsed.withColumn(
            name, combine(value).over(_preceding_window([key.name], order))
        )

    def aggregate_sliced(subset: DataFrame) -> DataFrame:
        sliced = _assign_range_slices(collapse(subset), [key.name, *order])
        slice_keys = [key.name, "_slice"]
        prefix_aggs = sliced.groupBy(*slice_keys).agg(
            combine(combine(value))
            .over(_preceding_window([key.name], ["_slice"]))
            .alias("_carried")
        )
        repartitioned = sliced.repartition(get_shuffle_partitions(sliced), *slice_keys)
        partial_aggs = repartitioned.withColumn(
            name, combine(value).over(_preceding_window(slice_keys, order))
        )
        return (
            join_groups(partial_aggs, prefix_aggs, slice_keys)
            .withColumn(name, merge_partial_aggregates(combine, "_carried", name))
            .drop("_slice", "_carried")
        )

    return key.route(df, ordinary=aggregate_unsliced, heavy=aggregate_sliced)


def with_exclusive_cumsum(
    df: DataFrame, order: SortOrder, name: str, value: Column
) -> DataFrame:
    """Add the cumulative sum of ``value`` over all preceding rows as ``name``; 0 for the first row.

    The whole table is treated as a single key, so a large table is summed in slices.
    """
    keyed = df.withColumn("_table", F.lit(0))
    summed = with_preceding_aggregate(
        keyed, SkewedKey(keyed, "_table"), order, name, F.sum, value
    )
    return summed.withColumn(name, zero_if_null(name)).drop("_table")


def _preceding_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_slice``.

    The input partition id breaks ties, so even identical rows are distributed. The partition
    count is fixed because adaptive query execution sizes partitions by compressed bytes and would
    coalesce those rows again. The result is materialized because Spark picks new range boundaries
    every time it runs the plan.
    """
    tagged = df.withColumn("_slice", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(
        get_shuffle_partitions(df), *order, "_slice"
    )
    return materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number as ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_count_rank(groups: DataFrame, count_col: str) -> DataFrame:
    """Add ``count_rank``: 1 plus the number of groups with a larger count.

    Only the distinct counts are sorted, not the groups. Counts that sum to n rows have fewer
    than sqrt(2n) distinct values, about a million for a trillion rows.
    """
    larger_counts_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_larger = zero_if_null(F.sum(F.count("*")).over(larger_counts_window))
    groups = materialize(groups, "groups")
    ranks = groups.groupBy(count_col).agg((n_larger + 1).alias("count_rank"))
    return lookup_join(groups, ranks, count_col).select(*groups.columns, "count_rank")


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times, splitting large repeat counts across tasks."""
    n_copies = F.col("_times")
    chunk_starts = F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(n_copies - F.col("_chunk") + 1, F.lit(_COPIES_PER_CHUNK))
    return (
        df.withColumn("_times", times)
        .filter(n_copies > 0)
        .withColumn("_chunk", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(df), *df.columns, "_chunk")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(*df.columns)
    )
