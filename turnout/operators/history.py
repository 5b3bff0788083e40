"""Point-in-time aggregates per key, computed relative to each row's date.

No row-level self-join is needed. Ordinary keys are shuffled once, with the partition count scaled
to the row count, and aggregated with window functions. Heavy keys are pre-aggregated to one row per
day, so the number of days bounds their windows. When a measure splits a heavy key into subgroups,
such as a patient's providers, each subgroup is in turn handled as ordinary or heavy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turnout.functions.aggregates import AggregateFunction
from turnout.functions.numbers import zero_if_null
from turnout.operators.joins import join_groups
from turnout.operators.skew import SkewedKey, Transform, repartition_by_row_count
from turnout.sources.scratch import materialize

# Dates are ordered as yyyymmdd integers, so a calendar year is a constant offset.
_ONE_YEAR = 10_000


class HistorySpan(Enum):
    """The date range a measure covers, relative to the current row's date."""

    EARLIER = auto()
    YEAR_OR_MORE_AGO = auto()
    SAME_DAY = auto()
    LATER = auto()


_FRAMES = {
    HistorySpan.EARLIER: (Window.unboundedPreceding, -1),
    HistorySpan.YEAR_OR_MORE_AGO: (Window.unboundedPreceding, -_ONE_YEAR),
    HistorySpan.SAME_DAY: (Window.currentRow, Window.currentRow),
    # LATER sorts descending: an expanding frame runs in linear time, a shrinking frame does not.
    HistorySpan.LATER: (Window.unboundedPreceding, -1),
}


@dataclass(frozen=True)
class Measure:
    """The aggregate ``combine(value)`` over the key's rows in ``span``; null if there are none.

    ``per`` lists additional columns to partition by.
    """

    combine: AggregateFunction
    value: Column | str
    span: HistorySpan = HistorySpan.EARLIER
    per: tuple[str, ...] = ()


def past_year_sum(prior_sum_col: str, year_ago_sum_col: str) -> Column:
    """Subtract two running sums to get the trailing one-year sum, excluding both endpoints.

    For 29 February, the window starts after 28 February of the previous year.
    """
    return zero_if_null(prior_sum_col) - zero_if_null(year_ago_sum_col)


def with_history(
    df: DataFrame,
    key: SkewedKey,
    date_col: str,
    measures: Mapping[str, Measure],
    daily_transform: Transform | None = None,
    collapse: Transform = DataFrame.distinct,
) -> DataFrame:
    """Deduplicate the rows and add or replace one column per measure.

    Args:
        date_col: Name of a non-null date column.
        daily_transform: Adds columns that depend only on the key and date, usually by a join on
            the key. That join then reuses the history's shuffle and skew handling.
        collapse: Deduplication function. Ordinary keys cannot have many duplicates, so for them
            it also reuses the shuffle. Heavy keys are deduplicated before any shuffle.
    """

    def process_ordinary(subset: DataFrame) -> DataFrame:
        deduplicated = collapse(repartition_by_row_count(subset, key.name, key.n_rows))
        history = _with_window_measures(deduplicated, [key.name], date_col, measures)
        return daily_transform(history) if daily_transform else history

    def process_heavy(subset: DataFrame) -> DataFrame:
        # These rows are read several times, so materialize them to avoid repeated source scans.
        materialized = materialize(collapse(subset), "heavy-keys")
        key_measures = {name: m for name, m in measures.items() if not m.per}
        # Use temporary names until the end: a measure may replace a column that others still read.
        renames = {
            f"_measure_{name}": name for name in measures if name not in key_measures
        }
        history = materialized
        for grain, grain_measures in _group_measures_by_grain(
            {alias: measures[name] for alias, name in renames.items()}
        ).items():
            history = _with_subgroup_history(
                history, key, grain, date_col, grain_measures
            )
        history = history.drop(*measures).withColumnsRenamed(renames)
        daily_df = daily_history(materialized, [key.name], date_col, key_measures)
        # Materializing shows the planner how small this table is, so the join needs no shuffle.
        daily_df = materialize(
            daily_transform(daily_df) if daily_transform else daily_df, "heavy-days"
        )
        return join_groups(history, daily_df, [key.name, date_col])

    return key.route(df, ordinary=process_ordinary, heavy=process_heavy)


def _with_subgroup_history(
    df: DataFrame,
    key: SkewedKey,
    grain: Sequence[str],
    date_col: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add measures with the same ``per`` columns to the rows of heavy keys.

    There can be nearly as many subgroup-date pairs as rows, so only heavy subgroups are
    pre-aggregated by day.
    """
    keyed_df = df.withColumn("_subgroup", F.xxhash64(key.name, *grain))
    subgroup = key.subgroups(keyed_df, "_subgroup")

    def process_ordinary(subset: DataFrame) -> DataFrame:
        repartitioned = repartition_by_row_count(subset, subgroup.name, subgroup.n_rows)
        return _with_window_measures(
            repartitioned, [subgroup.name, key.name], date_col, measures
        )

    def process_heavy(subset: DataFrame) -> DataFrame:
        return with_daily_history(subset, [key.name], date_col, measures)

    return subgroup.route(
        keyed_df, ordinary=process_ordinary, heavy=process_heavy
    ).drop(subgroup.name)


def with_daily_history(
    df: DataFrame, keys: Sequence[str], date_col: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the measures with ``daily_history`` and join them back, without deduplicating.

    This is the better plan when every key has many rows per day, as clinics do.
    """
    result = df.drop(*measures)
    for grain, grain_measures in _group_measures_by_grain(measures).items():
        daily_df = daily_history(df, [*keys, *grain], date_col, grain_measures)
        result = join_groups(result, daily_df, [*keys, *grain, date_col])
    return result


def daily_history(
    df: DataFrame, keys: Sequence[str], date_col: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per key and date present in the input, with one column per measure."""
    if not measures:
        return df.select(*keys, date_col).distinct()
    daily_totals = df.groupBy(*keys, date_col).agg(
        *(
            measure.combine(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    cumulative = {
        name: m for name, m in measures.items() if m.span is not HistorySpan.SAME_DAY
    }
    windows = _build_window_specs(cumulative, keys, date_col)
    return daily_totals.withColumns(
        {
            name: measure.combine(name).over(windows[name])
            for name, measure in cumulative.items()
        }
    )


def _group_measures_by_grain(
    measures: Mapping[str, Measure],
) -> dict[tuple[str, ...], dict[str, Measure]]:
    grains: dict[tuple[str, ...], dict[str, Measure]] = {}
    for name, measure in measures.items():
        grains.setdefault(measure.per, {})[name] = measure
    return grains


def _with_window_measures(
    df: DataFrame, keys: Sequence[str], date_col: str, measures: Mapping[str, Measure]
) -> DataFrame:
    windows = _build_window_specs(measures, keys, date_col)
    return df.withColumns(
        {name: m.combine(m.value).over(windows[name]) for name, m in measures.items()}
    )


def _build_window_specs(
    measures: Mapping[str, Measure], keys: Sequence[str], date_col: str
) -> dict[str, WindowSpec]:
    date_key = (
        F.year(date_col).cast("long") * _ONE_YEAR
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )

    def build_window(measure: Measure) -> WindowSpec:
        partition_cols = dict.fromkeys([*keys, *measure.per])
        order = date_key.desc() if measure.span is HistorySpan.LATER else date_key
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rangeBetween(*_FRAMES[measure.span])
        )

    return {name: build_window(measure) for name, measure in measures.items()}
