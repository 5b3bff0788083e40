"""Point-in-time aggregates across many-to-many links."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.aggregates import AggregateFunction, merge_partial_aggregates
from turnout.operators.history import Measure, HistorySpan, daily_history, with_history
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.sources.scratch import materialize

# A series linked to more keys than this is looked up instead of being replicated per key.
_MAX_FAN_OUT = 32


def with_linked_history(
    df: DataFrame,
    key: SkewedKey,
    date_col: str,
    links: DataFrame,
    series: DataFrame,
    totals: Mapping[str, AggregateFunction],
    own: Mapping[str, AggregateFunction] | None = None,
) -> DataFrame:
    """Deduplicate the rows and add aggregates of their linked owners' series over prior days.

    A low fan-out series is replicated into the history of each linked key. A high fan-out series
    is instead looked up only for the dates each key needs, so the cost is never the number of
    linked keys times the length of the series.

    Args:
        links: Distinct pairs of the key column and ``owner``.
        series: One row per ``owner`` and date, with the columns named in ``totals``.
        totals: Aggregate function for each series column. The result is null without any history.
        own: Columns of ``df`` itself to aggregate the same way, in the same pass.
    """
    high_fan_out = links.groupBy("owner").count().filter(F.col("count") > _MAX_FAN_OUT)
    shared_owners = materialize(high_fan_out.drop("count"), "shared")
    owner_key = SkewedKey(links, "owner")
    replicated = lookup_join(links, shared_owners, owner_key, "anti").join(
        series, "owner"
    )
    daily_totals = _aggregate_by_day(replicated, key.name, date_col, totals)
    timeline = _union_by_name(df.withColumn("_own_row", F.lit(True)), daily_totals)
    measures = {
        name: Measure(agg_fn, name)
        for name, agg_fn in {**totals, **(own or {})}.items()
    }

    lookup_cols = (
        {}
        if shared_owners.isEmpty()
        else {name: f"_looked_up_{name}" for name in totals}
    )
    if lookup_cols:
        shared_links = lookup_join(links, shared_owners, owner_key, "semi")
        prior_totals = _lookup_prior_totals(
            df, key, date_col, shared_links, series.join(shared_owners, "owner"), totals
        )
        timeline = _union_by_name(
            timeline, prior_totals.withColumnsRenamed(lookup_cols)
        )
        for name, lookup_col in lookup_cols.items():
            measures[lookup_col] = Measure(
                totals[name], lookup_col, HistorySpan.SAME_DAY
            )

    history = with_history(timeline, key, date_col, measures).filter("_own_row")
    merged_totals = {
        name: merge_partial_aggregates(totals[name], name, alias)
        for name, alias in lookup_cols.items()
    }
    return history.withColumns(merged_totals).drop("_own_row", *lookup_cols.values())


def _lookup_prior_totals(
    df: DataFrame,
    key: SkewedKey,
    date_col: str,
    links: DataFrame,
    series: DataFrame,
    totals: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Aggregate the owners' series over prior days for each linked key and date in ``df``."""
    linked_rows = lookup_join(df, links.select(key.name).distinct(), key, "semi")
    lookup_keys = (
        linked_rows.select(key.name, date_col).distinct().join(links, key.name)
    )
    timeline = _union_by_name(series, lookup_keys.select("owner", date_col))
    measures = {name: Measure(agg_fn, name) for name, agg_fn in totals.items()}
    owner_totals = lookup_keys.join(
        daily_history(timeline, ["owner"], date_col, measures), ["owner", date_col]
    )
    return _aggregate_by_day(owner_totals, key.name, date_col, totals)


def _aggregate_by_day(
    df: DataFrame, key: str, date_col: str, totals: Mapping[str, AggregateFunction]
) -> DataFrame:
    return df.groupBy(key, date_col).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in totals.items())
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
