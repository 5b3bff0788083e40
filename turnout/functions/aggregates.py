"""Helpers for conditional aggregation and for merging partial aggregates."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.numbers import zero_if_null

# ``F.sum``, ``F.min`` or ``F.max``: an aggregate that can be reapplied to its partial results.
AggregateFunction = Callable[[Column | str], Column]

_PAIRWISE_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


def merge_partial_aggregates(
    agg_func: AggregateFunction, left_col: str, right_col: str
) -> Column:
    """Merge two partial aggregates in the same row, ignoring nulls as the aggregate does."""
    return _PAIRWISE_MERGE_FUNCTIONS[agg_func](F.col(left_col), F.col(right_col))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, F.col(value_col))))
