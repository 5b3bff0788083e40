"""Encode conditions, numbers and strings as category codes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.text import is_in

Code = int | str
Band = tuple[float | None, float | None, Code]


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def case_when(
    cases: Iterable[tuple[Column, Code | Column]], default: Code | None = None
) -> Column:
    """Return the result of the first matching ``(condition, result)`` case, else ``default``."""
    first_case, *remaining_cases = cases
    expr = F.when(*first_case)
    for condition, result in remaining_cases:
        expr = expr.when(condition, result)
    return expr if default is None else expr.otherwise(default)


def bucketize(
    value: Column, bands: Iterable[Band], default: Code | None = None
) -> Column:
    """Return the code of the first ``(lower, upper, code)`` band that contains the value.

    Bounds are inclusive and ``None`` means unbounded. Nulls and values outside every band map
    to ``default``.
    """

    def in_range(lower: float | None, upper: float | None) -> Column:
        if lower is None:
            return value <= upper
        if upper is None:
            return value >= lower
        return value.between(lower, upper)

    return case_when(
        ((in_range(lower, upper), code) for lower, upper, code in bands), default
    )


def recode(
    text: Column | str,
    values_by_code: Mapping[int, Iterable[str]],
    default: int | None = None,
) -> Column:
    """Return the first code whose values include the text, else ``default``."""
    return case_when(
        ((is_in(text, values), code) for code, values in values_by_code.items()),
        default,
    )
