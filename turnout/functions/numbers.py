"""Numeric helpers that return null for invalid input instead of raising or producing NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a plain decimal. Only the first decimal place is captured, as it determines the rounding.
_DECIMAL_PATTERN = r"\A *(-?[0-9]++(?:\.[0-9])?)[0-9]* *\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace infinite and NaN values with null."""
    number = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(number) < float("inf"), number)


def parse_nonzero_amount(text: Column) -> Column:
    """Parse a free-text amount and round it to a whole number, with ties away from zero.

    Returns null unless the text is a plain non-zero decimal. The zero check applies before
    rounding, so ``'0.4'`` gives 0 while ``'0.00'`` and ``'$18,500'`` give null.
    """
    amount = F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    return F.when(text.rlike("[1-9]"), F.round(amount))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. for a sum of counts over no rows."""
    return F.coalesce(value, F.lit(0))
