"""String comparison matching the warehouse collation: case and trailing spaces are ignored.

Leading spaces, accents and other whitespace are significant.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Lowercase and right-trim text for use in comparisons, join keys and grouping keys."""
    return F.lower(F.rtrim(text))


def is_in(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the text is in ``values``. Null text gives null, even when negated."""
    return fold(text).isin([value.rstrip(" ").lower() for value in values])


def like_any(text: Column | str, patterns: Iterable[str]) -> Column:
    """Check whether the text matches any of the ``LIKE`` patterns, ignoring case.

    Nothing is trimmed before matching. A pattern without wildcards must match the entire text,
    though the text may have extra trailing spaces.
    """
    lowered = F.lower(text)
    trimmed = F.rtrim(lowered)

    def matches(pattern: str) -> Column:
        if "%" in pattern or "_" in pattern:
            return lowered.like(pattern)
        is_full_match = trimmed == pattern.rstrip(" ")
        return (
            lowered.startswith(pattern) & is_full_match
            if pattern.endswith(" ")
            else is_full_match
        )

    return reduce(or_, (matches(pattern.lower()) for pattern in patterns))
