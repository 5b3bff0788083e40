"""Point-in-time lookups and interval merging for effective-dated rows.

Periods are half-open intervals, ``[start, end)``. A null end means the period is open-ended.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.dates import ceil_to_day
from turnout.functions.encode import to_flag
from turnout.functions.numbers import zero_if_null
from turnout.operators.sequences import with_preceding_aggregate
from turnout.operators.skew import SkewedKey, repartition_by_row_count


def build_period_index(
    periods: DataFrame,
    key: str,
    start: str,
    end: str,
    days: tuple[date, date],
    kind: Sequence[str] = (),
    n_rows: int = 0,
) -> DataFrame:
    """Build one row per key with the ``periods`` array ``active_periods`` needs for a date range.

    Joining to this index avoids the fan-out of joining facts directly to the periods. The array
    size is bounded by the date range, however many periods a key has: periods are clipped to
    whole days within the range, then deduplicated by kind and days, keeping the latest start.
    A period is also dropped if a newer one with the same first day ends later, which in practice
    leaves about one entry per day and kind. A period with a null start is never active.

    Args:
        n_rows: Estimated row count for ``repartition_by_row_count``, if known. Only affects the
            number of partitions.
    """
    first_day, last_day = map(F.lit, days)
    clipped = periods.filter(
        F.col(key).isNotNull() & F.col(start).isNotNull()
    ).withColumns(
        {
            "from_day": F.greatest(ceil_to_day(start), first_day),
            "to_day": F.least(F.date_sub(ceil_to_day(end), 1), last_day),
        }
    )
    deduplicated = (
        clipped.filter(F.col("from_day") <= F.col("to_day"))
        .groupBy(key, *kind, "from_day", "to_day")
        .agg(F.max(start).alias(start))
    )
    longer_periods_window = (
        Window.partitionBy(key, *kind, "from_day")
        .orderBy(F.desc("to_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_row_count(deduplicated, key, n_rows)
        .withColumn(
            "_hidden", to_flag(F.max(start).over(longer_periods_window) >= F.col(start))
        )
        .filter(F.col("_hidden") == 0)
        .groupBy(key)
        .agg(
            F.collect_list(F.struct(start, *kind, "from_day", "to_day")).alias(
                "periods"
            )
        )
    )


def active_periods(day_col: str) -> Column:
    """Filter a joined ``build_period_index`` array to the periods active at 00:00 on the day."""
    return F.filter(
        "periods", lambda period: F.col(day_col).between(period.from_day, period.to_day)
    )


def merge_periods(
    periods: DataFrame, key: SkewedKey, start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent periods into continuous intervals (spells).

    Each period must be non-empty. Returns the key, ``spell_start``, ``spell_end`` and
    ``previous_end``, the end of the key's previous spell.
    """
    # Wrap the end in a struct so that a null (open) end sorts after every timestamp.
    sortable_end = F.struct(F.isnull(end).alias("open"), F.col(end).alias("end"))

    def keep_longest_per_start(df: DataFrame) -> DataFrame:
        return df.groupBy(key.name, start).agg(F.max(sortable_end).alias("reach"))

    with_max_end = with_preceding_aggregate(
        periods,
        key,
        [start],
        "reached",
        F.max,
        F.col("reach"),
        collapse=keep_longest_per_start,
    )
    is_new_spell = 1 - to_flag(
        F.col("reached.open") | (F.col(start) <= F.col("reached.end"))
    )
    numbered = with_preceding_aggregate(
        with_max_end, key, [start], "spells_before", F.sum, is_new_spell
    )
    return (
        numbered.groupBy(
            key.name, (zero_if_null("spells_before") + is_new_spell).alias("spell")
        )
        .agg(
            F.min(start).alias("spell_start"),
            F.max("reach")["end"].alias("spell_end"),
            F.max(F.when(is_new_spell == 1, F.col("reached.end"))).alias(
                "previous_end"
            ),
        )
        .drop("spell")
    )
