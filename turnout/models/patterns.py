"""Association rules: high no-show feature combinations that can be applied without a model."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from turnout.operators.itemsets import (
    Itemset,
    Support,
    frequent_itemsets,
    immediate_subsets,
)
from turnout.plans.features import appointment_features
from turnout.plans.layout import FEATURE_LEVELS
from turnout.plans.levels import level_bit, level_bits
from turnout.session import limit_codegen_method_size
from turnout.sources import Source
from turnout.study import DEFAULT_STUDY, Study

# Features for which 0 is a real category. For all others it means "no" or "unknown".
MEANINGFUL_ZERO_FEATURES = (
    "days_made_in_advance",
    "appt_within_year",
    "gender",
    "insurance",
)

_ITEM_LABELS = {
    level_bit(feature, value): f"{feature}={value}"
    for feature, values in FEATURE_LEVELS.items()
    for value in values
    if value or (value == 0 and feature in MEANINGFUL_ZERO_FEATURES)
}

_PATTERNS_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "n_items": pa.int32(),
        "n_rows": pa.int64(),
        "n_no_show": pa.int64(),
        "no_show_rate": pa.float64(),
        "lift": pa.float64(),
    }
)


def no_show_risk_patterns(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find frequent feature combinations with a high no-show rate, as rules for schedulers."""
    return mine_risk_patterns(appointment_features(spark, source, study))


def mine_risk_patterns(
    features: DataFrame,
    min_no_shows: int = 20,
    min_share: Fraction = Fraction(5, 100),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Compute ``no_show_risk_patterns`` from an existing feature table, with no length limit.

    Redundant patterns are pruned: removing any one item must lower the no-show rate. All
    comparisons use exact arithmetic, and a table without no-shows gives an empty result.

    Args:
        min_no_shows: Minimum number of no-shows a pattern must cover. It must also cover at
            least ``min_share`` of all no-shows.
        min_lift: Minimum ratio of a pattern's no-show rate to the overall rate.

    Returns:
        ``pattern`` (comma-separated ``feature=value`` items in published order), ``n_items``,
        ``n_rows``, ``n_no_show``, ``no_show_rate`` and ``lift``.
    """
    limit_codegen_method_size(features.sparkSession)
    transactions = features.select(level_bits())
    no_show_item = level_bit("appt_no_show", 1)
    levels = frequent_itemsets(
        transactions, list(_ITEM_LABELS), no_show_item, min_no_shows, min_share
    )
    patterns = [
        dict(zip(_PATTERNS_SCHEMA.names, row))
        for row in _filter_patterns_by_lift(levels, min_lift)
    ]
    return features.sparkSession.createDataFrame(
        pa.Table.from_pylist(patterns, _PATTERNS_SCHEMA)
    )


def _filter_patterns_by_lift(
    levels: Iterator[dict[Itemset, Support]], min_lift: Fraction
) -> Iterator[tuple]:
    base_level = next(levels)
    total_rows, total_hits = base_level[()]
    for previous_level, level in pairwise(chain([base_level], levels)):
        for items, (n_rows, n_hits) in level.items():
            lift = Fraction(n_hits * total_rows, n_rows * total_hits)
            subset_supports = map(previous_level.get, immediate_subsets(items))
            if lift >= min_lift and all(
                hits * n_rows < n_hits * rows for rows, hits in subset_supports
            ):
                pattern = ",".join(map(_ITEM_LABELS.get, items))
                yield pattern, len(items), n_rows, n_hits, n_hits / n_rows, float(lift)
