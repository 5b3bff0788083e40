"""Pairwise association between the published features.

Exploding every row into all 1,378 feature pairs is too expensive. Instead, small groups of features
are bit-packed into integers, and each row is counted in the 105 pairs of packs. The size of that
aggregate is bounded by feature cardinality regardless of row count, and each feature pair's
contingency table is derived by summing over it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.plans.features import appointment_features
from turnout.plans.layout import FEATURE_LEVELS, FEATURES
from turnout.sources import Source
from turnout.study import DEFAULT_STUDY, Study

_FEATURES_PER_PACK = 4
_LEVEL_BITS = max(map(len, FEATURE_LEVELS.values())).bit_length()

# Counts use a decimal type so that the product of two counts is exact.
_COUNT_TYPE = "decimal(18, 0)"


def feature_redundancy(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise Cramér's V to find redundant features and proxies for sensitive ones."""
    return pairwise_association(appointment_features(spark, source, study))


def pairwise_association(features: DataFrame) -> DataFrame:
    """Compute ``feature_redundancy`` for an existing feature table in a single pass.

    ``feature_a`` precedes ``feature_b`` in column order. Only observed levels and combinations are
    counted, and null is its own level. ``cramers_v`` has no bias correction and ranges from 0 for
    independent features to 1 where one determines the other. It is null if either feature has a
    single level. Empty input produces an empty result.
    """
    pair_keys = ["a", "b"]

    def sum_observed(*extra_keys: str) -> Column:
        return (
            F.sum("observed")
            .over(Window.partitionBy(*pair_keys, *extra_keys))
            .cast(_COUNT_TYPE)
        )

    cells = _build_contingency_tables(features).repartition(*pair_keys)
    cells = cells.withColumns(
        {
            "n": sum_observed(),
            "margins": sum_observed("level_a") * sum_observed("level_b"),
        }
    )
    n, marginal_product = F.col("n"), F.col("margins")
    scaled_residual = F.col("observed").cast(_COUNT_TYPE) * n - marginal_product
    n_squared = F.max(n * n)
    # Unobserved combinations have no row. Their marginal products sum to the remainder of n ** 2.
    scaled_chi_squared = F.sum(F.pow(scaled_residual, 2) / marginal_product) + (
        n_squared - F.sum(marginal_product)
    )
    pair_stats = cells.groupBy(*pair_keys).agg(
        *(
            F.size(F.collect_set(f"level_{side}")).alias(f"n_levels_{side}")
            for side in pair_keys
        ),
        F.count("*").cast("int").alias("n_combinations"),
        (scaled_chi_squared / n_squared).alias("phi_squared"),
    )

    max_phi_squared = F.least("n_levels_a", "n_levels_b") - 1
    cramers_v = F.when(
        max_phi_squared > 0,
        F.sqrt(F.least(F.col("phi_squared") / max_phi_squared, F.lit(1.0))),
    )
    feature_names = (
        F.get(F.lit(list(FEATURES)), side).alias(f"feature_{side}")
        for side in pair_keys
    )
    return pair_stats.select(
        *feature_names,
        "n_levels_a",
        "n_levels_b",
        "n_combinations",
        cramers_v.alias("cramers_v"),
    )


def _build_contingency_tables(features: DataFrame) -> DataFrame:
    """Return ``observed`` counts by ``level_a`` and ``level_b`` for feature indices a < b."""
    pack_starts = range(0, len(FEATURES), _FEATURES_PER_PACK)
    packs = F.array(
        *(
            _pack_levels(FEATURES[start : start + _FEATURES_PER_PACK])
            for start in pack_starts
        )
    )
    remaining_packs = F.slice("packs", F.col("pack_a") + 1, len(pack_starts))
    counts = (
        features.select(packs.alias("packs"))
        # Use an outer explode: with an inner one, the optimizer infers a filter on all features and
        # spends minutes pushing it down through the upstream joins.
        .select("packs", F.posexplode_outer("packs").alias("pack_a", "code_a"))
        .select(
            "pack_a", "code_a", F.posexplode(remaining_packs).alias("ahead", "code_b")
        )
        .groupBy(
            "pack_a",
            "code_a",
            (F.col("pack_a") + F.col("ahead")).alias("pack_b"),
            "code_b",
        )
        .count()
    )
    unpacked = counts.select("*", _unpack_levels("a")).select("*", _unpack_levels("b"))
    pairs = unpacked.filter((F.col("a") < F.col("b")) & (F.col("b") < len(FEATURES)))
    return pairs.groupBy("a", "b", "level_a", "level_b").agg(
        F.sum("count").alias("observed")
    )


def _pack_levels(feature_names: tuple[str, ...]) -> Column:
    """Bit-pack the level indices of the given features into one integer, encoding null as 0."""

    def encode_level_sql(name: str) -> str:
        levels = [level for level in FEATURE_LEVELS[name] if level is not None]
        cases = " ".join(
            f"WHEN {level!r} THEN {n}" for n, level in enumerate(levels, start=1)
        )
        return f"CASE {name} {cases} ELSE 0 END"

    shifted_terms = (
        f"{encode_level_sql(name)} * {2 ** (_LEVEL_BITS * i)}"
        for i, name in enumerate(feature_names)
    )
    return F.expr(" + ".join(shifted_terms))


def _unpack_levels(side: str) -> Column:
    """Explode one side's pack into a row per feature, with its feature index and level index."""
    start_index = F.col(f"pack_{side}") * _FEATURES_PER_PACK
    packed_code = F.col(f"code_{side}")

    def unpack_feature(offset: int) -> Column:
        level = F.shiftright(packed_code, _LEVEL_BITS * offset) % 2**_LEVEL_BITS
        return F.struct(
            (start_index + offset).alias(side), level.alias(f"level_{side}")
        )

    return F.inline(F.array(*map(unpack_feature, range(_FEATURES_PER_PACK))))
