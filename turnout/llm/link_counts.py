"""Exact counts of similar vectors within groups of any size, without materializing the pairs.

Two vectors that both lie within half the threshold angle of the same direction are guaranteed to
be linked, so links within the core of a large near-duplicate group follow from its row count. Only
non-core vectors are compared, with each other and with the core, in tiles of bounded size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.vectors import (
    pairwise_cosine_similarity,
    map_vectors,
    to_matrix,
    rescale_rows,
)
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.sources.scratch import materialize

# Prevents floating-point error from misclassifying a vector as part of the core.
_TOLERANCE = 1e-9


def count_links(
    vectors_df: DataFrame, threshold: float, lane_rows: int = 1_024
) -> DataFrame:
    """Return ``n_links`` per ``node``: the count of other rows in its group with cosine >= threshold.

    Args:
        vectors_df: Distinct vectors, with columns ``node``, ``embedding``, ``copies`` (the number
            of rows represented) and ``root`` (the group ID). Vectors must be nonzero and have the
            same dimension within a group.
        lane_rows: Approximate number of vectors per block; each tile compares two blocks. Affects
            performance only, not the result.
    """
    group_key = SkewedKey(vectors_df, "root")
    sizes_df = materialize(
        vectors_df.groupBy("root").count().filter(F.col("count") > 1), "group-sizes"
    )
    members_df = lookup_join(
        vectors_df.select("node", "root", "copies", "embedding"),
        sizes_df,
        group_key,
        "inner",
    )
    is_large_group = F.col("count") > lane_rows
    small_groups_df = members_df.filter(~is_large_group).withColumn(
        "in_core", F.lit(False)
    )
    flagged_df = _with_core_flag(
        members_df.filter(is_large_group), group_key, threshold
    ).unionByName(small_groups_df)
    members_df = materialize(flagged_df, "group-members")

    in_core = F.col("in_core")
    group_stats_df = members_df.groupBy("root").agg(
        F.ceil(F.count_if(~in_core) / lane_rows).alias("rim_lanes"),
        F.ceil(F.count_if(in_core) / lane_rows).alias("core_lanes"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
    )
    enriched_df = lookup_join(
        members_df, materialize(group_stats_df, "group-shapes"), group_key
    )
    # The partial counts include each row's match with itself, which is subtracted below.
    partial_counts_df = (
        _count_links_by_tile(enriched_df, threshold)
        .union(enriched_df.filter(in_core).select("node", "core_copies"))
        .union(
            lookup_join(vectors_df, sizes_df, group_key, "anti").select(
                "node", "copies"
            )
        )
    )
    return partial_counts_df.groupBy("node").agg(
        (F.sum("n_close") - 1).alias("n_links")
    )


def _with_core_flag(
    members_df: DataFrame, group_key: SkewedKey, threshold: float
) -> DataFrame:
    """Add ``in_core``: whether a vector is within half the threshold angle of its group's centroid."""

    def l2_normalize(vectors: np.ndarray) -> np.ndarray:
        scaled = rescale_rows(vectors)
        return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

    normalized_df = materialize(
        members_df.withColumn("unit", map_vectors(l2_normalize, "embedding")), "units"
    )
    exploded_df = normalized_df.select("root", F.posexplode("unit"))
    sums_df = exploded_df.groupBy("root", "pos").agg(F.sum("col").alias("sum"))
    centroid = F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias(
        "centre"
    )
    centroids_df = materialize(sums_df.groupBy("root").agg(centroid), "centres")

    cosine = F.try_divide(
        _dot_product("unit", "centre"), F.sqrt(_dot_product("centre", "centre"))
    )
    in_core = F.ifnull(
        cosine > math.cos(math.acos(threshold) / 2) + _TOLERANCE, F.lit(False)
    )
    return (
        lookup_join(normalized_df, centroids_df, group_key)
        .withColumn("in_core", in_core)
        .drop("unit", "centre")
    )


def _dot_product(left_col: str, right_col: str) -> Column:
    products = F.zip_with(left_col, right_col, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _count_links_by_tile(members_df: DataFrame, threshold: float) -> DataFrame:
    """Hash-partition each group into blocks and compare every non-core block with all blocks.

    The ``lane`` column holds the block ID. Non-core ("rim") blocks are numbered first.
    """
    in_core = F.col("in_core")
    n_non_core_blocks = F.col("rim_lanes")
    n_core_blocks = F.col("core_lanes")
    node_hash = F.xxhash64("node")
    block_id = F.when(
        in_core, n_non_core_blocks + F.pmod(node_hash, n_core_blocks)
    ).otherwise(F.pmod(node_hash, n_non_core_blocks))
    n_paired_blocks = n_non_core_blocks + F.when(in_core, 0).otherwise(n_core_blocks)
    paired_block_id = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias(
        "partner"
    )
    tiles_df = (
        members_df.filter(n_non_core_blocks > 0)
        .select(
            "root",
            "node",
            "copies",
            "embedding",
            block_id.alias("lane"),
            paired_block_id,
        )
        .withColumns(
            {"low": F.least("lane", "partner"), "high": F.greatest("lane", "partner")}
        )
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        low_mask, high_mask = (
            tile["lane"].to_numpy() == tile[side].to_numpy() for side in ("low", "high")
        )
        vectors = rescale_rows(to_matrix(tile["embedding"]))
        copies = tile["copies"].to_numpy()
        is_linked = (
            pairwise_cosine_similarity(vectors[low_mask], vectors[high_mask])
            >= threshold
        )
        counts = np.zeros(len(tile), np.int64)
        counts[low_mask], counts[high_mask] = (
            is_linked @ copies[high_mask],
            copies[low_mask] @ is_linked,
        )
        return pa.table({"node": tile["node"], "n_close": counts})

    return tiles_df.groupBy("root", "low", "high").applyInArrow(
        count_tile_links, "node long, n_close long"
    )
