"""Near-duplicate detection for embeddings using sorted random projections.

The method follows Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
A vector's key has one bit per random hyperplane, indicating which side the vector lies on. Similar
vectors share long prefixes, so they sort close together. Each pass sorts by a new key and computes
the cosine similarity of every vector with a sliding window of the following ones. The edges from
all passes are merged into connected components.

Identical vectors collapse to one point, the cost of a pass is independent of data density, and each
task returns a spanning forest rather than all matching pairs. A window cannot cover all neighbors
in a large component, so ``link_counts`` then computes exact neighbor counts within each component.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.forests import union_trees
from turnout.llm.link_counts import count_links
from turnout.llm.passes import shuffles_freed
from turnout.llm.rows import select_kept_rows
from turnout.llm.vectors import (
    all_abs_below,
    pairwise_cosine_similarity,
    map_vectors,
    to_matrix,
    rescale_rows,
)
from turnout.operators.components import connected_components
from turnout.operators.joins import lookup_join
from turnout.operators.sequences import with_exclusive_cumsum
from turnout.sources.literals import literal_dataframe
from turnout.sources.scratch import materialize, materialize_with_cleanup, release

_KEY_BITS = 63

# Each task processes a block of this many windows, plus one window of overlap with the next block.
_BLOCK_WINDOWS = 4

# Number of vectors compared with their windows per batch.
_STRIP_ROWS = 128

# Passes are batched while their copies of the vectors fit in this size, and otherwise run singly.
_WAVE_BYTES = 256 * 1024**2

# Sample size for estimating the background similarity of unrelated vectors.
_SAMPLE_ROWS = 256


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for the search.

    Attributes:
        threshold: Minimum cosine similarity at which two vectors match.
        window: Number of following vectors each vector is compared with per pass.
        miss_rate: Acceptable probability of never comparing a pair exactly at the threshold.
            Determines the number of passes. More similar pairs are missed far less often.
    """

    threshold: float = 0.9
    window: int = 1_024
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1 and self.window >= 1
        ):
            raise ValueError(
                "a search needs a threshold and a miss rate up to 1, and a window"
            )

    def n_passes(self, n_points: int, background_cosine: float = 0.0) -> int:
        """Return the number of passes that meets the miss rate for ``n_points`` distinct vectors.

        A pair is compared if its common prefix is shared by at most ``window`` other vectors.
        """
        if n_points <= self.window + 1 or self.threshold == 1:
            return 1
        p_near, p_far = (
            1 - math.acos(cosine) / math.pi
            for cosine in (self.threshold, background_cosine)
        )
        prefix_bits = math.log(self.window / n_points, p_far)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-(p_near**prefix_bits)))

    def keys(self, vectors: np.ndarray, pass_no: int) -> np.ndarray:
        """Pack each row's hash bits for one pass into a sort key, most significant bit first."""
        rng = np.random.default_rng([self.seed, pass_no])
        sign_bits = (
            rescale_rows(vectors) @ rng.standard_normal((vectors.shape[1], _KEY_BITS))
            > 0
        )
        return sign_bits @ (1 << np.arange(_KEY_BITS)[::-1])


def find_near_vectors(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster rows into connected components of similar ``embedding`` values.

    Similarities are verified in double precision, so no match is below the threshold. Vectors that
    are null, empty or zero, or contain a null or non-finite element, match nothing, and vectors of
    different lengths never match. Duplicate rows match each other and get identical results. Null
    ids sort last. The result depends only on the rows and the search config. Other columns are
    ignored, and empty input produces empty output.

    Returns:
        One row per input row: ``vec_id``, ``n_links`` (the number of other matching rows in its
        component), ``component_id`` (the component's smallest id) and ``kept`` (whether that is
        the row's own id).
    """
    points = _cluster_distinct_vectors(vectors, search)
    with_counts = points.drop("embedding").join(
        count_links(points, search.threshold), "node"
    )
    return _build_decisions(vectors, with_counts).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def drop_near_vectors(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Keep one row per ``find_near_vectors`` component, with its original columns."""
    points = _cluster_distinct_vectors(vectors, search).withColumn("n_links", F.lit(0))
    return select_kept_rows(vectors, _build_decisions(vectors, points), _row_key)


def _row_key() -> Column:
    return F.struct("vec_id", _vector_digest()).alias("row_key")


def _vector_digest() -> Column:
    """Return a 128-bit hash that identifies the vector, or null if the vector is invalid."""
    is_valid = all_abs_below("embedding") & F.exists("embedding", lambda x: x != 0)
    hashes = (F.hex(F.xxhash64(F.lit(salt), "embedding")) for salt in (0, 1))
    return F.when(is_valid, F.concat_ws(" ", *hashes)).alias("digest")


def _cluster_distinct_vectors(vectors: DataFrame, search: SearchConfig) -> DataFrame:
    """Return distinct valid vectors with a ``node`` id, ``copies`` count and component ``root``."""
    valid_df = vectors.select("vec_id", _vector_digest(), "embedding").dropna(
        subset="digest"
    )
    distinct_df = valid_df.groupBy("digest", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    points = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "points"
    )
    roots = _find_component_roots(points, search)
    clustered = points.join(roots, "node", "left").withColumn(
        "root", F.ifnull("root", "node")
    )
    clustered = materialize(clustered, "grouped-points")
    release(points, roots)
    return clustered


def _find_component_roots(points: DataFrame, search: SearchConfig) -> DataFrame:
    """Run all passes in batches, merging each batch's edges into the components found so far."""
    spark = points.sparkSession
    n_points, n_bytes = points.agg(F.count("*"), F.sum(F.size("embedding")) * 8).first()
    passes = range(
        search.n_passes(n_points, _estimate_background_cosine(points, search.threshold))
    )
    roots = materialize(
        literal_dataframe(spark, [], "node long, root long"), "components"
    )
    passes_per_wave = max(1, _WAVE_BYTES // (n_bytes or 1))
    with shuffles_freed(spark):
        for wave in (
            passes[start : start + passes_per_wave]
            for start in passes[::passes_per_wave]
        ):
            places = materialize_with_cleanup(
                partial(_compute_sort_positions, points, search, wave),
                "projection-places",
            )
            previous_roots, edges = roots, _find_window_links(points, places, search)
            roots = connected_components(previous_roots.union(edges), "node", "root")
            release(previous_roots, places)
    return roots


def _estimate_background_cosine(points: DataFrame, threshold: float) -> float:
    """Estimate the median cosine similarity of non-matching vectors, with a lower bound of 0.

    Embeddings are often anisotropic, in which case more key bits are needed to separate them.
    """
    sample = [row.embedding for row in points.orderBy("digest").take(_SAMPLE_ROWS)]
    background_cosines = [0.0]
    for _, same_length in groupby(sorted(sample, key=len), len):
        matrix = rescale_rows(np.array(list(same_length), np.float64))
        similarities = pairwise_cosine_similarity(matrix, matrix)
        background_cosines += similarities[similarities < threshold].tolist()
    return max(0.0, float(np.median(background_cosines)))


def _compute_sort_positions(
    points: DataFrame, search: SearchConfig, wave: range
) -> DataFrame:
    """Compute each node's ``places``: its sort ``position`` for each ``pass_no``.

    Only the keys are sorted, in evenly sized ranges, so a hot key is spread across partitions too.
    """

    def compute_keys(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([search.keys(vectors, pass_no) for pass_no in wave])

    keys = F.posexplode_outer(map_vectors(compute_keys, "embedding", "long")).alias(
        "pass_no", "key"
    )
    length = F.size("embedding").alias("length")
    tiebreaker = F.xxhash64("digest").alias("tie")
    keyed = materialize(
        points.select("node", length, tiebreaker, keys), "projection-keys"
    )
    ordered = with_exclusive_cumsum(
        keyed, ["pass_no", "length", "key", "tie"], "position", F.lit(1)
    )
    places = F.collect_list(F.struct("pass_no", "position")).alias("places")
    return ordered.groupBy("node").agg(places)


def _find_window_links(
    points: DataFrame, places: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return edges connecting all similar points within one window of each other in any pass."""
    block_rows = _BLOCK_WINDOWS * search.window
    position = F.col("position")
    own_block, first_block = (
        F.floor((position - offset) / block_rows) for offset in (0, search.window)
    )
    with_positions = points.join(places, "node").select(
        "node", "embedding", F.inline("places")
    )
    block = F.explode(F.sequence(first_block, own_block)).alias("block")
    blocks = with_positions.select("*", F.size("embedding").alias("length"), block)

    def find_block_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        n_owned = np.sum(
            table["position"].to_numpy() // block_rows == table["block"].to_numpy()
        )
        roots = _find_window_roots(
            rescale_rows(to_matrix(table["embedding"])), n_owned, search
        )
        nodes = table["node"].to_numpy()
        is_non_root = roots != np.arange(len(table))
        return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})

    by_block = blocks.groupBy("pass_no", "length", "block")
    return by_block.applyInArrow(find_block_edges, "node long, root long")


def _find_window_roots(
    vectors: np.ndarray, n_owned: int, search: SearchConfig
) -> np.ndarray:
    """Return each row's root after comparing the first ``n_owned`` with their following windows."""
    roots = np.arange(len(vectors))
    for start in range(0, n_owned, _STRIP_ROWS):
        end = min(start + _STRIP_ROWS, n_owned)
        queries = slice(start, end)
        candidates = slice(start, end + search.window)
        is_match = (
            pairwise_cosine_similarity(vectors[queries], vectors[candidates])
            >= search.threshold
        )
        src, dst = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        in_window = (src < dst) & (dst <= src + search.window)
        roots = union_trees(roots, start + src[in_window], start + dst[in_window])
    return roots


def _build_decisions(vectors: DataFrame, points: DataFrame) -> DataFrame:
    """Annotate each row with its point's ``n_links`` and the smallest id in its component."""
    points = materialize(
        points.select("digest", "root", "first_id", "n_links"), "points"
    )
    min_ids = materialize(
        points.groupBy("root").agg(F.min("first_id").alias("least")), "firsts"
    )
    with_min_ids = materialize(
        lookup_join(points, min_ids, "root").drop("root", "first_id"), "decided"
    )
    release(points, min_ids)

    row_keys = vectors.select(_row_key()).select("row_key", "row_key.*")
    component_id = F.ifnull("least", "vec_id")
    return lookup_join(row_keys, with_min_ids, "digest").select(
        "vec_id",
        F.ifnull("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        "row_key",
    )
