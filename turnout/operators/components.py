"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never increases, and each pair of steps halves the length of a path.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from turnout.operators.joins import lookup_join
from turnout.sources.scratch import materialize, release


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. At most two iterations of pointers are materialized at a time.
    """
    pointers = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    pointers = materialize(pointers.distinct(), "components")
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        previous = pointers
        pointers, moved = next(steps)(previous)
        release(previous)
        unchanged_steps = 0 if moved else unchanged_steps + 1
    return pointers


def _large_star(pointers: DataFrame) -> tuple[DataFrame, bool]:
    """Redirect each pointer from its root to that root's smallest parent, if it has one."""
    min_parents = pointers.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return _store(
        lookup_join(pointers, min_parents, "root"),
        node=F.col("node"),
        root=F.coalesce("smallest", "root"),
        moved=F.isnotnull("smallest"),
    )


def _small_star(pointers: DataFrame) -> tuple[DataFrame, bool]:
    """Keep each node's smallest root and point its other roots at that one."""
    min_roots = pointers.groupBy("node").agg(F.min("root").alias("smallest"))
    is_larger_root = F.col("root") != F.col("smallest")
    return _store(
        lookup_join(pointers, min_roots, "node"),
        node=F.when(is_larger_root, F.col("root")).otherwise(F.col("node")),
        root=F.col("smallest"),
        moved=is_larger_root,
    )


def _store(
    df: DataFrame, node: Column, root: Column, moved: Column
) -> tuple[DataFrame, bool]:
    """Deduplicate and materialize the new pointers, observing in the same pass if any changed."""
    metrics = Observation()
    pointers = df.groupBy(node.alias("node"), root.alias("root")).agg(
        F.max(moved).alias("moved")
    )
    observed = pointers.observe(metrics, F.count_if("moved").alias("n_moved"))
    return materialize(observed.drop("moved"), "components"), metrics.get["n_moved"] > 0
