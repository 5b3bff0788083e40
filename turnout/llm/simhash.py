"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprints are
bucketed by the keys from ``golay``, and Hamming distances are verified within each bucket. An
oversized bucket is split by finer keys, then into tiles if it is still too large; neither step can
lose an edge. Each task returns a spanning forest of its edges rather than all matching pairs.
"""

from collections.abc import Callable, Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm import golay
from turnout.llm.forests import union_trees
from turnout.llm.rows import row_key, select_kept_rows, uniform
from turnout.llm.texts import map_texts
from turnout.operators.components import connected_components
from turnout.operators.joins import lookup_join
from turnout.sources.scratch import materialize, release

BUCKET_ROWS = 1_024

_SEED = 42

# Expected number of sampled rows from a bucket at the size limit, when estimating bucket sizes.
_HITS_AT_LIMIT = 32


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute a signed fingerprint by bitwise majority vote over the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. A text with too few words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Cluster documents into connected components of similar fingerprints.

    All shingles are used regardless of text length, and tied bits are 0. Null and empty texts have
    fingerprint 0 and are matched like any other. Null ids sort last. Duplicate rows get identical
    results. Other columns are ignored, and empty input produces empty output.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the component's
        smallest id), ``kept`` (whether this is that document) and ``row_key``.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = map_texts(
        lambda texts: [simhash(text, shingle_words) for text in texts], "long"
    )
    fingerprints_df = materialize(
        docs.select(row_key(), fingerprint.alias("fingerprint")), "fingerprints"
    )
    roots = cluster_fingerprints(fingerprints_df, max_distance, bucket_rows)

    with_roots = lookup_join(fingerprints_df, roots, "fingerprint")
    members = materialize(
        with_roots.withColumn("root", F.ifnull("root", "fingerprint")), "members"
    )
    release(fingerprints_df)
    min_row_key = F.min(F.struct(F.isnull("row_key.doc_id"), "row_key"))["row_key"]
    representatives = materialize(
        members.groupBy("root").agg(min_row_key.alias("first")), "firsts"
    )
    return lookup_join(members, representatives, "root").select(
        "row_key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("first")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with its original columns."""
    return select_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Map each ``fingerprint`` to its component's ``root``. Roots themselves are omitted.

    Args:
        max_distance: Maximum Hamming distance at which fingerprints match, up to 4.
        bucket_rows: Approximate number of fingerprints compared pairwise per bucket. Affects
            performance only, not the result.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the keys find distances from 0 to {golay.MAX_DISTANCE}")
    distinct_df = materialize(
        fingerprints_df.select("fingerprint").distinct(), "fingerprints"
    )
    buckets = (
        _assign_buckets(distinct_df, bucket_rows)
        .repartition("key")
        .sortWithinPartitions("key")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, fingerprints in _rebatch_by_bucket(batches):
            yield pa.record_batch(
                _spanning_forest(keys, fingerprints, max_distance), ["one", "other"]
            )

    edges = buckets.mapInArrow(find_edges, "one long, other long")
    roots = connected_components(edges, "one", "other")
    release(distinct_df)
    return roots.withColumnRenamed("node", "fingerprint")


def _assign_buckets(fingerprints_df: DataFrame, bucket_rows: int) -> DataFrame:
    """Return (``key``, ``fingerprint``) rows in which similar fingerprints share a small bucket."""
    sample_fraction = min(1.0, _HITS_AT_LIMIT / bucket_rows)
    sample = fingerprints_df.filter(
        uniform(F.lit("probe"), "fingerprint") < sample_fraction
    )

    def with_coarse_keys(df: DataFrame) -> DataFrame:
        return df.select(_explode_keys(golay.coarse_keys, "fingerprint"), "fingerprint")

    def with_finer_keys(df: DataFrame) -> DataFrame:
        return df.select(
            _explode_keys(golay.finer_keys, "fingerprint", "key"), "fingerprint"
        )

    def find_hot_keys(keyed_sample: DataFrame) -> DataFrame:
        n_salts = F.ceil(F.count("*") / (sample_fraction * bucket_rows)).alias("lanes")
        return materialize(
            keyed_sample.groupBy("key").agg(n_salts).filter("lanes > 1"), "crowded"
        )

    hot_keys = find_hot_keys(with_coarse_keys(sample))
    if hot_keys.isEmpty():
        return with_coarse_keys(fingerprints_df)
    hot_finer_keys = find_hot_keys(
        with_finer_keys(with_coarse_keys(sample).join(hot_keys, "key", "semi"))
    )
    refined = with_finer_keys(
        with_coarse_keys(fingerprints_df).join(hot_keys, "key", "semi")
    )
    tiles = _split_into_tiles(refined.join(hot_finer_keys, "key", "left"))
    return (
        with_coarse_keys(fingerprints_df)
        .join(hot_keys, "key", "anti")
        .unionByName(tiles)
    )


def _split_into_tiles(buckets: DataFrame) -> DataFrame:
    """Salt each bucket into ``lanes`` groups, if set, and create a tile for each pair of salts."""
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("lanes"))
    other_salts = F.array_remove(F.sequence(F.lit(0), F.col("lanes") - 1), salt)
    tiles = F.transform(
        other_salts, lambda other: F.xxhash64("key", F.least(salt, other), salt + other)
    )
    return buckets.select(
        F.explode(F.ifnull(tiles, F.array("key"))).alias("key"), "fingerprint"
    )


def _explode_keys(key_fn: Callable[..., np.ndarray], *input_cols: str) -> Column:
    @F.arrow_udf("array<long>")
    def golay_keys(*columns: pa.Array) -> pa.Array:
        keys = key_fn(*(column.to_numpy() for column in columns))
        is_valid = keys != golay.NO_KEY
        return pa.ListArray.from_arrays(
            np.append(0, is_valid.sum(axis=1).cumsum()), keys[is_valid]
        )

    return F.explode(golay_keys(*input_cols)).alias("key")


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield keys and fingerprints from sorted batches, rebatched so no bucket spans two batches."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.append(keys, batch["key"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_bucket_start = np.searchsorted(keys, keys[-1])
        yield keys[:last_bucket_start], fingerprints[:last_bucket_start]
        keys = keys[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield keys, fingerprints


def _spanning_forest(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Return the edge endpoints of a spanning forest over similar fingerprints with equal keys."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    remaining_in_bucket = (
        np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
    )
    rows = np.arange(len(keys))
    for offset in count(1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        if not len(rows):
            break
        differing_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
            np.uint64
        )
        matches = rows[np.bitwise_count(differing_bits) <= max_distance]
        roots = union_trees(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
