"""Level-wise (Apriori) mining of itemsets that are frequent among rows with a given label.

Implements Count Distribution from Agrawal and Shafer, "Parallel Mining of Association Rules"
(1996). Rows are materialized once, as blocks with one bitmap per item. Each pass broadcasts
candidates of one size, counts them by intersecting bitmaps and shuffles only the counts. Unlike
with FP-growth trees, neither task memory nor the number of candidates grows with the row count.

Each block stores its hits (rows with the label) separately from its other rows, so a single
intersection gives both counts for an itemset.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, cycle, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from turnout.sources.scratch import materialize, release

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Itemset = tuple[int, ...]

# Maximum number of candidates broadcast per pass. Larger levels take multiple passes.
PASS_CANDIDATES = 500_000

# Rows per block, and candidates per chunk whose bitmaps are held in memory at once. Sized so that
# a block's counts fit in 16 bits and a chunk's bitmaps fit in the CPU cache.
_BLOCK_ROWS, _STEP_CANDIDATES = 32_768, 96


class Support(NamedTuple):
    """The number of rows that contain an itemset, and how many of them have the label."""

    n_rows: int
    n_hits: int


def frequent_itemsets(
    rows: DataFrame,
    items: Sequence[int],
    label: int,
    min_hits: int,
    min_share: Fraction,
) -> Iterator[dict[Itemset, Support]]:
    """Yield frequent itemsets with their exact support, by size, starting with the empty set.

    Args:
        rows: Has a ``bits`` array of longs, where bit n of word w marks item 64w + n as present.
        items: The items to combine. Each itemset lists them in ascending order.
        label: The item that marks a row as a hit.
        min_hits: Minimum number of hits a frequent itemset must cover. It must also cover at
            least ``min_share`` of all hits.
    """
    if min_hits < 1:
        raise ValueError("a frequent set needs a hit")
    item_ids = np.array([*sorted(items), label])
    blocks = materialize(
        _build_bitmaps(rows, item_ids), "bitmaps", {"parquet.block.size": 16 * 1024**2}
    )
    level = _count_support(blocks, item_ids, [()], least=0)
    min_support = max(min_hits, math.ceil(min_share * level[()].n_hits))
    candidates = ((item,) for item in sorted(items))
    while level:
        yield level
        level = {}
        while candidate_batch := list(islice(candidates, PASS_CANDIDATES)):
            level |= _count_support(blocks, item_ids, candidate_batch, min_support)
        candidates = _generate_candidates(level)
    release(blocks)


def immediate_subsets(itemset: Itemset) -> Iterator[Itemset]:
    """Return the subsets formed by removing exactly one item."""
    return combinations(itemset, len(itemset) - 1)


def _generate_candidates(level: dict[Itemset, Support]) -> Iterator[Itemset]:
    """Yield, in sorted order, the itemsets one item larger whose subsets are all frequent."""
    for prefix, siblings in groupby(level, key=lambda itemset: itemset[:-1]):
        for pair in combinations([itemset[-1] for itemset in siblings], 2):
            if all(map(level.__contains__, immediate_subsets(prefix + pair))):
                yield prefix + pair


def _build_bitmaps(rows: DataFrame, item_ids: np.ndarray) -> DataFrame:
    """Encode each block as one row bitmap per item, followed by a bitmap of all its rows.

    The last item ID is the label. The first ``hit_words`` words of each bitmap cover the hits.
    """

    def pack_bitmaps(bits: np.ndarray) -> np.ndarray:
        mask = np.zeros((len(item_ids), len(bits) + -len(bits) % 64), bool)
        mask[:-1, : len(bits)], mask[-1, : len(bits)] = bits[:, :-1].T, True
        return np.packbits(mask, axis=1)

    def transpose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _iter_blocks(batches):
            bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little").take(
                item_ids, 1
            )
            hits, non_hits = (
                pack_bitmaps(bits[bits[:, -1] == label]) for label in (1, 0)
            )
            bitmaps = np.hstack([hits, non_hits]).tobytes()
            yield pa.record_batch(
                {"bitmaps": [bitmaps], "hit_words": [hits.shape[1] // 8]}
            )

    return rows.select("bits").mapInArrow(transpose, "bitmaps binary, hit_words long")


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk batches of any size into word arrays of ``_BLOCK_ROWS`` rows, plus any remainder."""
    pending: list[np.ndarray] = []
    for batch in filter(len, batches):
        pending.append(
            batch["bits"].flatten().to_numpy().astype("<i8").reshape(len(batch), -1)
        )
        while sum(map(len, pending)) >= _BLOCK_ROWS:
            block, *pending = np.split(np.concatenate(pending), [_BLOCK_ROWS])
            yield block
    if sum(map(len, pending)):
        yield np.concatenate(pending)


def _build_prefix_tree(itemsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each distinct prefix's parent index and last item, by depth. Input must be sorted."""
    if not itemsets.shape[1]:
        return []
    is_new_prefix = np.append(
        True, (itemsets[1:, :-1] != itemsets[:-1, :-1]).any(axis=1)
    )
    return [
        *_build_prefix_tree(itemsets[is_new_prefix, :-1]),
        (is_new_prefix.cumsum() - 1, itemsets[:, -1]),
    ]


def _count_support(
    blocks: DataFrame, item_ids: np.ndarray, candidates: list[Itemset], least: int
) -> dict[Itemset, Support]:
    """Count sorted, equal-size candidates in one pass and keep those with ``least`` or more hits."""
    item_indices = (
        item_ids[:-1].searchsorted(np.array(candidates, int)).astype(np.int32)
    )
    broadcast_indices = blocks.sparkSession.sparkContext.broadcast(item_indices)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        itemsets = broadcast_indices.value
        chunks = [
            slice(n, n + _STEP_CANDIDATES)
            for n in range(0, len(itemsets), _STEP_CANDIDATES)
        ]
        trees = [_build_prefix_tree(itemsets[chunk]) for chunk in chunks]
        hits, non_hits = np.zeros((2, len(itemsets)), np.int64)
        for batch in batches:
            for block, hit_words in zip(
                batch["bitmaps"], batch["hit_words"].to_pylist()
            ):
                bitmaps = np.frombuffer(block.as_py(), np.uint64).reshape(
                    len(item_ids), -1
                )
                # Reuse buffers across chunks: allocating new arrays would cost more than counting.
                item_buffer, *prefix_buffers = np.empty(
                    (3, _STEP_CANDIDATES, bitmaps.shape[1]), np.uint64
                )
                for chunk, tree in zip(chunks, trees):
                    matches = bitmaps[-1:]
                    for (parents, last_items), buffer in zip(
                        tree, cycle(prefix_buffers)
                    ):
                        matches = matches.take(
                            parents, 0, buffer[: len(last_items)], "clip"
                        )
                        matches &= bitmaps.take(
                            last_items, 0, item_buffer[: len(last_items)], "clip"
                        )
                    popcounts = np.bitwise_count(matches)
                    hits[chunk] += popcounts[:, :hit_words].sum(axis=1, dtype=np.uint16)
                    non_hits[chunk] += popcounts[:, hit_words:].sum(
                        axis=1, dtype=np.uint16
                    )
        counts = {
            "number": np.arange(len(itemsets)),
            "n_rows": hits + non_hits,
            "n_hits": hits,
        }
        yield pa.record_batch(counts)

    partial_counts = blocks.mapInArrow(
        count_partition, "number long, n_rows long, n_hits long"
    )
    totals = (
        partial_counts.groupBy("number")
        .sum("n_rows", "n_hits")
        .toDF(*partial_counts.columns)
    )
    frequent = (
        totals.filter(totals.n_hits >= least).toArrow().sort_by("number").to_pydict()
    )
    broadcast_indices.destroy()
    supports = {
        candidates[index]: Support(*values)
        for index, *values in zip(*frequent.values())
    }
    return supports if least else dict.fromkeys(candidates, Support(0, 0)) | supports
