"""A distributed table of per-word vectors for an unbounded vocabulary, exchanged with text shards.

Each shard dictionary-encodes its words and stores its texts once as those local ids (*symbols*).
The table stores each word in a *slot* of a hash bucket. A *route* maps a shard's symbol to the
word's slot, so word strings are shuffled only once. In each pass, buckets send their values along
the routes, each shard processes its texts locally, and the resulting updates are summed. Each word
is therefore transferred once per shard regardless of its frequency, and no task holds more than one
shard's or one bucket's vocabulary.

Table rows and messages share a schema: ``key`` is a bucket or shard id, and ``routes`` and
``values`` are packed arrays.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.hmm import scatter_add_rows
from turnout.sources.scratch import materialize

MESSAGE_SCHEMA = "key long, routes binary, values binary"
ROUTE_DTYPE = np.dtype(
    [("shard", "<i4"), ("bucket", "<i4"), ("symbol", "<i4"), ("slot", "<i4")]
)

# Sentinel bucket for global values, not tied to a word. They are summed but never sent to shards.
NO_WORD = -1

# Spark reads a row group at a time, and by default checks its size only every 100 rows on write.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

# Values are packed for this many routes at a time.
_ROUTES_PER_BATCH = 2**16

# Most counts are tiny. This offset gives their doubles the same leading bytes, accurate to 1e-11.
_OFFSET = 2.0**16


class Shard(NamedTuple):
    """A shard's input for one pass: routes, a row of values per symbol, and texts, shortest first."""

    routes: list[np.ndarray]
    values: np.ndarray
    texts: Iterator[pa.RecordBatch]


def build_registration_messages(
    shard_id: int, words: pa.Array, counts: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield messages that register a shard's ``words`` with their buckets, with counts as values."""
    routes = np.zeros(len(words), ROUTE_DTYPE)
    routes["shard"], routes["symbol"] = shard_id, np.arange(len(words))
    routes["bucket"] = _hash_words(words) % n_buckets
    for chunk in _iter_batches(routes[routes["bucket"].argsort(kind="stable")]):
        bucket_words = pa.ListArray.from_arrays(
            _run_boundaries(chunk["bucket"]), words.take(chunk["symbol"])
        )
        messages = _build_messages(
            chunk, "bucket", _encode_values(counts[chunk["symbol"], None])
        )
        yield messages.append_column("words", pc.binary_join(bucket_words, b" "))


def build_initial_table(registrations: DataFrame, top_k: int) -> DataFrame:
    """Assign each word a slot, initialised with its total count across shards and its CRC-32.

    Each bucket also records its total count (``n_uses``), its number of words with a positive count
    (``n_used``) and the ``top_k`` most frequent of them (``commonest``).
    """

    def assign_slots(messages: pa.Table) -> pa.Table:
        words = pc.split_pattern(messages["words"].combine_chunks(), " ").flatten()
        slots = words.dictionary_encode()
        routes = _unpack_binary_column(messages["routes"], ROUTE_DTYPE).copy()
        routes["slot"] = slots.indices
        counts = np.bincount(
            routes["slot"], _decode_values(messages["values"], len(routes))[:, 0]
        )
        word_counts = pa.table({"uses": counts, "word": slots.dictionary}).filter(
            counts > 0
        )
        top_words = word_counts.sort_by(
            [("uses", "descending"), ("word", "ascending")]
        )[:top_k]
        bucket = {
            "key": messages["key"][:1],
            "routes": [routes.tobytes()],
            "values": [
                _encode_values(
                    np.column_stack([counts, _hash_words(slots.dictionary)])
                ).tobytes()
            ],
            "n_uses": [int(counts.sum())],
            "n_used": [len(word_counts)],
            "commonest": pa.array(
                [top_words.to_pylist()], pa.list_(pa.struct(word_counts.schema))
            ),
        }
        return pa.table(bucket)

    stats_schema = (
        "n_uses long, n_used long, commonest array<struct<uses: double, word: binary>>"
    )
    buckets = registrations.groupBy("key").applyInArrow(
        assign_slots, f"{MESSAGE_SCHEMA}, {stats_schema}"
    )
    return materialize(buckets, "words", LARGE_ROW_WRITE_OPTIONS)


def map_shards(
    texts: DataFrame,
    n_partitions: int,
    table: DataFrame,
    function: Callable[[Shard], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function to each shard, with the table's values for its symbols.

    Args:
        texts: Rows with the shard ``key``, ``symbols`` and any other columns. They are not shuffled
            if already bucketed by ``key`` into ``n_partitions`` buckets.
    """

    def scatter_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            routes = _unpack_binary_column(bucket["routes"], ROUTE_DTYPE)
            values = _unpack_binary_column(bucket["values"], np.uint8).reshape(
                routes["slot"].max() + 1, -1
            )
            yield from (
                _build_messages(chunk, "shard", values[chunk["slot"]])
                for chunk in _iter_batches(routes)
            )

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker's Arrow pool retains memory freed by earlier tasks, which NumPy cannot use.
        pa.default_memory_pool().release_unused()
        accumulator = _MessageAccumulator("symbol")
        for batch in batches:
            n_messages = batch["symbols"].null_count
            accumulator.add(batch[:n_messages])
            if n_messages < len(batch):
                break
        text_batches = filter(len, chain([batch[n_messages:]], batches))
        yield from function(Shard(accumulator.routes, accumulator.values, text_batches))

    buckets = table.filter(F.col("key") != NO_WORD).select("routes", "values")
    messages = buckets.mapInArrow(scatter_values, MESSAGE_SCHEMA).repartition(
        n_partitions, "key"
    )
    # Both sides are now co-partitioned, so the planner eliminates this second shuffle.
    combined = messages.unionByName(texts, allowMissingColumns=True).repartition(
        n_partitions, "key"
    )
    messages_first = combined.sortWithinPartitions(
        "key", F.length("symbols").asc_nulls_first()
    )
    return messages_first.groupBy("key").applyInArrow(process_shard, schema)


def build_update_messages(
    shard: Shard, values: np.ndarray, global_values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield messages with a shard's per-symbol values, plus one ``NO_WORD`` row of global values."""
    for routes in shard.routes:
        yield _build_messages(
            routes, "bucket", _encode_values(values[routes["symbol"]])
        )
    yield _build_messages(
        np.array([(0, NO_WORD, 0, 0)], ROUTE_DTYPE),
        "bucket",
        _encode_values(global_values[None, :]),
    )


def aggregate_updates(updates: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Sum all shards' ``build_update_messages`` output into a word table and global values."""

    def sum_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = _MessageAccumulator("slot")
        for batch in batches:
            accumulator.add(batch)
        packed = [np.concatenate(accumulator.routes).tobytes()], [
            _encode_values(accumulator.values).tobytes()
        ]
        yield pa.record_batch([batch["key"][:1], *packed], ["key", "routes", "values"])

    table = materialize(
        updates.groupBy("key").applyInArrow(sum_bucket, MESSAGE_SCHEMA),
        "words",
        LARGE_ROW_WRITE_OPTIONS,
    )
    global_row = table.filter(F.col("key") == NO_WORD).select("values").toArrow()
    return table, _decode_values(global_row["values"], n_rows=1)[0]


class _MessageAccumulator:
    """Collects message routes and sums their values, grouped by one route field."""

    def __init__(self, field: str) -> None:
        self.routes: list[np.ndarray] = []
        self.values = np.zeros((0, 0))
        self._field = field

    def add(self, messages: pa.RecordBatch) -> None:
        if not len(messages):
            return
        self.routes.append(_unpack_binary_column(messages["routes"], ROUTE_DTYPE))
        indices = self.routes[-1][self._field]
        values = _decode_values(messages["values"], len(indices))
        self.values.resize(
            (max(len(self.values), indices.max() + 1), values.shape[1]), refcheck=False
        )
        scatter_add_rows(self.values, indices, values)


def _encode_values(values: np.ndarray) -> np.ndarray:
    """Apply byte stream split encoding to each row of values to improve compression."""
    doubles = np.ascontiguousarray(values + _OFFSET, "<f8")
    return (
        doubles.view(np.uint8)
        .reshape(*values.shape, 8)
        .swapaxes(1, 2)
        .reshape(len(values), -1)
    )


def _decode_values(column: pa.Array | pa.ChunkedArray, n_rows: int) -> np.ndarray:
    doubles = (
        _unpack_binary_column(column, np.uint8)
        .reshape(n_rows, 8, -1)
        .swapaxes(1, 2)
        .copy()
    )
    return doubles.view("<f8")[:, :, 0] - _OFFSET


def _build_messages(
    routes: np.ndarray, key_field: str, values: np.ndarray
) -> pa.RecordBatch:
    """Build one message per run of routes with the same ``key_field``, with their encoded values."""
    bounds = _run_boundaries(routes[key_field])

    def pack_runs(array: np.ndarray) -> pa.Array:
        offsets = (bounds * (array.nbytes // len(array))).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(array.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)

    keys = routes[key_field][bounds[:-1]].astype(np.int64)
    return pa.record_batch(
        [keys, pack_runs(routes), pack_runs(values)], ["key", "routes", "values"]
    )


def _run_boundaries(keys: np.ndarray) -> np.ndarray:
    return np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)]


def _iter_batches(items: np.ndarray | pa.Array) -> Iterator:
    return (
        items[start : start + _ROUTES_PER_BATCH]
        for start in range(0, len(items), _ROUTES_PER_BATCH)
    )


def _unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def _hash_words(words: pa.Array) -> np.ndarray:
    word_batches = (
        chunk.to_numpy(zero_copy_only=False) for chunk in _iter_batches(words)
    )
    return np.fromiter(
        map(crc32, chain.from_iterable(word_batches)), np.int64, len(words)
    )
