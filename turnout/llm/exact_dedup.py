"""Exact deduplication using Grace hash partitioning.

Records are spilled to the shared folder and hash-partitioned into buckets. A bucket that fits a
task's memory budget is loaded into an open-addressing hash table, which compares full contents, so
hash collisions cannot affect the result. Oversized buckets are spilled again and recursively
repartitioned with a different hash.

Duplicates are pre-aggregated within each task before every spill. A heavily skewed text therefore
shrinks to one record per task at each level, and its copies are never all shuffled to one task.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from turnout.llm.rows import row_key, select_kept_rows
from turnout.llm.texts import (
    WHITESPACE,
    iter_rows,
    limit_arrow_batch_size,
    text_as_bytes,
)
from turnout.operators.skew import get_shuffle_partitions
from turnout.sources.scratch import materialize, release

BUCKET_BYTES = 16 * 1024**2

# Memory used by a record in the hash table, excluding its content.
_RECORD_OVERHEAD_BYTES = 256

# At this recursion depth only duplicates of one text can still share a bucket, and they occupy a
# single slot.
_MAX_PARTITION_LEVEL = 8

_SPILL_SCHEMA = (
    "content binary, text_sha256 string, n_bytes long, rank array<long>, copies long"
)
_DECISION_SCHEMA = "member long, best array<long>, group_size long, kept boolean"


@dataclass
class DuplicateGroup:
    """Records with identical content. ``rank`` is the group minimum, held by ``members[0]``."""

    content: bytes
    rank: list[int]
    copies: int = 0
    members: list = field(default_factory=list)


class ContentHashTable:
    """An open-addressing hash table with linear probing that groups records by full content."""

    def __init__(self, hash_of: Callable[[bytes], int] = hash) -> None:
        self.groups: list[DuplicateGroup] = []
        self.n_bytes = 0
        self._hash_of = hash_of
        self._slots: list[DuplicateGroup | None] = [None] * 16

    def add(self, member: object, content: bytes, rank: list[int], copies: int) -> None:
        """Add a record representing ``copies`` rows to the group with the same content."""
        slot = self._slot(content)
        group = self._slots[slot]
        if group is None:
            group = self._slots[slot] = DuplicateGroup(content, rank)
            # Don't count the first content, so duplicates of a text over the budget still merge.
            self.n_bytes += len(content) if self.groups else 0
            self.groups.append(group)
            if 2 * len(self.groups) > len(self._slots):
                self._grow()
        self.n_bytes += _RECORD_OVERHEAD_BYTES
        group.copies += copies
        group.members.append(member)
        if rank < group.rank:
            group.rank = rank
            group.members[0], group.members[-1] = member, group.members[0]

    def _slot(self, content: bytes) -> int:
        slot = self._hash_of(content) % len(self._slots)
        while (group := self._slots[slot]) is not None and group.content != content:
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for group in self.groups:
            self._slots[self._slot(group.content)] = group


def find_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id. Null text is
    treated as empty and null ids sort last. Fully identical rows are ordinary duplicates, so
    exactly one row per group is kept. Texts are compared in full regardless of length. Other
    columns are ignored, and empty input produces empty output.

    Args:
        bucket_bytes: Memory budget per hash table, excluding one text of arbitrary length.

    Returns:
        One row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
        ``text_sha256`` (of the text without whitespace) and ``row_key``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_id = F.col("doc_id")
    rank = (
        -F.length(F.ifnull("text", F.lit(""))),
        doc_id.isNull(),
        F.ifnull(doc_id, F.lit(0)),
    )
    records = docs.select(
        row_key().alias("member"),
        text_as_bytes().alias("content"),
        F.array(*(part.cast("long") for part in rank), F.xxhash64("text")).alias(
            "rank"
        ),
        F.lit(1).cast("long").alias("copies"),
    )
    best_rank = F.col("best")
    return _resolve(records, bucket_bytes, level=0).select(
        "member.doc_id",
        F.when(best_rank[1] == 0, best_rank[2]).alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
        F.col("member").alias("row_key"),
    )


def drop_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return the rows kept by ``find_duplicates``, with their original columns unchanged."""
    decisions = find_duplicates(docs, bucket_bytes)
    return select_kept_rows(docs, decisions.where(F.col("group_size") > 1))


def _resolve(records: DataFrame, bucket_bytes: int, level: int) -> DataFrame:
    """Deduplicate recursively and return a scratch table with the decision for each ``member``."""
    merged = _preaggregate_duplicates(records, bucket_bytes)
    spill = materialize(
        merged.withColumn("member", F.monotonically_increasing_id()), "spill"
    )
    n_bytes = spill.agg(F.sum("n_bytes")).first()[0] or 0
    fan_out = max(
        math.ceil(2 * n_bytes / bucket_bytes), 8 * get_shuffle_partitions(spill)
    )
    hashed = spill.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(level), "text_sha256"), fan_out)
    )

    sizes = hashed.groupBy("bucket").agg(
        (F.sum("n_bytes") - F.max("n_bytes")).alias("load")
    )
    is_oversized = (F.col("load") > bucket_bytes) & F.lit(level < _MAX_PARTITION_LEVEL)
    oversized_buckets = materialize(
        sizes.where(is_oversized).select("bucket"), "overflow"
    )
    scratch_tables = [spill, oversized_buckets]
    if oversized_buckets.isEmpty():
        decisions = _resolve_duplicates(hashed)
    else:
        overflow = hashed.join(oversized_buckets, "bucket", "semi").select(
            *records.columns
        )
        overflow_decisions = _resolve(overflow, bucket_bytes, level + 1)
        scratch_tables.append(overflow_decisions)
        decisions = _resolve_duplicates(
            hashed.join(oversized_buckets, "bucket", "anti")
        )
        decisions = decisions.unionByName(overflow_decisions.drop("text_sha256"))

    members = F.posexplode("members").alias("place", "member")
    joined = spill.join(decisions, "member")
    exploded = joined.select(members, "best", "group_size", "kept", "text_sha256")
    member_decisions = exploded.withColumn(
        "kept", F.col("kept") & (F.col("place") == 0)
    )
    result = materialize(member_decisions.drop("place"), "duplicates")
    release(*scratch_tables)
    return result


def _preaggregate_duplicates(records: DataFrame, bucket_bytes: int) -> DataFrame:
    """Merge duplicates map-side, emitting one record per distinct content on each table flush."""
    schema = StructType.fromDDL(_SPILL_SCHEMA).add(
        "members", ArrayType(records.schema[0].dataType)
    )
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(table: ContentHashTable) -> pa.RecordBatch:
        rows = [
            vars(group)
            | {
                "text_sha256": hashlib.sha256(group.content).hexdigest(),
                "n_bytes": len(group.content) + _RECORD_OVERHEAD_BYTES,
            }
            for group in table.groups
        ]
        return pa.RecordBatch.from_pylist(rows, arrow_schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentHashTable()
        for record in iter_rows(batches, "content"):
            content = record["content"].translate(None, WHITESPACE)
            table.add(record["member"], content, record["rank"], record["copies"])
            if table.n_bytes > bucket_bytes:
                yield to_record_batch(table)
                table = ContentHashTable()
        yield to_record_batch(table)

    return records.mapInArrow(merge_partition, schema)


def _resolve_duplicates(records: DataFrame) -> DataFrame:
    """Load each bucket into a hash table and emit a keep/drop decision for every record."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DECISION_SCHEMA))

    def resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentHashTable()
        for record in iter_rows(batches, "content"):
            table.add(
                record["member"], record["content"], record["rank"], record["copies"]
            )
        rows = [
            {
                "member": member,
                "best": group.rank,
                "group_size": group.copies,
                "kept": index == 0,
            }
            for group in table.groups
            for index, member in enumerate(group.members)
        ]
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    projected = records.select("bucket", "member", "content", "rank", "copies")
    return projected.groupBy("bucket").applyInArrow(resolve_bucket, _DECISION_SCHEMA)
