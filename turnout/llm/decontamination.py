"""Detect benchmark contamination in training documents using winnowing.

The method follows Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Each window of words is fingerprinted by the minimum hash of its k-grams.
Adjacent windows usually select the same k-gram, so a text has few fingerprints, yet two texts that
share a full window always share a fingerprint. Documents are joined to the benchmark on the
fingerprint, and each candidate is expanded to its windows, which are compared exactly.

A size-capped Bloom filter with one hash function removes nearly all corpus fingerprints before the
join. Its false positive rate rises as the benchmark grows, but it has no false negatives.
"""

from collections.abc import Callable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.rows import row_key, drop_rows_by_key
from turnout.llm.texts import map_texts
from turnout.sources.scratch import materialize

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# An odd multiplier that mixes word hashes into k-gram hashes: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The Bloom filter uses 64-bit cells: four per benchmark fingerprint, capped at 16 MiB in total.
_FILTER_SLOTS_PER_FINGERPRINT = 4
_MAX_CELLS = 2**21

# Each entry in ``marks`` holds a fingerprint and the passage covered by the consecutive windows,
# of ``length`` words each, that selected it.
_WINNOW_SCHEMA = "n_words long, marks array<struct<fingerprint: long, length: int, start: int, passage: string>>"

FingerprintFilter = Callable[[np.ndarray], np.ndarray]


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 6,
) -> DataFrame:
    """Find all document matches of ``window_words`` consecutive words from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A shorter
    item forms a single window. A null text has no words and never matches. Items that share an id
    count as one, and a null ``item_id`` becomes the empty string. Duplicate documents get the same
    result, and texts are never truncated. Other columns are ignored. An empty benchmark leaves all
    rows uncontaminated, and an empty corpus returns no rows.

    Args:
        benchmark: DataFrame of any size with ``item_id`` and ``text`` columns.
        gram_words: The k-gram size. It affects performance only, never the result.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``n_hit`` (number of matched words),
        ``spans`` (maximal runs of matched words, as zero-based ``start`` and exclusive ``end``
        word offsets), ``item_ids`` (sorted strings), ``contaminated`` and ``row_key``.
    """
    word_counts_df, matches_df = _match_windows(
        docs_df, benchmark, window_words, gram_words
    )
    contaminated_df = matches_df.groupBy("row_key").agg(
        _array_union_agg("covered").alias("covered"),
        _array_union_agg("item_ids").alias("item_ids"),
    )
    covered = F.ifnull("covered", F.array().cast("array<int>"))
    return word_counts_df.join(contaminated_df, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        F.size(covered).cast("long").alias("n_hit"),
        _positions_to_spans(covered).alias("spans"),
        F.ifnull("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("covered").alias("contaminated"),
        "row_key",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 6,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving the input columns."""
    _, matches_df = _match_windows(docs_df, benchmark, window_words, gram_words)
    return drop_rows_by_key(
        docs_df, materialize(matches_df.select("row_key").distinct(), "contaminated")
    )


def winnow(
    texts: list[bytes],
    lengths: Sequence[int],
    gram_words: int,
    prefilter: FingerprintFilter | None = None,
) -> list[dict]:
    """Return each text's ``n_words`` and fingerprints (``marks``) for the given window lengths."""
    words: list[bytes] = []
    results = []
    for text in texts:
        text_words = _tokenize(text)
        words += text_words
        results.append({"n_words": len(text_words), "marks": []})
    word_counts = np.array([result["n_words"] for result in results], np.int64)
    text_idx = np.repeat(np.arange(len(texts)), word_counts)
    offsets = np.cumsum(word_counts) - word_counts
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )

    for length in (length for length in lengths if 0 < length <= len(words)):
        fingerprints = _min_gram_hashes(word_hashes, length, min(gram_words, length))
        in_same_text = text_idx[: len(fingerprints)] == text_idx[length - 1 :]
        windows = np.flatnonzero(
            in_same_text & prefilter(fingerprints) if prefilter else in_same_text
        )
        if not len(windows):
            continue
        is_boundary = (np.diff(windows) - 1) | np.diff(fingerprints[windows]) | np.diff(
            text_idx[windows]
        ) != 0
        run_starts = windows[np.append(True, is_boundary)]
        run_ends = windows[np.append(is_boundary, True)]
        for first, last in zip(run_starts.tolist(), run_ends.tolist()):
            passage = b" ".join(words[first : last + length]).decode(errors="replace")
            record = (
                fingerprints[first],
                length,
                first - offsets[text_idx[first]],
                passage,
            )
            results[text_idx[first]]["marks"].append(record)
    return results


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _min_gram_hashes(
    word_hashes: np.ndarray, length: int, gram_words: int
) -> np.ndarray:
    """Return the minimum k-gram hash in each window of ``length`` words."""
    gram_hashes = np.zeros(len(word_hashes) - gram_words + 1, np.uint64)
    for offset in range(gram_words):
        gram_hashes = (
            gram_hashes ^ word_hashes[offset : offset + len(gram_hashes)]
        ) * _HASH_MULTIPLIER
    min_hashes = gram_hashes[: len(word_hashes) - length + 1]
    for offset in range(1, length - gram_words + 1):
        min_hashes = np.minimum(
            min_hashes, gram_hashes[offset : offset + len(min_hashes)]
        )
    return min_hashes.view(np.int64)


def _match_windows(
    docs_df: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Match document windows against benchmark windows.

    Returns two DataFrames: ``n_words`` per row, and the ``covered`` word positions and
    ``item_ids`` per row and matching window.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")

    def winnow_item(text: bytes) -> dict:
        return winnow([text], [min(window_words, len(_tokenize(text)))], gram_words)[0]

    item_id = F.ifnull(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    winnowed = map_texts(
        lambda texts: [winnow_item(text) for text in texts], _WINNOW_SCHEMA
    )
    item_fingerprints_df = materialize(
        benchmark.select(item_id, F.inline(winnowed["marks"])), "item-marks"
    )
    lengths, n_fingerprints = item_fingerprints_df.agg(
        F.collect_set("length"), F.count("*")
    ).first()
    prefilter = _build_fingerprint_filter(item_fingerprints_df, n_fingerprints)

    winnowed = map_texts(
        lambda texts: winnow(texts, lengths, gram_words, prefilter), _WINNOW_SCHEMA
    )
    winnowed_df = docs_df.select(row_key(), winnowed.alias("winnowed")).select(
        "row_key", "winnowed.*"
    )
    winnowed_df = materialize(winnowed_df, "marks")
    candidates_df = winnowed_df.select("row_key", F.inline("marks")).join(
        item_fingerprints_df, "fingerprint", "semi"
    )

    join_keys = ["fingerprint", "window"]
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    item_windows_df = (
        _explode_windows(item_fingerprints_df).groupBy(*join_keys).agg(item_ids)
    )
    covered = _array_union_agg(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("covered")
    doc_windows_df = (
        _explode_windows(candidates_df).groupBy("row_key", *join_keys).agg(covered)
    )
    matches_df = doc_windows_df.join(
        materialize(item_windows_df, "item-windows"), join_keys
    )
    return winnowed_df.drop("marks"), matches_df


def _build_fingerprint_filter(
    marks: DataFrame, n_fingerprints: int
) -> FingerprintFilter:
    """Broadcast a Bloom filter of the fingerprints in ``marks`` and return its membership test."""
    n_cells = min(_MAX_CELLS, _FILTER_SLOTS_PER_FINGERPRINT * n_fingerprints + 1)
    cell_idx = F.pmod(F.shiftright("fingerprint", 6), n_cells).alias("cell")
    bitmask = F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
    nonzero_cells = marks.groupBy(cell_idx).agg(bitmask).toArrow()
    bitset = np.zeros(n_cells, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    bitset_bc = marks.sparkSession.sparkContext.broadcast(bitset)
    return (
        lambda hashes: (bitset_bc.value[(hashes >> 6) % n_cells] >> (hashes & 63)) & 1
        == 1
    )


def _explode_windows(marks: DataFrame) -> DataFrame:
    """Explode each passage into one row per ``window``, with ``start`` set to the window offset."""
    words, length = F.col("words"), F.col("length")
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1),
        lambda start: F.array_join(F.slice(words, start, length), " "),
    )
    tokenized_df = marks.withColumn("words", F.split("passage", " "))
    exploded_df = tokenized_df.select(
        "*", F.posexplode(windows).alias("shift", "window")
    )
    return exploded_df.withColumn("start", F.col("start") + F.col("shift"))


def _array_union_agg(arrays: Column | str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _positions_to_spans(positions: Column) -> Column:
    """Collapse consecutive positions in a sorted array into half-open ``[start, end)`` spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
