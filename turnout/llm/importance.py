"""Select documents similar to a target dataset by importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Word
n-grams are hashed into buckets, and each bucket gets the log ratio of its frequency in the target
to its frequency in the corpus. A document's weight is the mean log ratio of its features. Adding
Gumbel noise and taking the top k scores samples without replacement.

Words and their offsets come from an untrained regex pre-tokenizer. This is by far the most
expensive step, so each text is tokenized once and its buckets are materialized. No text is
shuffled, and only the two histograms are collected to the driver.
"""

import math
import re
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from turnout.llm.passes import sum_arrays
from turnout.llm.rows import row_key, select_kept_rows
from turnout.llm.texts import map_texts, chunk_texts
from turnout.operators.sequences import with_exclusive_cumsum
from turnout.sources.scratch import materialize, release

# Matches digits, a-z and all non-ASCII characters.
_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_SPLITTER = Split(Regex(f"{_WORD_CHARACTER}+"), behavior="removed", invert=True)

# The pre-tokenizer uses a few hundred bytes per word, so long texts are processed in chunks.
_CHUNK_PATTERN = re.compile(f".{{1,65536}}{_WORD_CHARACTER}*".encode(), re.DOTALL)

# Log ratios, weights and scores are fixed-point integers in thousandths of a nat.
_FIXED_POINT_SCALE = 1_000


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-gram features of length 1 to ``max_words``, hashed into buckets with CRC-32."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.max_words, self.n_buckets) < 1:
            raise ValueError("features need a word and a bucket")

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets - 1).newbyteorder("<")

    def of(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the text's word count and the bucket index of each of its n-grams."""
        n_words = 0
        overlap = []
        buckets = [np.empty(0, self.dtype)]
        for chunk in _CHUNK_PATTERN.findall(
            text.decode(errors="replace").encode().lower()
        ):
            words = overlap + [chunk[start:end] for start, end in word_offsets(chunk)]
            # Join words with single spaces so that each n-gram is a slice between two offsets.
            line, offsets = b" ".join(words), [
                0,
                *accumulate(len(word) + 1 for word in words),
            ]
            for length in range(1, self.max_words + 1):
                starts = offsets[max(0, len(overlap) - length + 1) :]
                crcs = [
                    crc32(line[start : end - 1])
                    for start, end in zip(starts, starts[length:])
                ]
                buckets.append(
                    (np.array(crcs, np.int64) % self.n_buckets).astype(self.dtype)
                )
            n_words += len(words) - len(overlap)
            overlap = words[max(0, len(words) - self.max_words + 1) :]
        return n_words, np.concatenate(buckets)


def word_offsets(lowercase_text: bytes) -> list[tuple[int, int]]:
    """Return the (start, end) byte offsets of each word in UTF-8 text with A-Z lowercased."""
    pretokenized = PreTokenizedString(lowercase_text.decode())
    _WORD_SPLITTER.pre_tokenize(pretokenized)
    return [offsets for _, offsets, _ in pretokenized.get_splits("original", "byte")]


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 0,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Weight each document by its similarity to the target texts and rank a weighted sample.

    A-Z are lowercased, and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated. Null
    or empty text has no features and weight 0, and an empty target is treated as a uniform
    distribution. Ties are broken by smallest id. A null id sorts last and gets the same noise as
    an empty id. Duplicate rows are counted separately and get consecutive ranks. Other columns are
    ignored, and empty input produces empty output.

    Args:
        percent: Percentage of the documents with at least ``min_words`` words to sample. The
            sample size is rounded down.
        seed: Combined with the document id to generate deterministic noise.

    Returns:
        One row per input row, with ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``
        (1 for the highest score; null if not sampled) and ``row_key``.
    """
    if not 0 <= percent <= 100:
        raise ValueError("a draw takes from 0 to 100 percent")
    hashed = materialize(
        _with_buckets(docs.select(row_key(), "text"), features), "buckets"
    )
    target_counts = _bucket_histogram(
        _with_buckets(target.select("text"), features), features
    )
    log_ratios = bucket_log_ratios(target_counts, _bucket_histogram(hashed, features))

    def compute_weight(packed: bytes) -> tuple[int, int]:
        doc_log_ratios = log_ratios.take(np.frombuffer(packed, features.dtype))
        return len(doc_log_ratios), doc_log_ratios.sum().item() // max(
            len(doc_log_ratios), 1
        )

    weight_col = map_texts(
        lambda rows: list(map(compute_weight, rows)),
        "n_features long, weight long",
        F.col("buckets"),
    )
    scored = hashed.withColumn("weighed", weight_col).select(
        "row_key.doc_id",
        "weighed.*",
        (F.col("n_words") >= min_words).alias("eligible"),
        "row_key",
    )
    scored = materialize(
        scored.withColumn("score", F.col("weight") + _gumbel_noise(seed)), "scores"
    )
    release(hashed)

    eligible = scored.filter("eligible")
    sample_size = percent * eligible.count() // 100
    sort_order = [F.desc("score"), F.asc_nulls_last("doc_id"), "row_key.text_hash"]
    ordered = with_exclusive_cumsum(eligible, sort_order, "n_better", F.lit(1))
    all_docs = ordered.unionByName(
        scored.filter(~F.col("eligible")), allowMissingColumns=True
    )
    rank = F.when(F.col("n_better") < sample_size, F.col("n_better") + 1).alias("rank")
    return all_docs.select("doc_id", "n_features", "weight", "score", rank, "row_key")


def select_sampled_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, deduplicated, with original columns."""
    return select_kept_rows(docs, ranked.withColumn("kept", F.isnotnull("rank")))


def bucket_log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-corpus log frequency ratio, with add-one smoothing."""
    target_counts = target + 1.0
    corpus_counts = corpus + 1.0
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )


def _with_buckets(df: DataFrame, features: HashedNgrams) -> DataFrame:
    """Replace the ``text`` column with ``n_words`` and the packed ``buckets``."""

    def hash_texts(texts: list[bytes]) -> list[tuple[int, bytes]]:
        return [
            (n_words, buckets.tobytes()) for n_words, buckets in map(features.of, texts)
        ]

    hashed = df.withColumn(
        "text", map_texts(hash_texts, "n_words long, buckets binary")
    )
    return hashed.select("*", "text.*").drop("text")


def _bucket_histogram(hashed: DataFrame, features: HashedNgrams) -> np.ndarray:
    def count_buckets(batch: pa.RecordBatch) -> np.ndarray:
        packed = (
            b"".join(batch[0][chunk].to_pylist()) for chunk in chunk_texts(batch[0])
        )
        buckets = (np.frombuffer(buffer, features.dtype) for buffer in packed)
        return sum(
            np.bincount(indices, minlength=features.n_buckets) for indices in buckets
        )

    return sum_arrays(hashed.select("buckets"), count_buckets, features.n_buckets, int)


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))
