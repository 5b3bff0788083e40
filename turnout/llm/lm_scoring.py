"""Document scoring with a hidden Markov language model trained on the corpus itself.

Every training word and the end-of-text token have their own emission probability in each state.
The model is a normalized distribution over the full vocabulary plus one unknown-word token.

The vocabulary is unbounded, so expected word counts are kept in a distributed ``word_table``. Texts
are tokenized once and never shuffled. The driver collects only state and transition counts.
"""

import logging
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.llm.hmm import (
    SYMBOL_DTYPE,
    HmmParams,
    add_expected_counts,
    add_initial_counts,
    log_likelihoods,
)
from turnout.llm.passes import shuffles_freed
from turnout.llm.texts import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    chunk_texts,
    text_as_bytes,
)
from turnout.llm.word_table import (
    LARGE_ROW_WRITE_OPTIONS,
    MESSAGE_SCHEMA,
    Shard,
    build_initial_table,
    build_registration_messages,
    map_shards,
    aggregate_updates,
    build_update_messages,
)
from turnout.sources.scratch import bucketed, materialize, release

# The end-of-text token cannot collide with a real word, and is the first symbol of every shard.
_END, _END_SYMBOL = b"", 0

# Additive smoothing applied to the count of every token, including the unknown word.
_SMOOTHING = 0.1

# Pseudo-counts per vocabulary word added to each state, distributed by corpus unigram frequency.
_EMISSION_PRIOR = 0.5

# Probability of remaining in the same state at the start of training.
_INITIAL_SELF_TRANSITION_PROB = 0.9

# Bytes of text per task. Larger tasks shuffle each word less often per occurrence but use more memory.
_TASK_BYTES = 64 * 1024**2

# Per task: the number of word table buckets, and of partitions that shards are hashed to.
_WORD_BUCKETS, _SHARD_PARTITIONS = 16, 8

# Each row holds either one of a shard's texts or a message that registers the shard's words.
_TEXT_FIELDS = {"doc_id": pa.int64(), "held_out": pa.bool_(), "symbols": pa.binary()}
_SHARD_PAYLOAD_FIELDS = dict.fromkeys(("routes", "values", "words"), pa.binary())
_ENCODED_SCHEMA = pa.schema(
    {"key": pa.int64(), **_TEXT_FIELDS, **_SHARD_PAYLOAD_FIELDS}
)

_SCORED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


class _CorpusStats(NamedTuple):
    """Total and distinct training token counts, and (count, hash) of the most frequent words."""

    n_tokens: int
    n_types: int
    commonest: list[tuple[float, int]]


class _StateParams(NamedTuple):
    """Model parameters that do not grow with the vocabulary. ``uses`` is the token count per state."""

    initial: np.ndarray
    transition: np.ndarray
    uses: np.ndarray


def _log_iteration(iteration: int, likelihood: float) -> None:
    logging.getLogger(__name__).info(
        "iteration %d: log10 %.6f per token", iteration, likelihood
    )


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    n_states: int = 8,
    iterations: int = 4,
    shard_words: int = 2**20,
    report: Callable[[int, float], None] = _log_iteration,
) -> DataFrame:
    """Train on all documents that are not held out, and score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A
    null text is treated as empty, so it has only that token. Rows where ``held_out`` is null are
    held out. Duplicate rows are each counted and get the same scores. With no training data, every
    token is unknown and the base score is 0. Texts are never truncated for training or scoring.
    Other columns are ignored, and empty input produces empty output.

    Args:
        shard_words: A shard is closed once it reaches this many distinct words, which bounds task
            memory. Affects performance only, not the result.
        report: Callback for monitoring convergence. Receives the iteration number and the log10
            probability per training token under the model at the start of that iteration. The
            default logs both.

    Returns:
        One row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
        training), ``train_tokens``, and the log10 probabilities ``base_score`` (smoothed unigram
        model) and ``score`` (HMM).
    """
    if n_states < 1:
        raise ValueError("a model needs a state")
    spark = docs_df.sparkSession
    limit_arrow_batch_size(spark)
    held_out = F.ifnull(held_out, F.lit(True)).alias("held_out")
    rows = docs_df.select(
        F.col("doc_id").cast("long"), held_out, text_as_bytes().alias("text")
    )
    n_bytes = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n_tasks = max(1 + n_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    max_partitions = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_partitions = min(_SHARD_PARTITIONS * n_tasks, max_partitions)

    encoded_df = materialize(
        _encode_shards(rows, n_tasks, shard_words), "symbols", LARGE_ROW_WRITE_OPTIONS
    )
    sequences_df = encoded_df.dropna(subset="symbols").select("key", *_TEXT_FIELDS)
    with shuffles_freed(spark), bucketed(
        sequences_df, "key", n_partitions, LARGE_ROW_WRITE_OPTIONS
    ) as texts_df:
        word_table = build_initial_table(
            encoded_df.dropna(subset="words").select("key", *_SHARD_PAYLOAD_FIELDS),
            1 + n_states,
        )
        release(encoded_df)
        totals, state_params = _compute_corpus_stats(word_table, n_states), None
        train_df = texts_df.where(~F.col("held_out")).select("key", "symbols")
        for iteration in range(1 + iterations):
            e_step = _make_e_step(totals, state_params, n_states)
            previous_table, updates_df = word_table, map_shards(
                train_df, n_partitions, word_table, e_step, MESSAGE_SCHEMA
            )
            word_table, summary = aggregate_updates(updates_df)
            release(previous_table)
            state_params, likelihood = _m_step(summary, n_states, first=not iteration)
            if iteration:
                report(iteration, likelihood / max(totals.n_tokens, 1))
        scored_df = map_shards(
            texts_df,
            n_partitions,
            word_table,
            _make_shard_scorer(totals, state_params),
            _SCORED_SCHEMA,
        )
        scored_df = materialize(scored_df, "scores")
    release(word_table)
    return scored_df


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.string(), safe=False))
    )
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


class _ShardVocabulary:
    """A shard's words in order of first occurrence, with their counts in the training data."""

    def __init__(self) -> None:
        self.words = pa.array([_END])
        self.uses = np.zeros(1, np.int64)

    def sequences(self, texts: pa.Array, is_training: np.ndarray) -> list[bytes]:
        """Encode each text as a symbol sequence, updating the vocabulary and training counts."""
        words, text_indices = _tokenize(texts)
        words = words.dictionary_encode()
        dictionary_indices = pc.index_in(self.words, value_set=words.dictionary)
        symbol_ids = np.full(len(words.dictionary), -1)
        symbol_ids[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        new_indices = np.flatnonzero(symbol_ids < 0)
        symbol_ids[new_indices] = len(self.words) + np.arange(len(new_indices))
        self.words = pa.concat_arrays([self.words, words.dictionary.take(new_indices)])

        lengths = np.bincount(text_indices, minlength=len(texts)) + 1
        symbols = np.full(lengths.sum(), _END_SYMBOL, SYMBOL_DTYPE)
        symbols[np.arange(len(text_indices)) + text_indices] = symbol_ids[
            words.indices.to_numpy()
        ]
        word_counts = np.bincount(
            symbols[np.repeat(is_training, lengths)], minlength=len(self.words)
        )
        self.uses = word_counts + np.pad(self.uses, (0, len(new_indices)))
        return [
            sequence.tobytes() for sequence in np.split(symbols, lengths.cumsum()[:-1])
        ]


def _encode_shards(rows: DataFrame, n_tasks: int, shard_words: int) -> DataFrame:
    """Encode each task's texts into one or more shards, emitting symbol sequences and vocabularies."""
    n_buckets = _WORD_BUCKETS * n_tasks

    def build_batch(columns: dict) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(columns["key"]), field.type)
            for field in _ENCODED_SCHEMA
        }
        return pa.record_batch(null_columns | columns, schema=_ENCODED_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["text"], BATCH_BYTES)
        )
        for shard_id in count(TaskContext.get().partitionId(), n_tasks):
            vocabulary, chunk = _ShardVocabulary(), None
            for chunk in chunks:
                doc_ids, held_out, texts = chunk.columns
                symbols = vocabulary.sequences(
                    texts, ~held_out.to_numpy(zero_copy_only=False)
                )
                keys = np.full(len(chunk), shard_id)
                yield build_batch(
                    {
                        "key": keys,
                        "doc_id": doc_ids,
                        "held_out": held_out,
                        "symbols": symbols,
                    }
                )
                if len(vocabulary.words) >= shard_words:
                    break
            # Later passes may run in other workers, so don't leave this one holding its peak memory.
            pa.default_memory_pool().release_unused()
            if chunk is None:
                return
            for messages in build_registration_messages(
                shard_id, vocabulary.words, vocabulary.uses, n_buckets
            ):
                yield build_batch(dict(zip(messages.column_names, messages.columns)))

    return rows.coalesce(n_tasks).mapInArrow(
        encode_partition, from_arrow_schema(_ENCODED_SCHEMA)
    )


def _compute_corpus_stats(word_table: DataFrame, n_top_words: int) -> _CorpusStats:
    n_tokens, n_types = word_table.agg(F.sum("n_uses"), F.sum("n_used")).first()
    words_df = word_table.select(F.inline("commonest")).where(F.col("word") != _END)
    top_words = words_df.orderBy(F.desc("uses"), "word").take(n_top_words)
    return _CorpusStats(
        n_tokens or 0,
        n_types or 0,
        [(word_count, crc32(word)) for word_count, word in top_words],
    )


def _initial_state_keys(
    counts_and_hashes: np.ndarray, totals: _CorpusStats
) -> np.ndarray:
    """Return keys that assign the most frequent words to distinct initial states, the rest by hash."""
    keys = counts_and_hashes[:, 1].astype(np.int64) + 2**32
    for rank, word in enumerate(totals.commonest, start=2):
        keys[(counts_and_hashes == word).all(axis=1)] = rank
    keys[_END_SYMBOL] = 0
    return keys


def _build_model(
    counts: np.ndarray, totals: _CorpusStats, state_params: _StateParams
) -> HmmParams:
    """Build an HMM from expected word counts, converting them to emission probabilities in place."""
    # The end-of-text and unknown-word tokens exist even without training data.
    n_symbols = max(totals.n_types + 1, 2)
    unigram_probs = (counts.sum(axis=1).round() + _SMOOTHING) / (
        totals.n_tokens + _SMOOTHING * n_symbols
    )
    prior_weight = _EMISSION_PRIOR * n_symbols
    state_smoothing = _SMOOTHING * state_params.uses / max(totals.n_tokens, 1)
    counts += prior_weight * unigram_probs[:, None]
    counts += state_smoothing
    counts /= state_params.uses + prior_weight + n_symbols * state_smoothing
    return HmmParams(state_params.initial, state_params.transition, counts)


def _make_e_step(
    totals: _CorpusStats, state_params: _StateParams | None, n_states: int
) -> Callable:
    """Return the per-shard E-step function. If ``state_params`` is None, it computes initial counts."""

    def compute_shard_counts(shard: Shard) -> Iterator[pa.RecordBatch]:
        shapes = n_states, (n_states, n_states), (len(shard.values), n_states)
        counts = HmmParams(*map(np.zeros, shapes))
        likelihood = 0.0
        if state_params is None:
            keys = _initial_state_keys(shard.values, totals)
            for batch in shard.texts:
                add_initial_counts(counts, keys, _decode_sequences(batch))
        else:
            model = _build_model(shard.values, totals, state_params)
            for batch in shard.texts:
                likelihood += add_expected_counts(
                    counts, model, _decode_sequences(batch)
                )
        summary = np.vstack(
            [counts.initial, counts.transition, counts.emission.sum(axis=0)]
        )
        return build_update_messages(
            shard, counts.emission, np.append(likelihood, summary)
        )

    return compute_shard_counts


def _m_step(
    summary: np.ndarray, n_states: int, first: bool
) -> tuple[_StateParams, float]:
    """Return state parameters fitted to the aggregated counts, and the E-step's log-likelihood."""
    if not len(summary):
        summary = np.zeros(1 + (n_states + 2) * n_states)
    counts = summary[1:].reshape(-1, n_states)
    probs = counts[:-1] + 1 / n_states
    probs /= probs.sum(axis=1, keepdims=True)
    if first:
        probs[1:] = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
    return _StateParams(probs[0], probs[1:], counts[-1]), float(summary[0])


def _make_shard_scorer(totals: _CorpusStats, state_params: _StateParams) -> Callable:
    def score_shard(shard: Shard) -> Iterator[pa.RecordBatch]:
        word_counts = shard.values.sum(axis=1).round()
        smoothed_total = totals.n_tokens + _SMOOTHING * (totals.n_types + 1)
        is_known = word_counts > 0
        unigram_log_probs = np.log10((word_counts + _SMOOTHING) / smoothed_total)
        model = _build_model(shard.values, totals, state_params)
        for batch in shard.texts:
            sequences = _decode_sequences(batch)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": [len(symbols) for symbols in sequences],
                    "n_known": [
                        np.count_nonzero(is_known.take(symbols))
                        for symbols in sequences
                    ],
                    "train_tokens": [totals.n_tokens] * len(sequences),
                    "base_score": [
                        unigram_log_probs.take(symbols).sum() for symbols in sequences
                    ],
                    "score": log_likelihoods(model, sequences),
                }
            )

    return score_shard


def _decode_sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.frombuffer(value, SYMBOL_DTYPE) for value in batch["symbols"].to_pylist()
    ]
