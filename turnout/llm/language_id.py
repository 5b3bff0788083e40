"""Language identification by cross-parsing.

Implements the method of Ziv and Merhav, "A Measure of Relative Entropy between Individual
Sequences" (1993). A text is greedily parsed into the longest phrases that occur in a language's
specimen (its reference text), using the specimen's suffix automaton. Cross-entropy is estimated as
the phrase count times the bits needed to encode a position in the specimen, divided by the text
length in bytes. The language with the lowest cross-entropy is predicted.

Automata are built on executors and serialized as transition lists. Each worker expands one at a
time into a dense table. Languages are scored in bounded-size groups, so any number is supported.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.rows import sample_per_label
from turnout.llm.texts import LazyTranslationTable, map_texts
from turnout.operators.sequences import with_exclusive_cumsum
from turnout.sources.scratch import materialize, release

UNDETERMINED = "und"

# Texts are parsed in vectorized chunks of this many bytes. Each chunk's start state is predicted
# by a warm-up parse of the preceding bytes. Both sizes affect performance only, not the result.
CHUNK_BYTES = 512
_WARMUP_BYTES = 64

# Maximum words per passage. Specimens are built from short passages so that many texts contribute.
_PASSAGE_WORDS = 24

_LOWERCASE_LETTER_MAP = LazyTranslationTable(
    lambda c: c.lower() if unicodedata.category(c)[0] in "LM" else " "
)

# Transition table columns reserved for padding and for bytes that are not in the specimen.
_PADDING, _FOREIGN = 0, 1

# Text batch size in bytes. Each automaton is expanded into a dense table once per batch.
_PIECE_BYTES = 4 * 1024**2

# The languages with the lowest cross-entropy so far; ``rank`` breaks ties.
_TOP_LANGUAGES_SCHEMA = "array<struct<bits_per_byte: double, rank: long, lang: string>>"


class SuffixAutomaton(NamedTuple):
    """A serialized automaton: each state's out-degree and each transition's byte and 32-bit target.

    A specimen of n bytes yields at most 2n + 1 states and 3n transitions, or about 17n bytes.
    """

    degrees: bytes
    labels: bytes
    targets: bytes


def normalize_letters(text: bytes) -> bytes:
    """Return the lowercased letter runs, each surrounded by spaces; empty if there are no letters."""
    words = " ".join(
        text.decode(errors="replace").translate(_LOWERCASE_LETTER_MAP).split()
    )
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


def build_specimens(
    labelled_df: DataFrame, sample_rows: int = 1_000, specimen_bytes: int = 64 * 1024
) -> DataFrame:
    """Build a ``specimen`` from the ``text`` of each ``lang`` and estimate its ``population``.

    Rows without a language or without letters are ignored, and passages are deduplicated.

    Args:
        sample_rows: Maximum number of texts to sample per language.
        specimen_bytes: Maximum specimen size per language, regardless of the number of languages.
            An automaton's transition table takes about 300 times this much memory.
    """
    valid_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
    sample_df = sample_per_label(valid_df, "text", F.col("lang"), sample_rows)

    def split_passages(text: bytes) -> list[bytes]:
        return [
            b" ".join(words[start : start + _PASSAGE_WORDS])[:specimen_bytes]
            for words in (normalize_letters(line).split() for line in text.splitlines())
            for start in range(0, len(words), _PASSAGE_WORDS)
        ]

    passages_col = map_texts(
        lambda texts: [split_passages(text) for text in texts], "array<binary>"
    )
    passages_df = sample_df.select(
        "label", "population", F.explode(passages_col).alias("passage")
    ).distinct()
    # Deprioritize boilerplate that appears under several languages, such as licence text.
    passages_df = passages_df.withColumn(
        "n_labels", F.count("*").over(Window.partitionBy("passage"))
    )
    size = F.length("passage") + 1
    label_window = Window.partitionBy("label").orderBy(
        "n_labels", F.xxhash64("passage"), "passage"
    )
    offsets_df = passages_df.withColumn("offset", F.sum(size).over(label_window) - size)
    sorted_passages = F.sort_array(F.collect_list(F.struct("offset", "passage")))[
        "passage"
    ]
    grouped = offsets_df.filter(F.col("offset") < specimen_bytes).groupBy(
        "label", "population"
    )
    joined_text = F.concat_ws(
        " ", F.lit(""), sorted_passages.cast("array<string>"), F.lit("")
    ).cast("binary")
    specimens_df = grouped.agg(
        F.substring(joined_text, 1, specimen_bytes).alias("specimen")
    )
    specimens_df = materialize(
        specimens_df.withColumnRenamed("label", "lang"), "specimens"
    )
    release(sample_df)
    return specimens_df


def identify_languages(
    docs_df: DataFrame, specimens_df: DataFrame, group_bytes: int = 2 * 1024**2
) -> DataFrame:
    """Add ``lang_pred``, its cross-entropy ``bits_per_byte``, and a ``score`` from 0 to 1.

    The score is the fraction of bits saved relative to the runner-up language, or 1 if there is
    none. Ties are broken by larger population, then by name. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if there are no specimens. Each row is classified
    using only its full ``text``, without truncation, so duplicate rows get the same result and
    other columns may be null. Existing columns with the three output names are overwritten. Empty
    input produces empty output.

    Args:
        specimens_df: The output of ``build_specimens``.
        group_bytes: Total size of the specimens whose automata are broadcast together; a group may
            exceed it by one specimen. Each additional group costs a pass that materializes the
            rows. Does not affect the result.
    """
    scored_df = docs_df.select(
        F.struct("*").alias("row"),
        F.array().cast(_TOP_LANGUAGES_SCHEMA).alias("leaders"),
    )
    group_broadcast, materialized_dfs = None, []
    for group in _iter_language_groups(specimens_df, group_bytes):
        if group_broadcast:
            scored_df = materialize(scored_df, "leaders")
            release(*materialized_dfs)
            group_broadcast.destroy()
            materialized_dfs = [scored_df]
        group_broadcast = docs_df.sparkSession.sparkContext.broadcast(group)
        candidates = F.concat("leaders", _top_two_languages(group_broadcast))
        scored_df = scored_df.withColumn(
            "leaders", F.slice(F.sort_array(candidates), 1, 2)
        )

    best, runner_up = (F.get("leaders", index) for index in (0, 1))
    bits = best["bits_per_byte"]
    margin = 1 - bits / F.ifnull(runner_up["bits_per_byte"], F.lit(np.inf))
    row = (
        F.col("row")
        .withField("lang_pred", F.ifnull(best["lang"], F.lit(UNDETERMINED)))
        .withField("score", F.ifnull(margin, F.lit(0.0)))
        .withField("bits_per_byte", bits)
    )
    return scored_df.select(row.alias("row")).select("row.*")


def _iter_language_groups(
    specimens_df: DataFrame, group_bytes: int
) -> Iterator[list[tuple]]:
    """Yield each language group as a list of (rank, name, bits per phrase, automaton) tuples."""
    sizes_df = specimens_df.select(
        "lang", "population", (F.length("specimen") + 1).alias("size")
    )
    ranks_df = with_exclusive_cumsum(
        sizes_df, [F.desc("population"), "lang"], "rank", F.col("size")
    )
    ranks_df = materialize(
        ranks_df.withColumn("group", F.floor(F.col("rank") / group_bytes)), "ranks"
    )
    automaton = map_texts(
        lambda specimens: list(map(build_automaton, specimens)),
        ", ".join(f"{field} binary" for field in SuffixAutomaton._fields),
        F.col("specimen"),
    )
    n_tasks = specimens_df.sparkSession.sparkContext.defaultParallelism
    for (group_id,) in sorted(ranks_df.select("group").distinct().collect()):
        group_df = specimens_df.join(
            ranks_df.filter(F.col("group") == group_id), "lang"
        ).repartition(n_tasks)
        rows = group_df.select(
            "rank", "lang", F.log2(F.col("size") + 1), automaton
        ).collect()
        # Use plain tuples so that workers can unpickle them without this package installed.
        yield [(*metadata, tuple(transitions)) for *metadata, transitions in rows]


def _top_two_languages(group_broadcast: Broadcast) -> Column:
    """Return a group's two best languages for ``row.text``, or an empty array if it has no letters."""

    def rank_languages(texts: list[bytes]) -> list[list[tuple]]:
        ranks, names, phrase_bits, automata = zip(*group_broadcast.value)
        normalized_texts = [normalize_letters(text) for text in texts]
        bits = count_phrases(normalized_texts, automata) * phrase_bits
        return [
            (
                sorted(zip((text_bits / len(text)).tolist(), ranks, names))[:2]
                if text
                else []
            )
            for text_bits, text in zip(bits, normalized_texts)
        ]

    text = F.ifnull("row.text", F.lit("")).cast("binary")
    return map_texts(rank_languages, _TOP_LANGUAGES_SCHEMA, text, _PIECE_BYTES)


def build_automaton(specimen: bytes) -> SuffixAutomaton:
    """Build the serialized suffix automaton of a specimen, ignoring NUL bytes."""
    transitions = _build_suffix_automaton(specimen.replace(b"\0", b""))
    targets = np.array(
        [target for edges in transitions for target in edges.values()], "<i4"
    )
    return SuffixAutomaton(
        bytes(map(len, transitions)),
        b"".join(map(bytes, transitions)),
        targets.tobytes(),
    )


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column mapping and a dense transition table that restarts on a mismatch.

    Each entry holds twice the next state's row offset, plus one if a new phrase starts there.
    """
    degrees, labels, targets = map(
        np.frombuffer, automaton, (np.uint8, np.uint8, "<i4")
    )
    alphabet_size = int(degrees[0])
    width = alphabet_size + 2
    byte_to_column = np.full(256, _FOREIGN, np.int32)
    byte_to_column[[0, *labels[:alphabet_size]]] = [_PADDING, *range(2, width)]

    restart_row = np.append([0, 1], 2 * width * targets[:alphabet_size] + 1).astype(
        np.int32
    )
    table = np.tile(restart_row, (len(degrees), 1))
    table[np.repeat(np.arange(len(degrees)), degrees), byte_to_column[labels]] = (
        2 * width * targets
    )
    table[0] = restart_row
    return byte_to_column, table.ravel()


def count_phrases(
    texts: list[bytes], automata: Sequence[SuffixAutomaton]
) -> np.ndarray:
    """Count the phrases in each text under each automaton. An unknown byte counts as one phrase."""
    n_chunks = [-(-len(text) // CHUNK_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * CHUNK_BYTES, b"\0") for text, n in zip(texts, n_chunks)
    )
    chunk_matrix = np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES).T.copy()
    text_indices = np.repeat(np.arange(len(texts)), n_chunks)
    is_continuation = np.diff(text_indices, prepend=-1) == 0

    counts = np.zeros((len(texts), len(automata)))
    for index, (byte_to_column, table) in enumerate(
        map(_build_transition_table, automata)
    ):
        phrase_counts = _count_phrases_per_chunk(
            table, byte_to_column.take(chunk_matrix), is_continuation
        )
        counts[:, index] = np.bincount(text_indices, phrase_counts, len(texts))
    return counts


def _count_phrases_per_chunk(
    table: np.ndarray, symbols: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Count the phrases that start in each chunk, matching a sequential parse of the full text.

    Two greedy parses stay synchronized once they end a phrase at the same byte, so the warm-up
    almost always predicts a chunk's start state correctly. Mispredicted chunks are parsed again.
    """
    _, predicted_states = _greedy_parse(table.take, symbols[-_WARMUP_BYTES:], 0)
    start_states = np.roll(predicted_states, 1) * is_continuation
    counts, end_states = _greedy_parse(table.take, symbols, start_states)
    start_states = start_states.tolist()
    end_states = end_states.tolist()
    for i in np.flatnonzero(is_continuation).tolist():
        if start_states[i] != end_states[i - 1]:
            counts[i], end_states[i] = _greedy_parse(
                table.item, symbols[:, i].tolist(), end_states[i - 1]
            )
    return counts


def _greedy_parse(
    lookup: Callable, symbols: Iterable, state: np.ndarray | int
) -> tuple:
    """Return the number of phrases started and the final state, for one chunk or an array of them."""
    n_phrases = 0
    for symbol in symbols:
        entry = lookup(state + symbol)
        n_phrases += entry & 1
        state = entry >> 1
    return n_phrases, state


def _build_suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Return the transitions of the minimal automaton whose paths from state 0 are the substrings."""
    transitions: list[dict[int, int]] = [{}]
    max_lengths, suffix_links, last = [0], [-1], 0

    def add_state(length: int, link: int, edges: dict[int, int]) -> int:
        transitions.append(edges)
        max_lengths.append(length)
        suffix_links.append(link)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state(max_lengths[last] + 1, 0, {})
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                max_lengths[state] + 1, suffix_links[target], dict(transitions[target])
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
