"""The forward-backward algorithm for a hidden Markov model, run on the sequences in one task.

The recursions are vectorized across sequences. Long sequences are split into chunks that are
batched in the same way: each chunk is first reduced to a transfer matrix, and these matrices give
the exact forward and backward messages at the chunk boundaries.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from turnout.llm.texts import slice_by_size

SYMBOL_DTYPE = np.dtype("<u4")

# The approximate number of symbols per batch, whose state probabilities are held in memory at once,
# and the maximum chunk length. Both affect performance only, never the result.
_SEGMENT_SYMBOLS = 2**18
_STRETCH_SYMBOLS = 2**12


class HmmParams(NamedTuple):
    """Initial, transition (row = source state) and emission probabilities or counts."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _PackedBatch(NamedTuple):
    """Chunks sorted longest first and packed time-major: all first symbols, all second ones, etc.

    ``stretch`` holds the chunk index of each symbol, and ``bounds`` the time step boundaries.
    """

    symbols: np.ndarray
    stretch: np.ndarray
    bounds: list[int]
    last_symbols: np.ndarray

    @property
    def lanes(self) -> np.ndarray:
        return self.stretch[: self.bounds[1]]


class _Chunks(NamedTuple):
    """The chunks of a list of sequences, in order.

    Attributes:
        entry: The state distribution at the chunk's first symbol, given all preceding symbols.
        ahead: The likelihood of all symbols after the chunk given each state at the first of them,
            divided by their likelihood given the preceding symbols.
    """

    symbols: list[np.ndarray]
    sequence: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    entry: np.ndarray
    ahead: np.ndarray


def log_likelihoods(model: HmmParams, sequences: list[np.ndarray]) -> np.ndarray:
    """Return the exact log10 probability of each sequence."""
    chunks = _split_into_chunks(model, sequences)
    totals = np.zeros(len(sequences))
    for batch in _pack_batches(chunks.symbols):
        _, scale = _forward(model, batch, chunks.entry)
        seq_ids = chunks.sequence[batch.stretch]
        totals += np.bincount(seq_ids, np.log10(scale[:, 0]), len(sequences))
    return totals


def add_expected_counts(
    counts: HmmParams, model: HmmParams, sequences: list[np.ndarray]
) -> float:
    """Add the exact expected counts (E-step) in place and return the total log10 likelihood."""
    chunks = _split_into_chunks(model, sequences)
    batches = _pack_batches(chunks.symbols)
    return sum(_add_batch_counts(counts, model, batch, chunks) for batch in batches)


def add_initial_counts(
    counts: HmmParams, keys: np.ndarray, sequences: list[np.ndarray]
) -> None:
    """Initialize emission counts by assigning all symbols of each sequence to a single state.

    The state is chosen by the lowest key among the sequence's most frequent symbols, which texts of
    the same language or type tend to share. This avoids the many iterations that randomly
    initialized states need to break symmetry.
    """
    for symbols, freqs in (
        np.unique(sequence, return_counts=True) for sequence in sequences
    ):
        state = keys[symbols[freqs == freqs.max()]].min() % len(counts.initial)
        counts.emission[symbols, state] += freqs


def scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values[i]`` to ``matrix[rows[i]]`` in place, accumulating over repeated indices."""
    flat_indices = rows.astype(np.intp)[:, None] * matrix.shape[1] + np.arange(
        matrix.shape[1]
    )
    np.add.at(matrix.reshape(-1, copy=False), flat_indices.ravel(), values.ravel())


def _forward(
    model: HmmParams, batch: _PackedBatch, entry: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the scaled forward recursion.

    Returns:
        For each symbol, the filtered state distribution (given the symbols up to and including it)
        and the scaling factor (the symbol's probability given the preceding symbols).
    """
    alpha = model.emission.take(batch.symbols, axis=0)
    predicted = entry[batch.lanes]
    scale = np.empty((len(alpha), 1))
    ones = np.ones((alpha.shape[1], 1))
    for start, end in pairwise(batch.bounds):
        alpha_t = alpha[start:end]
        alpha_t *= predicted[: end - start]
        alpha_t /= np.dot(alpha_t, ones, out=scale[start:end])
        predicted = alpha_t.dot(model.transition)
    return alpha, scale


def _add_batch_counts(
    counts: HmmParams, model: HmmParams, batch: _PackedBatch, chunks: _Chunks
) -> float:
    """Run forward-backward on a batch, add its expected counts and return its log10 likelihood."""
    state_probs, scale = _forward(model, batch, chunks.entry)
    emission_probs = model.emission.take(batch.symbols, axis=0)
    emission_probs /= scale
    chunk_ids = batch.lanes
    transposed = model.transition.T.copy()
    messages = chunks.ahead[chunk_ids]
    transition_weights = np.zeros_like(transposed)
    for end, start in pairwise(reversed(batch.bounds)):
        step_probs = state_probs[start:end]
        next_messages = messages[: end - start]
        transition_weights += step_probs.T.dot(next_messages)
        beta = next_messages.dot(transposed)
        step_probs *= beta
        np.multiply(emission_probs[start:end], beta, out=next_messages)
    del emission_probs

    # The loop counts a transition after every symbol, but a sequence's last symbol has none.
    transition_weights -= state_probs[
        batch.last_symbols[chunks.is_last[chunk_ids]]
    ].sum(axis=0)[:, None]
    initial, transition, emission = counts
    initial += state_probs[np.flatnonzero(chunks.is_first[chunk_ids])].sum(axis=0)
    transition += transition_weights * model.transition
    scatter_add_rows(emission, batch.symbols, state_probs)
    return float(np.log10(scale).sum())


def _split_into_chunks(model: HmmParams, sequences: list[np.ndarray]) -> _Chunks:
    starts = [
        (i, offset) for i, seq in enumerate(sequences) for offset in _chunk_offsets(seq)
    ]
    symbols = [sequences[i][offset : offset + _STRETCH_SYMBOLS] for i, offset in starts]
    seq_ids = np.array([i for i, _ in starts], np.intp)
    is_first = np.diff(seq_ids, prepend=-1) != 0
    is_last = np.diff(seq_ids, append=-1) != 0

    linked_ids = np.flatnonzero(~(is_first & is_last))
    transfers = dict(
        zip(linked_ids, _transfer_matrices(model, [symbols[i] for i in linked_ids]))
    )
    entry = np.tile(model.initial, (len(symbols), 1))
    ahead = np.ones_like(entry)
    for i in np.flatnonzero(~is_last):
        forward_message = entry[i] @ transfers[i]
        entry[i + 1] = forward_message / forward_message.sum()
    for i in reversed(np.flatnonzero(~is_first)):
        backward_message = transfers[i] @ ahead[i]
        ahead[i - 1] = backward_message / (entry[i] @ backward_message)
    return _Chunks(symbols, seq_ids, is_first, is_last, entry, ahead)


def _chunk_offsets(sequence: np.ndarray) -> range:
    return range(0, len(sequence), _STRETCH_SYMBOLS)


def _transfer_matrices(model: HmmParams, chunks: list[np.ndarray]) -> np.ndarray:
    """Return each chunk's matrix of P(symbols, next state | first state), up to a scale factor."""
    n_states = len(model.initial)
    transfers = np.tile(np.eye(n_states), (len(chunks), 1, 1))
    for batch in _pack_batches(chunks):
        products = transfers[batch.lanes]
        emission_probs = model.emission.take(batch.symbols, axis=0)[:, None, :]
        for start, end in pairwise(batch.bounds):
            active = products[: end - start]
            weighted = active * (
                emission_probs[start:end] / active.sum(axis=(1, 2), keepdims=True)
            )
            np.dot(
                weighted.reshape(-1, n_states),
                model.transition,
                active.reshape(-1, n_states),
            )
        transfers[batch.lanes] = products
    return transfers


def _pack_batches(chunks: list[np.ndarray]) -> Iterator[_PackedBatch]:
    lengths = np.array(list(map(len, chunks)), np.intp)
    order = np.argsort(-lengths)
    for chunk_ids in filter(
        len, (order[span] for span in slice_by_size(lengths[order], _SEGMENT_SYMBOLS))
    ):
        step_sizes = len(chunk_ids) - np.bincount(lengths[chunk_ids]).cumsum()[:-1]
        bounds = np.append(0, step_sizes.cumsum())
        symbols = np.empty(bounds[-1], np.intp)
        for position, chunk_id in enumerate(chunk_ids.tolist()):
            symbols[bounds[: lengths[chunk_id]] + position] = chunks[chunk_id]
        symbol_chunk_ids = chunk_ids[
            np.arange(len(symbols)) - np.repeat(bounds[:-1], step_sizes)
        ]
        last_symbols = bounds[lengths[chunk_ids] - 1] + np.arange(len(chunk_ids))
        yield _PackedBatch(symbols, symbol_chunk_ids, bounds.tolist(), last_symbols)
