"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

The code maps every 23-bit word to the 12-bit index of the unique codeword within Hamming distance
3. Decoding a word and its 23 single-bit flips gives its *neighbor indices*, of which there are
either one or six. Two words at distance 1 each have the other's index among their neighbor
indices. Two words at distance 2 share the index of an intermediate word.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then

- one segment is equal, and one of the other two differs in at most two bits; or
- two segments differ in exactly one bit each, and the third in at most two.

``coarse_keys`` covers the first condition of each case and ``finer_keys`` adds the second, so such
fingerprints always share a coarse key, and a finer key within that key's bucket.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11

# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# A coarse key packs a key type into the high bits and a payload into the low bits. Type s encodes
# segment s; type 3 + s encodes the other two segments.
_PAYLOAD_BITS, _COARSE_BITS = 24, 27

# Padding value for key matrices, since the number of keys varies by fingerprint.
NO_KEY = -1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (
            (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
        )
    return words


def _build_neighbor_table() -> np.ndarray:
    """Map each word below 2^11 to its own index, then its other neighbor indices or ``NO_KEY``."""
    masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(masks, weight)]
    )
    error_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    words = np.arange(1 << _CHECK_BITS)[:, None] ^ np.array([0, *masks])
    decoded = (words ^ error_by_syndrome[_compute_syndromes(words)]) >> _CHECK_BITS
    return np.array(
        [[*dict.fromkeys(row), *[NO_KEY] * 5][:6] for row in decoded.tolist()]
    )


_NEIGHBORS_BY_SYNDROME = _build_neighbor_table()


def get_neighbor_indices(words: np.ndarray) -> np.ndarray:
    """Return six columns per 23-bit word: its index, then other neighbor indices or ``NO_KEY``."""
    # The code is linear, so a word decodes to the same result as its syndrome, XOR a codeword.
    offsets = _NEIGHBORS_BY_SYNDROME[_compute_syndromes(words)]
    return np.where(
        offsets == NO_KEY, NO_KEY, offsets ^ (words >> _CHECK_BITS)[:, None]
    )


def coarse_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row of about 33 bucket keys per fingerprint, padded with ``NO_KEY``."""
    segments = _split_segments(fingerprints)
    keys = [
        (i << _PAYLOAD_BITS | segment)[:, None] for i, segment in enumerate(segments)
    ]

    # Of two words at distance 1, one has even Hamming weight. That word only needs to emit its own
    # index, because the other word's neighbor indices include it.
    indices = [get_neighbor_indices(segment) for segment in segments]
    for segment, neighbors in zip(segments, indices):
        neighbors[np.bitwise_count(segment) % 2 == 0, 1:] = NO_KEY
    for excluded in range(3):
        high = indices[excluded - 1][:, :, None]
        low = indices[excluded - 2][:, None, :]
        pair_keys = (3 + excluded) << _PAYLOAD_BITS | high << _INDEX_BITS | low
        keys.append(
            np.where((high == NO_KEY) | (low == NO_KEY), NO_KEY, pair_keys).reshape(
                -1, 36
            )
        )
    return np.hstack(keys)


def finer_keys(fingerprints: np.ndarray, coarse: np.ndarray) -> np.ndarray:
    """Extend one coarse key per fingerprint with the neighbor indices of the excluded segments."""
    key_type = coarse >> _PAYLOAD_BITS
    keys = []
    for i, segment in enumerate(_split_segments(fingerprints)):
        is_excluded = np.where(key_type < 3, key_type != i, key_type == 3 + i)[:, None]
        neighbors = get_neighbor_indices(segment)
        extended_keys = ((i + 1) << _INDEX_BITS | neighbors) << _COARSE_BITS | coarse[
            :, None
        ]
        keys.append(
            np.where(is_excluded & (neighbors != NO_KEY), extended_keys, NO_KEY)
        )
    return np.hstack(keys)


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS]
