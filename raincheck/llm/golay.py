"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of one of its 4,096
codewords. Two words at distance 2 or less are both within distance 1 of some word, and therefore
within distance 4 of that word's codeword. Keying each word by the indices of all codewords within
distance 4 (either one or six) guarantees that such words share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
TOLERATED_ERRORS, MAX_KEYS = 2, 6


class KeyLayout(NamedTuple):
    """Fingerprint bit positions for a key's exact-match part and its Golay-decoded segment."""

    exact: list[int]
    segment: list[int]


def key_layouts(max_distance: int, exact_blocks: int) -> list[KeyLayout]:
    """Build layouts such that fingerprints within `max_distance` bits share a key in at least one.

    The pigeonhole principle applies twice. Of `max_distance + exact_blocks` bit blocks, at least
    `exact_blocks` are error-free. The remaining bits are split into enough segments that one of
    them contains at most two errors.
    """
    blocks = np.array_split(np.arange(64), max_distance + exact_blocks)
    num_segments = max_distance // (TOLERATED_ERRORS + 1) + 1
    return [
        KeyLayout(exact.tolist(), segment[:WORD_BITS].tolist())
        for exact in map(np.concatenate, combinations(blocks, exact_blocks))
        for segment in np.array_split(np.setdiff1d(np.arange(64), exact), num_segments)
    ]


def error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    errors = errors[np.argsort(_syndromes(errors), kind="stable")]
    syndromes = _syndromes(errors)
    table = np.full((1 << CHECK_BITS, MAX_KEYS), -1)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table


def fuzzy_keys(
    fingerprints: np.ndarray, layouts: list[KeyLayout], patterns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield aligned arrays of keys and their fingerprints for each layout."""
    for layout_id, layout in enumerate(layouts):
        words = _gather_bits(fingerprints, layout.segment)
        errors = patterns[_syndromes(words)]
        row, pattern_index = np.nonzero(errors >= 0)
        codeword_index = (words[row] ^ errors[row, pattern_index]) >> CHECK_BITS
        exact = _gather_bits(fingerprints, layout.exact)[row]
        yield (exact << INDEX_BITS | codeword_index) * len(
            layouts
        ) + layout_id, fingerprints[row]


def _gather_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    packed = np.zeros(len(fingerprints), np.int64)
    for position, bit in enumerate(bits):
        packed |= (fingerprints >> bit & 1) << position
    return packed


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    remainders = words.copy()
    for shift in reversed(range(INDEX_BITS)):
        remainders ^= (remainders >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return remainders
