"""A cheap, lossless prefilter that rules out corpus windows that cannot be duplicates.

A window's *anchor* (minimizer) is its half-length substring with the smallest hash. It depends
only on the window's content, so identical windows have the same anchor at the same offset, and
adjacent windows usually share one. Counting anchors across the corpus is therefore much cheaper
than counting windows, and a window whose anchor occurs once is unique. Hash collisions can cause
false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from raincheck.llm.arrays import run_starts, mix64
from raincheck.llm.blocks import TextBlock, TextBlocks
from raincheck.llm.packets import (
    PACKET_SCHEMA,
    ReceivedPackets,
    hash_to_partition,
    build_packets,
)

UNIQUE, REPEATED, COMMON = 0, 1, 2
COUNTS_PART = -1

# Small enough that a chunk's hashes stay in the CPU cache across passes.
_CHUNK_SIZE = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_BASE = 0x9E3779B97F4A7C15
_COUNT_DTYPE = np.dtype([("tag", "u4"), ("count", "u1")])


class Anchors(NamedTuple):
    """Each anchor's position (`place`), the `first` and `last` window it covers, its row and key.

    A key packs a partition id into the upper 32 bits and a hash into the lower 32 bits.
    """

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    key: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Anchors:
        return self._make(field[indexer] for field in self)

    def frequencies(self, packets: pa.Table) -> np.ndarray:
        """Return `UNIQUE`, `REPEATED` or `COMMON` per anchor, from `count_anchors` packets."""
        key_frequencies = ReceivedPackets.of(packets, np.dtype("u1")).records
        return key_frequencies[np.unique(self.key, return_inverse=True)[1]]


def anchor_length(window_size: int) -> int:
    return max(window_size // 2, 1)


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of `length` symbols by repeated doubling."""
    hashes = symbols = symbols.astype(np.uint64)
    span = 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64)) + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + symbols[span:]
            span += 1
    return mix64(hashes)


def find_anchors(
    symbols: np.ndarray, bounds: np.ndarray, window_size: int, num_partitions: int
) -> Anchors:
    """Find the anchors of all windows that do not cross a row boundary in `bounds`."""
    length = anchor_length(window_size)
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start in range(0, len(symbols) - window_size + 1, _CHUNK_SIZE):
        hashes = ngram_hashes(
            symbols[start : start + _CHUNK_SIZE + window_size - 1], length
        )
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minimum(packed_hashes, window_size - length + 1)
        first = run_starts(minima)
        positions = (minima[first] & _POSITION_MASK).astype(np.int64)
        chunk_results.append((positions + start, first + start, hashes[positions]))
    positions, first, hashes = map(np.concatenate, zip(*chunk_results))
    row = np.searchsorted(bounds, positions, side="right") - 1
    last = np.minimum(
        np.append(first, len(symbols))[1:] - 1, bounds[row + 1] - window_size
    )
    first = np.maximum(first, bounds[row])
    # Minima are biased toward small values, so rehash to avoid skew toward the first partitions.
    hashes = mix64(hashes)
    key = hash_to_partition(hashes, num_partitions) << 32 | hashes & 0xFFFFFFFF
    return Anchors(positions, first, last, row, key).take(first <= last)


def count_anchors(
    blocks: TextBlocks,
    get_anchors: Callable[[TextBlock], Anchors],
    once_per_row: bool = False,
    common: float = np.inf,
) -> DataFrame:
    """Return per-block packets marking anchors that repeat or occur at least `common` times.

    Counts are pre-aggregated per block, so even a hot key reaches its partition once per block.
    """

    def count_block(block: TextBlock) -> pa.Table:
        anchors = get_anchors(block)
        keys, key_idx = np.unique(anchors.key, return_inverse=True)
        if once_per_row:
            key_row_pairs = np.sort(key_idx << 32 | anchors.row)
            key_idx = key_row_pairs[run_starts(key_row_pairs)] >> 32
        counts = np.empty(len(keys), _COUNT_DTYPE)
        counts["tag"], counts["count"] = keys, np.bincount(
            key_idx, minlength=len(keys)
        ).clip(max=255)
        return build_packets(counts, keys >> 32, block.number, COUNTS_PART)

    def merge_counts(packets: pa.Table) -> pa.Table:
        received = ReceivedPackets.of(packets, _COUNT_DTYPE)
        tag_idx = np.unique(received.records["tag"], return_inverse=True)[1]
        total = np.bincount(tag_idx, received.records["count"])[tag_idx]
        frequency = np.select([total < 2, total < common], [UNIQUE, REPEATED], COMMON)
        return received.reply(frequency.astype(np.uint8))

    return (
        blocks.map(count_block, PACKET_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(merge_counts, PACKET_SCHEMA)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while step := min(span, width - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
