"""Front coding and k-way merge of sorted runs with a longest common prefix (LCP) loser tree."""

from __future__ import annotations

import numpy as np

_EXHAUSTED = -1


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


def front_code(
    strings: np.ndarray, lengths: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Front-code each run of padded strings, returning the LCP lengths and the remaining bytes."""
    lcps = np.minimum(
        common_prefix_lengths(strings), np.minimum(lengths, np.roll(lengths, 1))
    )
    lcps[run_starts] = 0
    positions = np.arange(strings.shape[1], dtype=lengths.dtype)
    lcps = lcps.astype(lengths.dtype)
    return lcps, strings[(positions >= lcps[:, None]) & (positions < lengths[:, None])]


def merge_runs(
    lcps: list[int], tails: bytes, tail_offsets: list[int], run_offsets: list[int]
) -> tuple[list[int], list[int]]:
    """Merge non-empty front-coded runs, returning the sort order and the merged LCP array.

    Each tree node stores its loser and that loser's LCP with the winner. On the path from the
    last emitted string to the root, all stored LCPs are relative to that string, as is the front
    coding of its successor. The longer LCP therefore wins without a string comparison. Bytes are
    compared only when the LCPs tie, starting after the common prefix.
    """
    num_runs = len(run_offsets) - 1
    cursors = run_offsets[:-1]
    heads = [b""] * num_runs
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs
    order, merged_lcps = [], []
    pending_runs = iter(range(1, num_runs))
    run = 0
    while len(order) < len(lcps):
        index = cursors[run]
        if index < run_offsets[run + 1]:
            lcp = lcps[index]
            heads[run] = (
                heads[run][:lcp] + tails[tail_offsets[index] : tail_offsets[index + 1]]
            )
        else:
            lcp = _EXHAUSTED
        node = (run + num_runs) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    losers[node],
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                other_run = losers[node]
                if other_run is None:
                    losers[node] = run
                    break
                head = heads[run]
                other_head = heads[other_run]
                match_length = lcp
                try:
                    while head[match_length] == other_head[match_length]:
                        match_length += 1
                    other_is_smaller = other_head[match_length] < head[match_length]
                except IndexError:
                    other_is_smaller = len(other_head) < len(head)
                loser_lcps[node] = match_length
                if other_is_smaller:
                    losers[node], run = run, other_run
            node >>= 1
        else:
            order.append(cursors[run])
            merged_lcps.append(lcp)
            cursors[run] += 1
            continue
        # During tree initialization, a run stops at the first empty node; insert the next run.
        run = next(pending_runs)
    return order, merged_lcps
