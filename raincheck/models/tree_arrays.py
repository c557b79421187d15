"""One task's share of a city's trees, grown on arrays by the rules that `growth` states in SQL."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa

from raincheck.models.forest import ForestParams
from raincheck.weather import PREDICTORS

BIN_BITS = 6
BINS = 1 << BIN_BITS
QUANTILES = BINS * 3 // 4
LABEL_SCALE = 2**32
# A smaller drop in squared error than this is rounding noise.
MIN_GAIN = 1e-12
# The distribution function of how often a bootstrap draws one row: Poisson with mean 1.
POISSON_CDF = list(accumulate(1 / (math.e * math.factorial(n)) for n in range(8)))
# Trees grow together up to this many (row, tree) pairs, which keeps their arrays in the cache.
SAMPLE_BATCH_SIZE = 1 << 15

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def predictor_subsets(params: ForestParams) -> list[tuple[int, ...]]:
    """The sets of predictors of which a node draws one to try."""
    return list(
        combinations(range(len(PREDICTORS)), min(params.max_features, len(PREDICTORS)))
    )


def min_split_rows(params: ForestParams) -> int:
    return max(params.min_samples_split or 2, 2 * params.min_samples_leaf)


def grow_tree_subset(
    rows: pa.Table, trees: np.ndarray, subsets: np.ndarray, params: ForestParams
) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Tree numbers and their nodes, from all of a city's predictors, `label`s and `timestamp`s."""
    columns = [rows[name].to_numpy().astype(float) for name in PREDICTORS]
    edges = np.array([_bin_edges(column) for column in columns])
    bins = np.array(list(map(np.searchsorted, edges, columns)))
    width = np.int32 if -(2**31) <= params.random_state < 2**31 else np.int64
    seed = _xxhash64(np.array([params.random_state], width), np.array([42]))
    labels = rows["label"].to_numpy()
    moments = rows["timestamp"].to_numpy()
    turns = min(len(trees) * len(rows) // SAMPLE_BATCH_SIZE + 1, len(trees))
    for some in np.array_split(trees, turns):
        weights = _bootstrap_weights(moments, some, seed)
        filled = weights.any(axis=1)
        if filled.any():
            seeds = _xxhash64(some[filled], seed)
            levels = _grow_tree_levels(
                bins, edges, labels, weights[filled], seeds, subsets, params
            )
            yield some[filled], _listed(*map(np.concatenate, zip(*levels)))


def _xxhash64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """What SQL's `xxhash64` gives for one more int or long after the columns that gave `seed`."""

    def rotated(bits: np.ndarray, by: int) -> np.ndarray:
        return bits << by | bits >> 64 - by

    state = seed.view(np.uint64) + (_P5 + values.itemsize)
    if values.dtype == np.int32:
        state = (
            rotated(state ^ values.view(np.uint32).astype(np.uint64) * _P1, 23) * _P2
            + _P3
        )
    else:
        state = (
            rotated(state ^ rotated(values.view(np.uint64) * _P2, 31) * _P1, 27) * _P1
            + _P4
        )
    for shift, factor in ((33, _P2), (29, _P3), (32, 1)):
        state = (state ^ state >> shift) * factor
    return state.view(np.int64)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """A predictor's bin edges, padded with infinity."""
    values, counts = np.unique(column, return_counts=True)
    ends_quantile = counts.cumsum() * QUANTILES % len(column) < counts * QUANTILES
    below, above = values[:-1], values[1:]
    chosen = np.sort(np.lexsort((below - above, ~ends_quantile[:-1]))[: BINS - 1])
    edges = np.full(BINS, np.inf)
    edges[: len(chosen)] = below[chosen] / 2 + above[chosen] / 2
    return edges


def _bootstrap_weights(
    moments: np.ndarray, trees: np.ndarray, seed: np.ndarray
) -> np.ndarray:
    """How often each tree draws each row."""

    def draw(seeds: np.ndarray) -> np.ndarray:
        return np.where(np.isnat(moments), seeds, _xxhash64(moments, seeds))

    chance = draw(_xxhash64(trees, seed)[:, None]) / 2.0**64 + 0.5
    weights = sum((chance > share).view(np.int8) for share in POISSON_CDF)
    drawn = moments[np.lexsort((moments, draw(seed)))[: BINS - 1]]
    drawn = np.sort(drawn[~np.isnat(drawn)])
    if len(drawn):
        turn = trees % len(drawn)
        is_first = np.searchsorted(drawn, drawn[turn]) == turn
        weights = np.maximum(
            weights, (moments == drawn[turn, None]) & is_first[:, None]
        )
    return weights.astype(np.int64)


def _grow_tree_levels(
    bins: np.ndarray,
    edges: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    seeds: np.ndarray,
    subsets: np.ndarray,
    params: ForestParams,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Per level, its nodes' tree, value, predictor (-1 for a leaf), threshold and gain."""
    slot, row = np.nonzero(weights)
    weight = weights[slot, row]
    value = weights @ labels / weights.sum(axis=1) / LABEL_SCALE
    tree = np.arange(len(seeds))
    node = np.ones(len(seeds), np.int64)
    for _ in range(params.max_depth):
        is_open = np.bincount(slot) >= min_split_rows(params)
        if not is_open.any():
            break
        kept = np.flatnonzero(is_open[slot])
        slot = slot[kept]
        row = row[kept]
        weight = weight[kept]
        tried = subsets[_xxhash64(node, seeds[tree]) % len(subsets)].T
        binned = bins.take((tried * len(labels)).take(slot, axis=1) + row)
        parent, choice, last_left_bin, gains, values = _find_best_splits(
            slot, binned, weight, weight * labels[row], params.min_samples_leaf
        )
        predictor, place = np.full((2, len(node)), -1)
        threshold, gain = np.zeros((2, len(node)))
        predictor[parent], place[parent] = tried[choice, parent], np.arange(len(parent))
        threshold[parent], gain[parent] = edges[predictor[parent], last_left_bin], gains
        yield tree, value, predictor, threshold, gain

        kept = np.flatnonzero((place >= 0)[slot])
        slot = place[slot[kept]]
        row = row[kept]
        weight = weight[kept]
        slot = 2 * slot + (binned[choice[slot], kept] > last_left_bin[slot])
        tree = tree[parent].repeat(2)
        value = values.ravel()
        node = (2 * node[parent, None] + [0, 1]).ravel()
    yield tree, value, np.full(len(node), -1), *np.zeros((2, len(node)))


def _find_best_splits(
    slot: np.ndarray,
    binned: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, ...]:
    """The nodes that split, with the row of `binned`, last left bin, gain and both sides' values.

    One sort lines the samples up by node, predictor and bin. A cut lies wherever only the bin
    changes, and running sums give its sides. Of a node's equally good cuts, the last one wins.
    """
    choices, samples = binned.shape
    choice_bits = choices.bit_length()
    sample_bits = samples.bit_length()
    keys = (binned | np.arange(choices)[:, None] << BIN_BITS) << sample_bits
    keys |= slot << choice_bits + BIN_BITS + sample_bits | np.arange(samples)
    keys = np.sort(keys, axis=None)
    order = keys & (1 << sample_bits) - 1
    keys = keys >> sample_bits
    change = keys[1:] ^ keys[:-1]
    cut = np.flatnonzero((change > 0) & (change < BINS))
    line = keys[cut] >> BIN_BITS
    owner = line >> choice_bits
    choice = line & (1 << choice_bits) - 1
    sizes = np.bincount(slot)
    start = (choices * (sizes.cumsum() - sizes))[owner] + choice * sizes[owner]
    middle, stop = cut + 1, start + sizes[owner]

    def sides(amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before = np.zeros(len(order) + 1, np.int64)
        amounts[order].cumsum(out=before[1:])
        at_cut = before[middle]
        return at_cut - before[start], before[stop] - at_cut

    (left_weight, right_weight), (left_total, right_total) = sides(weight), sides(total)
    left = left_total / left_weight / LABEL_SCALE
    right = right_total / right_weight / LABEL_SCALE
    gain = (
        left_weight / (left_weight + right_weight) * right_weight * (left - right) ** 2
    )
    gain[np.minimum(middle - start, stop - middle) < min_leaf] = 0
    highest = np.zeros(len(sizes))
    np.maximum.at(highest, owner, gain)
    best = np.flatnonzero((gain == highest[owner]) & (gain > MIN_GAIN))
    best = best[np.diff(owner[best], append=-1) != 0]
    last_left_bin = (keys[cut[best]] % BINS + keys[middle[best]] % BINS - 1) // 2
    values = np.column_stack([left[best], right[best]])
    return owner[best], choice[best], last_left_bin, gain[best], values


def _listed(tree: np.ndarray, *fields: np.ndarray) -> pa.ListArray:
    """The nodes of all levels as one breadth-first list per tree."""
    order = np.argsort(tree, kind="stable")
    tree, value, predictor, threshold, gain = (
        field[order] for field in (tree, *fields)
    )
    leaf = predictor < 0
    starts = np.append(0, np.bincount(tree).cumsum())
    # A tree has one node more than twice its splits, so its start tells how many splits precede.
    right_child = (2 * np.cumsum(~leaf) - (starts[tree] - tree)).astype(np.int32)
    nodes = {
        "feature": pa.array(PREDICTORS).take(pa.array(predictor, mask=leaf)),
        "threshold": pa.array(threshold, mask=leaf),
        "left_child": pa.array(right_child - 1, mask=leaf),
        "right_child": pa.array(right_child, mask=leaf),
        "value": pa.array(value),
        "gain": pa.array(
            gain / np.where(leaf, 1, np.bincount(tree, gain)[tree]), mask=leaf
        ),
    }
    structs = pa.StructArray.from_arrays(list(nodes.values()), list(nodes))
    return pa.ListArray.from_arrays(starts.astype(np.int32), structs)
