"""Exact substring deduplication across documents using a distributed sparse suffix array.

Identical windows have identical anchors (see `anchors`), so only suffixes that start at an anchor
shared by multiple documents need sorting, truncated at the end of that anchor's last window. Each
block sorts its suffixes into front-coded runs, one per lane (logical partition). All suffixes with
the same anchor go to one lane, which merges its runs with a loser tree that also yields longest
common prefix (LCP) lengths (see `suffix_runs`). Each suffix is shuffled with its lead, the few
bytes before the anchor. Two windows are identical if their suffixes match up to the window end
and their leads match back to the window start.

An anchor shared by very many documents is a hot key that would skew its lane. Its windows are
instead sorted as separate suffixes and hash-partitioned by their full content, and each block
deduplicates its suffixes before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from raincheck.llm.anchors import (
    COMMON,
    COUNTS_PART,
    REPEATED,
    Anchors,
    anchor_length,
    count_anchors,
    find_anchors,
)
from raincheck.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    ranges,
    run_starts,
    mix64,
)
from raincheck.llm.blocks import BLOCK_BYTES, TextBlock, TextBlocks
from raincheck.llm.packets import (
    PACKET_SCHEMA,
    ReceivedPackets,
    hash_to_partition,
    build_packets,
)
from raincheck.llm.spans import SPANS_TYPE, Spans
from raincheck.llm.suffix_runs import front_code, merge_runs, common_prefix_lengths
from raincheck.runtime.scratch import materialize
from raincheck.runtime.session import get_shuffle_partitions

SORT_BATCH_BYTES = 16 << 20
_RUN_SCHEMA = f"{PACKET_SCHEMA}, tails binary, leads binary"


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    common_documents: int = 16_384,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` UTF-8 bytes that also occurs in a row with a smaller id.

    Returns one row per input row with its id, `n_bytes`, `n_removed`, the maximal removed `spans`
    as [start, end) offsets, and the `kept` bytes, which may not be valid UTF-8. Matches never span
    row boundaries, and duplicates within a single row are kept. An anchor found in at least
    `common_documents` documents is treated as a hot key; neither that threshold nor `block_bytes`
    affects the result.

    Null text is treated as empty, and long texts are never truncated. Null ids sort last. Rows
    with the same id, including duplicate rows, are not deduplicated against each other. Other
    columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = TextBlocks.of(docs, id_col, text, block_bytes)
    layout = _SuffixLayout(window, blocks.lanes)
    frequencies = materialize(
        count_anchors(
            blocks, layout.anchors, once_per_row=True, common=common_documents
        )
    )
    # Set the partition count explicitly: AQE coalesces by size, but the merge is slow per byte.
    matches = (
        blocks.deliver(frequencies, partial(_build_sorted_runs, layout), _RUN_SCHEMA)
        .repartition(get_shuffle_partitions(docs.sparkSession), "receiver")
        .groupBy("receiver")
        .applyInArrow(lambda packets: _merge_partition(layout, packets), PACKET_SCHEMA)
    )
    schema = f"id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    deduplicated = blocks.deliver(
        frequencies.union(matches), partial(_remove_byte_spans, layout), schema
    )
    return deduplicated.withColumnRenamed("id", id_col)


class _SuffixLayout(NamedTuple):
    window: int
    lanes: int

    @property
    def max_lead(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.window - anchor_length(self.window)

    @property
    def header(self) -> np.dtype:
        """Suffix header dtype: shared prefix length, suffix length, lead length and minimum id."""
        length_dtype = np.min_scalar_type(self.window)
        return np.dtype(
            [
                ("shared", length_dtype),
                ("length", length_dtype),
                ("lead", length_dtype),
                ("rank", "i8"),
            ]
        )

    @property
    def verdict(self) -> np.dtype:
        """Match result dtype: the number of duplicate bytes `before` and `after` a suffix start."""
        length_dtype = np.min_scalar_type(self.window)
        return np.dtype([("before", length_dtype), ("after", length_dtype)])

    def anchors(self, block: TextBlock) -> Anchors:
        return find_anchors(block.data, block.bounds, self.window, self.lanes)


class _Suffixes(NamedTuple):
    """Distinct suffixes sorted by lane and content, with their reversed leads and occurrences."""

    lane: np.ndarray
    headers: np.ndarray
    strings: np.ndarray
    leads: np.ndarray
    sites: Anchors
    suffix_of_site: np.ndarray


def _iter_candidate_suffixes(
    layout: _SuffixLayout, block: TextBlock, frequencies: pa.Table
) -> Iterator[_Suffixes]:
    """Yield a block's candidate duplicate suffixes in one or more sorted, size-bounded batches."""
    anchors = layout.anchors(block)
    frequency = anchors.frequencies(frequencies)
    repeated = anchors.take(frequency == REPEATED)
    common = anchors.take(frequency == COMMON)
    padded = np.pad(block.data, (layout.max_lead, layout.window))
    context_view = sliding_window_view(padded, layout.max_lead + layout.window)
    batch_size = SORT_BATCH_BYTES // context_view.shape[1] + 1
    for start in range(0, len(repeated.row) or 1, batch_size):
        yield _sort_suffixes(
            layout,
            context_view,
            block.ranks,
            repeated.take(slice(start, start + batch_size)),
            False,
        )
    batch_size = batch_size // (layout.max_lead + 1) + 1
    for start in range(0, len(common.row), batch_size):
        batch = common.take(slice(start, start + batch_size))
        counts = batch.last - batch.first + 1
        positions = ranges(batch.first, counts)
        windows = Anchors(
            positions,
            positions,
            positions,
            batch.row.repeat(counts),
            batch.key.repeat(counts),
        )
        yield _sort_suffixes(layout, context_view, block.ranks, windows, True)


def _sort_suffixes(
    layout: _SuffixLayout,
    context_view: np.ndarray,
    ranks: np.ndarray,
    sites: Anchors,
    partition_by_content: bool,
) -> _Suffixes:
    window = layout.window
    max_lead = layout.max_lead
    length_dtype = layout.header["length"]
    lengths = (sites.last + window - sites.place).astype(length_dtype)
    lead_lengths = (sites.place - sites.first).astype(length_dtype)
    context = context_view[sites.place]
    # Zero-padding and appending the length makes each string sort after all of its prefixes.
    suffix_fields = [
        ("string", "u1", (window,)),
        ("length", length_dtype.newbyteorder(">")),
    ]
    keys = np.empty(
        len(context),
        [*suffix_fields, ("leads", "u1", (max_lead,)), ("lead", length_dtype)],
    )
    keys["string"] = context[:, max_lead:] * _length_mask(lengths, window)
    keys["leads"] = context[:, :max_lead][:, ::-1] * _length_mask(
        lead_lengths, max_lead
    )
    keys["length"], keys["lead"] = lengths, lead_lengths
    key_bytes = keys.view(f"S{keys.itemsize}")
    _, distinct, suffix_of_site = np.unique(
        key_bytes, return_index=True, return_inverse=True
    )

    if partition_by_content:
        weights = mix64(np.arange(1, window + 1, dtype=np.uint64))
        lane = hash_to_partition(
            mix64(keys["string"][distinct] @ weights), layout.lanes
        )
    else:
        lane = sites.key[distinct] >> 32
    lane_order = np.argsort(lane, kind="stable")
    keys = key_bytes[distinct[lane_order]].view(keys.dtype)
    suffix_of_site = np.argsort(lane_order)[suffix_of_site]
    min_ranks = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, suffix_of_site, ranks[sites.row])
    headers = np.zeros(len(keys), layout.header)
    headers["length"], headers["lead"], headers["rank"] = (
        keys["length"],
        keys["lead"],
        min_ranks,
    )
    return _Suffixes(
        lane[lane_order], headers, keys["string"], keys["leads"], sites, suffix_of_site
    )


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=lengths.dtype) < lengths[:, None]


def _build_sorted_runs(
    layout: _SuffixLayout, block: TextBlock, frequencies: pa.Table
) -> pa.Table:
    packets = []
    for part, suffixes in enumerate(
        _iter_candidate_suffixes(layout, block, frequencies)
    ):
        lane, headers, strings, leads, *_ = suffixes
        starts = run_starts(lane)
        run_offsets = np.append(starts, len(lane))
        headers["shared"], tails = front_code(strings, headers["length"], starts)
        tails = binary_array(
            tails,
            lengths_to_offsets(headers["length"] - headers["shared"])[run_offsets],
        )
        leads = leads[_length_mask(headers["lead"], layout.max_lead)]
        leads = binary_array(leads, lengths_to_offsets(headers["lead"])[run_offsets])
        header_packets = build_packets(headers, lane, block.number, part)
        packets.append(
            header_packets.append_column("tails", tails).append_column("leads", leads)
        )
    return pa.concat_tables(packets)


def _merge_partition(layout: _SuffixLayout, packets: pa.Table) -> pa.Table:
    """Merge a lane's runs and return, per suffix, the windows also found under a smaller id."""
    received = ReceivedPackets.of(packets, layout.header)
    headers = received.records
    order, lcps = merge_runs(
        headers["shared"].tolist(),
        flatten_binary(received.packets["tails"])[0].tobytes(),
        lengths_to_offsets(headers["length"] - headers["shared"]).tolist(),
        received.bounds.tolist(),
    )
    order, lcps = np.array(order), np.array(lcps)
    leads = np.zeros((len(headers), layout.max_lead + 1), np.uint8)
    leads[_length_mask(headers["lead"], layout.max_lead + 1)] = flatten_binary(
        received.packets["leads"]
    )[0]
    matches = np.empty(len(headers), layout.verdict)
    matches[order] = _flag_repeated_windows(layout, headers[order], lcps, leads[order])
    return received.reply(matches)


def _flag_repeated_windows(
    layout: _SuffixLayout, headers: np.ndarray, lcps: np.ndarray, leads: np.ndarray
) -> np.ndarray:
    """Compute the duplicate byte range of each sorted suffix, one window offset at a time."""
    lead_order = np.argsort(leads.view(f"S{leads.shape[1]}").ravel(), kind="stable")
    lead_lcps = common_prefix_lengths(leads[lead_order])
    lead_positions = np.argsort(lead_order)
    lengths, lead_lengths, ranks = (
        headers[name].copy() for name in ("length", "lead", "rank")
    )
    before, after = np.zeros((2, len(headers)), lengths.dtype)
    for offset in range(layout.max_lead + 1):
        min_length = layout.window - offset
        candidates = np.flatnonzero((lead_lengths >= offset) & (lengths >= min_length))
        lead_groups = np.cumsum(lead_lcps < offset)[lead_positions[candidates]]
        window_keys = np.cumsum(lcps < min_length)[candidates] << 32 | lead_groups
        key_order = np.argsort(window_keys, kind="stable")
        candidates = candidates[key_order]
        starts = run_starts(window_keys[key_order])
        sizes = np.diff(starts, append=len(candidates))
        duplicates = candidates[
            ranks[candidates]
            > np.minimum.reduceat(ranks[candidates], starts).repeat(sizes)
        ]
        before[duplicates], after[duplicates] = offset, np.maximum(
            after[duplicates], min_length
        )
    return np.rec.fromarrays([before, after], dtype=layout.verdict)


def _remove_byte_spans(
    layout: _SuffixLayout, block: TextBlock, mail: pa.Table
) -> pa.Table:
    """Remove a block's duplicate spans, re-sorting its suffixes to align with the match results."""
    is_count_packet = pc.equal(mail["part"], COUNTS_PART)
    pending = ReceivedPackets.of(
        mail.filter(pc.invert(is_count_packet)), layout.verdict
    ).records
    batch_spans = []
    for suffixes in _iter_candidate_suffixes(
        layout, block, mail.filter(is_count_packet)
    ):
        sites = suffixes.sites
        suffix_indices = suffixes.suffix_of_site
        matches, pending = np.split(pending, [len(suffixes.headers)])
        # A match result applies to the block's smallest id with that suffix. For larger ids, all
        # of the suffix's windows are duplicates.
        is_duplicate = block.ranks[sites.row] > suffixes.headers["rank"][suffix_indices]
        start = np.where(
            is_duplicate, sites.first, sites.place - matches["before"][suffix_indices]
        )
        end = np.where(
            is_duplicate,
            sites.last + layout.window,
            sites.place + matches["after"][suffix_indices],
        )
        batch_spans.append(
            Spans.covering(start[start < end], end[start < end], block.bounds)[:2]
        )
    spans = Spans.covering(*map(np.concatenate, zip(*batch_spans)), block.bounds)
    return pa.table(
        {
            "id": block.ids,
            "n_bytes": np.diff(block.bounds),
            "n_removed": spans.removed_per_row(),
            "spans": spans.listed_per_row(),
            "kept": spans.cut_from(block.data),
        }
    )
