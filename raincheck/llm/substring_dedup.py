"""Word-level substring deduplication using suffix automata.

The reference text consists of the first occurrence of every repeated sequence in the corpus. It is
split into shards, a suffix automaton is built per shard, and later text is streamed through the
automata. Wherever the matching statistics reach the window length, the maximal span is removed.

Matching every document against every shard would be quadratic, so hashing first identifies the
`source` document where each repeated window first occurs, and a candidate segment is matched only
against its source's shard. A size-limited automaton of the hottest sources is broadcast, so their
segments are matched without a shuffle. Every other shard is replicated to the tasks that process
its segments.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.llm.anchors import (
    UNIQUE,
    Anchors,
    count_anchors,
    find_anchors,
    ngram_hashes,
)
from raincheck.llm.arrays import lengths_to_offsets, ranges, run_starts
from raincheck.llm.automaton import SuffixAutomaton
from raincheck.llm.blocks import BLOCK_BYTES, TextBlock, TextBlocks
from raincheck.llm.frames import HOT_KEYS
from raincheck.llm.packets import (
    PACKET_SCHEMA,
    ReceivedPackets,
    hash_to_partition,
    build_packets,
)
from raincheck.llm.spans import SPANS_TYPE, Spans
from raincheck.runtime.scratch import materialize, materialize_with_metrics
from raincheck.runtime.session import get_shuffle_partitions

_SIGHTING = np.dtype(
    [("hash", "u8"), ("rank", "i8"), ("place", "u4"), ("several", "?")]
)
_SOURCE = np.dtype([("place", "u4"), ("source", "i8")])
_STRETCHES = (
    "source long, original boolean, words binary, bytes long, receiver long,"
    " sites array<struct<place: long, row: long, rank: long>>"
)
_MATCHES = "receiver long, row long, rank long, start long, end long, unmatched binary"
_MATCH = pa.struct(
    [*((name, pa.int64()) for name in ("receiver", "row", "rank", "start", "end"))]
    + [("unmatched", pa.binary())]
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    shard_bytes: int = 1 << 20,
    broadcast_bytes: int = 1 << 18,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    Earlier means in a row with a smaller id, or at a lower offset in the same row. Words are split
    on ASCII whitespace and compared without normalization. For each input row, the output has its
    id, `n_words`, `n_removed`, the removed `spans` as [start, end) word offsets, and the remaining
    `text`, in which each word keeps its trailing whitespace. The three `*_bytes` parameters bound
    the data held per task and do not affect the result.

    Null text is treated as empty, and text is never truncated. Rows with a null id sort last. Rows
    with the same id, including duplicate rows, are not deduplicated against each other. Other
    columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = TextBlocks.of(docs, id_col, text, block_bytes)
    lanes = blocks.lanes

    def find_block_anchors(block: TextBlock) -> Anchors:
        words, bounds = _split_words(block)
        return find_anchors(_word_hashes(words), bounds, window, lanes)

    frequencies = count_anchors(blocks, find_block_anchors)
    occurrences = blocks.deliver(
        frequencies, partial(_emit_window_occurrences, window, lanes), PACKET_SCHEMA
    )
    sources = occurrences.groupBy("receiver").applyInArrow(
        _resolve_first_occurrences, PACKET_SCHEMA
    )
    segments = blocks.deliver(
        sources, partial(_find_candidate_segments, window), _STRETCHES
    )
    matches = materialize(_match_shards(segments, window, shard_bytes, broadcast_bytes))
    schema = f"id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
    return (
        blocks.deliver(_compute_removal_spans(matches), _remove_word_spans, schema)
        .withColumn("text", F.col("text").cast("string"))
        .withColumnRenamed("id", id_col)
    )


def _split_words(block: TextBlock) -> tuple[list[bytes], np.ndarray]:
    """Return a block's words as a flat list, along with the row offsets into that list."""
    data = block.data.tobytes()
    words = []
    bounds = [0]
    for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
        words += data[start:end].split()
        bounds.append(len(words))
    return words, np.array(bounds)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _emit_window_occurrences(
    window: int, lanes: int, block: TextBlock, mail: pa.Table
) -> pa.Table:
    """Emit each distinct window that may repeat, with the block's smallest id containing it."""
    words, bounds = _split_words(block)
    word_hashes = _word_hashes(words)
    anchors = find_anchors(word_hashes, bounds, window, lanes)
    anchors = anchors.take(anchors.frequencies(mail) != UNIQUE)
    num_windows = anchors.last - anchors.first + 1
    positions = ranges(anchors.first, num_windows)
    ranks = np.repeat(block.ranks[anchors.row], num_windows)
    hashes = ngram_hashes(word_hashes, window)[positions]
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    occurrences = np.empty(len(starts), _SIGHTING)
    occurrences["hash"], occurrences["place"] = (
        hashes[order[starts]],
        positions[order[starts]],
    )
    occurrences["rank"] = np.minimum.reduceat(ranks[order], starts)
    occurrences["several"] = np.diff(starts, append=len(order)) > 1
    return build_packets(
        occurrences, hash_to_partition(occurrences["hash"], lanes), block.number
    )


def _resolve_first_occurrences(packets: pa.Table) -> pa.Table:
    """Reply to the sending blocks with the smallest id that contains each repeated window."""
    received = ReceivedPackets.of(packets, _SIGHTING)
    hashes, inverse = np.unique(received.records["hash"], return_inverse=True)
    min_ranks = np.full(len(hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, inverse, received.records["rank"].copy())
    replies = np.empty(len(inverse), _SOURCE)
    replies["place"], replies["source"] = received.records["place"], min_ranks[inverse]
    return received.reply(
        replies, only=np.bincount(inverse, 1 + received.records["several"])[inverse] > 1
    )


def _find_candidate_segments(window: int, block: TextBlock, mail: pa.Table) -> pa.Table:
    """Merge consecutive repeated windows with the same source into segments.

    Segments flagged `original` form the reference text.
    """
    words, bounds = _split_words(block)
    hashes = ngram_hashes(_word_hashes(words), window)
    lookup = ReceivedPackets.of(mail, _SOURCE).records
    lookup_idx = (
        pc.index_in(hashes, pa.array(hashes[lookup["place"]])).fill_null(-1).to_numpy()
    )
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    positions = np.flatnonzero(
        (lookup_idx >= 0) & (rows[: len(hashes)] == rows[window - 1 :])
    )
    lookup_idx, rows = lookup_idx[positions], rows[positions]
    sources = lookup["source"][lookup_idx]
    ranks = block.ranks[rows]
    original_mask = np.zeros(len(positions), bool)
    original_mask[np.unique(rows << 32 | lookup_idx, return_index=True)[1]] = True
    original_mask &= ranks == sources

    starts = run_starts(
        positions - np.arange(len(positions)), rows, sources, original_mask
    )
    lengths = np.diff(starts, append=len(positions)) + window - 1
    runs = (
        column[starts].tolist()
        for column in (sources, original_mask, positions, rows, ranks)
    )
    locations = defaultdict(list)
    for length, source, is_original, position, row, rank in zip(
        lengths.tolist(), *runs
    ):
        segment = b" ".join(words[position : position + length])
        locations[source, is_original, segment].append((position, row, rank))
    location_type = pa.struct([(name, pa.int64()) for name in ("place", "row", "rank")])
    fields = [("source", pa.int64()), ("original", pa.bool_()), ("words", pa.binary())]
    fields += [
        ("bytes", pa.int64()),
        ("receiver", pa.int64()),
        ("sites", pa.list_(location_type)),
    ]
    segments = [
        (*key, len(key[-1]), block.number, locs) for key, locs in locations.items()
    ]
    return pa.Table.from_struct_array(pa.array(segments, pa.struct(fields)))


def _match_shards(
    segments: DataFrame, window: int, shard_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Match each non-original segment against the automaton of its source's shard."""
    spark = segments.sparkSession
    segments, metrics = materialize_with_metrics(segments, bytes=F.sum("bytes"))
    hot_sources = F.broadcast(_plan_hot_sources(segments, shard_bytes, broadcast_bytes))
    segments = segments.join(hot_sources, "source", "left")
    segments = segments.fillna({"broadcast": False, "copies": 1})
    reference_rows = segments.where("broadcast AND original").select("words").collect()
    automaton = SuffixAutomaton.of(bytes(row.words).split() for row in reference_rows)
    automaton_bc = spark.sparkContext.broadcast(tuple(automaton))

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match(
                SuffixAutomaton(*automaton_bc.value), batch, window
            ).to_batches()

    def match_shard(shard: pa.Table) -> pa.Table:
        reference = shard["words"].filter(shard["original"]).to_pylist()
        candidates = shard.filter(pc.invert(shard["original"]))
        return _match(
            SuffixAutomaton.of(map(bytes.split, reference)), candidates, window
        )

    num_partitions = get_shuffle_partitions(spark)
    num_shards = max(math.ceil((metrics["bytes"] or 0) / shard_bytes), num_partitions)
    salt_expr = "array(pmod(xxhash64(receiver, words), copies))"
    sharded = (
        segments.where("NOT broadcast")
        .withColumn(
            "copy",
            F.expr(f"explode(IF(original, sequence(0L, copies - 1), {salt_expr}))"),
        )
        .withColumn("shard", F.pmod(F.xxhash64("source", "copy"), F.lit(num_shards)))
        .repartition(num_partitions, "shard")
    )
    broadcast_matches = segments.where("broadcast AND NOT original").mapInArrow(
        match_broadcast, _MATCHES
    )
    return broadcast_matches.union(
        sharded.groupBy("shard").applyInArrow(match_shard, _MATCHES)
    )


def _plan_hot_sources(
    segments: DataFrame, shard_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Decide whether each hot source fits the broadcast budget, or how many replicas it needs."""
    hot_sources = (
        segments.groupBy("source")
        .agg(
            F.expr("sum(IF(original, bytes, 0)) AS supply"),
            F.expr("sum(IF(original, 0, bytes)) AS demand"),
        )
        .orderBy(F.desc("demand"), "source")
        .limit(HOT_KEYS)
    )
    remaining_bytes, plans = broadcast_bytes, []
    for source, reference_bytes, candidate_bytes in hot_sources.collect():
        can_broadcast = reference_bytes <= remaining_bytes
        remaining_bytes -= reference_bytes if can_broadcast else 0
        plans.append(
            (
                source,
                can_broadcast,
                candidate_bytes // max(shard_bytes, reference_bytes) + 1,
            )
        )
    schema = pa.struct(
        [("source", pa.int64()), ("broadcast", pa.bool_()), ("copies", pa.int64())]
    )
    return segments.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(plans, schema))
    )


def _match(
    automaton: SuffixAutomaton, candidates: pa.Table | pa.RecordBatch, window: int
) -> pa.Table:
    """Return each segment's maximal matched spans, plus its unmatched windows and their text."""
    matches = []
    for segment in candidates.select(["words", "receiver", "sites"]).to_pylist():
        words = segment["words"].split()
        lengths = np.fromiter(
            automaton.matching_statistics(words), np.int64, len(words)
        )
        matched = lengths[window - 1 :] >= window
        starts, spans = run_starts(matched).tolist(), []
        for start, end in zip(starts, [*starts[1:], len(matched)]):
            if matched[start]:
                spans.append((start, end + window - 1, None))
            else:
                for i in range(start, end):
                    spans.append((i, i + window, b" ".join(words[i : i + window])))
        for offset, row, rank in map(dict.values, segment["sites"]):
            row_key = segment["receiver"], row, rank
            matches += [
                (*row_key, offset + start, offset + end, text)
                for start, end, text in spans
            ]
    return pa.Table.from_struct_array(pa.array(matches, _MATCH))


def _compute_removal_spans(matches: DataFrame) -> DataFrame:
    """Return the spans to remove: all matched spans, plus duplicates among unmatched windows.

    A window is unmatched only if its hash collides with a different, earlier window. All of its
    occurrences are then unmatched, so deduplicating them by text keeps the result exact.
    """
    unmatched = matches.where(F.col("unmatched").isNotNull())
    sources = unmatched.groupBy("unmatched").agg(F.min("rank").alias("source"))
    first_in_row = F.min("start").over(
        Window.partitionBy("unmatched", "receiver", "row")
    )
    duplicates = (
        unmatched.join(sources, "unmatched")
        .withColumn("first", first_in_row)
        .where("rank > source OR start > first")
    )
    span_cols = ["receiver", "start", "end"]
    return (
        matches.where(F.col("unmatched").isNull())
        .select(span_cols)
        .union(duplicates.select(span_cols))
    )


def _remove_word_spans(block: TextBlock, removals: pa.Table) -> pa.Table:
    in_word = (block.data != 0x20) & ((block.data < 0x09) | (block.data > 0x0D))
    after_boundary = np.append(True, ~in_word)
    after_boundary[block.bounds] = True
    word_starts = np.flatnonzero(in_word & after_boundary[:-1])
    n_words = np.diff(np.searchsorted(word_starts, block.bounds))
    start = removals["start"].to_numpy()
    end = removals["end"].to_numpy()
    word_spans = Spans.covering(start, end, lengths_to_offsets(n_words))
    byte_ends = np.append(word_starts, len(block.data))[word_spans.end]
    byte_ends = np.minimum(byte_ends, block.bounds[word_spans.row + 1])
    byte_spans = Spans(
        word_starts[word_spans.start], byte_ends, word_spans.row, block.bounds
    )
    return pa.table(
        {
            "id": block.ids,
            "n_words": n_words,
            "n_removed": word_spans.removed_per_row(),
            "spans": word_spans.listed_per_row(),
            "text": byte_spans.cut_from(block.data),
        }
    )
