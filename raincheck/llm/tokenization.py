"""SentencePiece encoding and decoding of whole corpora.

Encoding segments each distinct word of the corpus once (see `lattice`). Documents are stored in
dictionary-encoded blocks: a list of distinct words and a sequence of indices into it. Token ids
for a bounded number of the most common words are broadcast; ids for other words are sent to the
blocks that contain them. This avoids shuffling document text and hot keys on frequent words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from raincheck.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    list_array,
    run_starts,
)
from raincheck.llm.blocks import (
    serialize_rows,
    iter_numbered_blocks,
    store_blocks,
    deserialize_rows,
)
from raincheck.llm.frames import utf8_bytes
from raincheck.llm.lattice import MAX_WORD_CHARACTERS, build_piece_table, segment_words
from raincheck.llm.packets import PACKET_SCHEMA, ReceivedPackets, build_packets
from raincheck.llm.piece_model import NORMAL, UNKNOWN, PieceModel, WordSplitter
from raincheck.runtime.session import get_shuffle_partitions

# A word is a broadcast candidate if it is repeated in at least this fraction of the blocks.
COMMON_WORD_THRESHOLD = 1 / 64
# Splitting and decoding use many times their input size in memory, so they run in small batches.
TEXT_BATCH_SIZE = 128
# A word that is not broadcast is segmented once per range of 4,096 input partitions that uses it,
# which bounds the list of blocks collected for each word.
_BLOCK_RANGE_BITS = 44
_ENCODED_WORD_DTYPE = np.dtype([("number", "u4"), ("ids", "u1")])
_BLOCK_SCHEMA = (
    "block long, rows binary, sequence binary, words array<string>, repeated long"
)


def encode(
    docs: DataFrame,
    model: PieceModel,
    decode_again: bool = False,
    broadcast_words: int = 1 << 18,
    block_bytes: int = 8 << 20,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with `token_ids`, matching the SentencePiece library's output.

    No BOS or EOS ids are added. Out-of-vocabulary characters use byte fallback, or the unknown id
    if the model has no byte pieces. The rare words longer than `MAX_WORD_CHARACTERS` are encoded
    by the library. With `decode_again`, the same task also decodes the ids back into the text
    column for round-trip checks. `broadcast_words` and `block_bytes` bound memory usage and do not
    affect the result.

    Null and empty texts produce no ids, and long texts are never truncated. Ties between merges go
    to the leftmost. Duplicate rows are preserved. All other columns pass through, nulls included,
    except an existing `token_ids` column, which is replaced. Empty input produces empty output.
    """
    spark = docs.sparkSession
    splitter = WordSplitter.of(model)
    aliased = docs.withColumn(text, utf8_bytes(text)).toDF(
        *map("c{}".format, range(len(docs.columns)))
    )
    original_names = dict(zip(aliased.columns, docs.columns))
    text_alias = next(
        new for new, old in original_names.items() if old.lower() == text.lower()
    )
    passthrough_cols = [
        new
        for new, old in original_names.items()
        if new != text_alias and old.lower() != "token_ids"
    ]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in iter_numbered_blocks(batches, text_alias, block_bytes):
            texts = (
                value.as_py().decode(errors="replace") for value in rows[text_alias]
            )
            normalized = (
                model.normalize(list(batch))
                for batch in batched(texts, TEXT_BATCH_SIZE)
            )
            yield _build_word_block(
                block_id, rows.select(passthrough_cols), map(splitter.split, normalized)
            )
        pa.default_memory_pool().release_unused()

    blocks = store_blocks(
        aliased.select(text_alias, *passthrough_cols).mapInArrow(
            build_blocks, _BLOCK_SCHEMA
        )
    )
    pieces = build_piece_table(spark, model)
    common_words = segment_words(
        _find_common_words(blocks, broadcast_words), pieces, model
    )
    common_words = common_words.select("word", "ids").toArrow()
    common_words_bc = spark.sparkContext.broadcast(common_words.combine_chunks())
    rare_words = (
        blocks.select("block", F.posexplode("words").alias("number", "word"))
        .where(F.length("word") <= MAX_WORD_CHARACTERS)
        .join(
            F.broadcast(spark.createDataFrame(common_words.select(["word"]))),
            "word",
            "left_anti",
        )
        .withColumn("copy", F.shiftright("block", _BLOCK_RANGE_BITS))
        .repartition(get_shuffle_partitions(spark), "word", "copy")
        .groupBy("word", "copy")
        .agg(F.collect_list(F.struct("block", "number")).alias("askers"))
    )
    encoded_words = segment_words(rare_words, pieces, model).select(
        F.inline("askers"), "ids"
    )
    id_type = np.min_scalar_type(len(model.pieces))
    encoded_words = encoded_words.mapInArrow(
        partial(_build_token_id_packets, id_type), f"{PACKET_SCHEMA}, ids binary"
    )

    schema = (
        aliased.select(passthrough_cols)
        .schema.toNullable()
        .add("token_ids", ArrayType(IntegerType()))
    )
    decoder = _make_decoder(model) if decode_again else None
    if decoder:
        schema.add(text_alias, "string")

    def encode_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        batches = _iter_token_batches(
            model,
            block,
            _lookup_token_ids(model, block, common_words_bc.value, packets),
        )
        if decoder:
            batches = (
                batch.append_column(text_alias, decoder(batch["token_ids"]))
                for batch in batches
            )
        return pa.Table.from_batches(list(batches))

    cogrouped = blocks.groupBy("block").cogroup(encoded_words.groupBy("receiver"))
    return cogrouped.applyInArrow(encode_block, schema).toDF(
        *(original_names.get(c, c) for c in schema.names)
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for null input.

    This inverts `encode` up to the model's normalization, which always turns U+2581 into a space.
    Control ids are skipped, null and out-of-range ids are treated as unknown, and invalid UTF-8
    is replaced with U+FFFD.
    """
    decoder = _make_decoder(model)

    @F.arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    column = F.col(token_ids) if isinstance(token_ids, str) else token_ids
    return decode_pieces(column.cast("array<int>"))


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces, kinds = model.surfaces(), model.kinds
    strip_prefix = model.adds_prefix or model.squeezes_spaces
    # The second half of the table is for a text's first piece, with the added space stripped.
    initial_surfaces = [
        surface.removeprefix(b" ") if strip_prefix and kind == NORMAL else surface
        for surface, kind in zip(surfaces, kinds)
    ]
    is_empty = np.array(
        [
            not surface
            for surface in (initial_surfaces if model.squeezes_spaces else surfaces)
        ]
    )
    table = pa.array(surfaces + initial_surfaces, pa.large_binary())
    unknown_id = model.kinds.index(UNKNOWN)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(kinds)), ids, unknown_id)
        starts, ends = row_offsets[:-1], row_offsets[1:]
        while (in_bounds := starts < ends).any():
            starts, ends = starts[in_bounds], ends[in_bounds]
            still_empty = is_empty[ids[starts]]
            ids[starts] += len(kinds)
            starts = starts[still_empty] + 1
            ends = ends[still_empty]
        data, byte_offsets = flatten_binary(table.take(ids))
        texts = binary_array(data, byte_offsets[row_offsets])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [value.decode(errors="replace") for value in texts.to_pylist()]
            )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def decode_all(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists) or 1, TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [decode_batch(id_lists.slice(start, TEXT_BATCH_SIZE)) for start in starts]
        )

    return decode_all


def _build_word_block(
    block_id: int,
    passthrough: pa.RecordBatch,
    splits: Iterator[tuple[pa.Array, np.ndarray]],
) -> pa.RecordBatch:
    """Dictionary-encode a block's words.

    Indices are assigned by frequency and split into byte planes, which compresses best.
    """
    words, counts = zip(*splits)
    words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    frequency = np.zeros(len(words.dictionary), np.int64)
    np.add.at(frequency, words.indices.to_numpy(), 1)
    order = np.argsort(-frequency, kind="stable")
    sequence = np.argsort(order).astype("<u4")[words.indices.to_numpy()]
    planes = np.ascontiguousarray(sequence.view(np.uint8).reshape(-1, 4).T)
    return pa.record_batch(
        {
            "block": [block_id],
            "rows": [
                serialize_rows(
                    passthrough.append_column("words", pa.array(np.concatenate(counts)))
                )
            ],
            "sequence": [
                serialize_rows(pa.record_batch(list(planes), names=list("0123")))
            ],
            "words": list_array(
                words.dictionary.take(order), np.array([0, len(order)])
            ),
            "repeated": [int(np.count_nonzero(frequency > 1))],
        }
    )


def _find_common_words(blocks: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` words that are repeated in the most blocks.

    The threshold bounds the number of candidates regardless of corpus size.
    """
    return (
        blocks.select(
            F.explode(F.slice("words", 1, F.col("repeated").cast("int"))).alias("word")
        )
        .where(F.length("word") <= MAX_WORD_CHARACTERS)
        .groupBy("word")
        .count()
        .where(F.col("count") >= COMMON_WORD_THRESHOLD * blocks.count())
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .repartition(get_shuffle_partitions(blocks.sparkSession), "word")
        .select("word", F.lit(0).alias("copy"))
    )


def _build_token_id_packets(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("block")
        receivers = batch["block"].to_numpy()
        records = np.empty(len(batch), _ENCODED_WORD_DTYPE)
        records["number"], records["ids"] = batch["number"], pc.list_value_length(
            batch["ids"]
        )
        offsets = lengths_to_offsets(records["ids"])[
            np.append(run_starts(receivers), len(batch))
        ]
        ids = binary_array(batch["ids"].flatten().to_numpy().astype(id_type), offsets)
        yield from build_packets(records, receivers, sender=0).append_column(
            "ids", ids
        ).to_batches()


def _lookup_token_ids(
    model: PieceModel, block: pa.Table, common_words: pa.Table, packets: pa.Table
) -> pa.Array:
    """Resolve token ids for a block's distinct words from the broadcast, packets or fallback."""
    words = block["words"][0].values
    indices = (
        pc.index_in(words, common_words["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    packets, records, _ = ReceivedPackets.of(packets, _ENCODED_WORD_DTYPE)
    indices[records["number"]] = len(common_words) + np.arange(len(records))
    rare_ids = flatten_binary(packets["ids"])[0].view(
        np.min_scalar_type(len(model.pieces))
    )
    rare_ids = list_array(rare_ids.astype(np.int32), lengths_to_offsets(records["ids"]))
    unmatched = np.flatnonzero(indices < 0)
    indices[unmatched] = len(common_words) + len(records) + np.arange(len(unmatched))
    fallback_ids = _encode_fallback_words(model, words.take(unmatched).to_pylist())
    list_type = pa.list_(pa.int32())
    chunks = [
        *common_words["ids"].cast(list_type).chunks,
        rare_ids,
        pa.array(fallback_ids, list_type),
    ]
    return pa.concat_arrays(chunks).take(indices)


def _iter_token_batches(
    model: PieceModel, block: pa.Table, ids_by_word: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield a block's rows with their token ids in small batches."""
    planes = [
        plane.to_numpy() for plane in deserialize_rows(block["sequence"][0]).columns
    ]
    unknown_id, start = None if model.byte_ids else model.kinds.index(UNKNOWN), 0
    for batch in deserialize_rows(block["rows"][0]).to_batches(TEXT_BATCH_SIZE):
        word_offsets = lengths_to_offsets(batch["words"].to_numpy())
        sequence = np.column_stack(
            [plane[start : start + word_offsets[-1]] for plane in planes]
        )
        encoded_words, start = (
            ids_by_word.take(sequence.view("<u4").ravel()),
            start + word_offsets[-1],
        )
        ids = encoded_words.values.to_numpy()
        row_offsets = encoded_words.offsets.to_numpy()[word_offsets]
        if unknown_id is not None:
            ids, row_offsets = _merge_unknowns(ids, row_offsets, unknown_id)
        yield batch.drop_columns("words").append_column(
            "token_ids", list_array(ids, row_offsets)
        )


def _encode_fallback_words(model: PieceModel, words: list[str]) -> list[list[int]]:
    """Encode words that are too long for a lattice or are a single out-of-vocabulary character."""
    long_word_ids = iter(
        model.encode_directly([word for word in words if len(word) > 1])
    )
    byte_ids = model.byte_ids
    unknown_ids = [model.kinds.index(UNKNOWN)]

    def encode_character(character: str) -> list[int]:
        return (
            [byte_ids[byte] for byte in character.encode()] if byte_ids else unknown_ids
        )

    return [
        next(long_word_ids) if len(word) > 1 else encode_character(word)
        for word in words
    ]


def _merge_unknowns(
    ids: np.ndarray, row_offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text into a single id."""
    keep_mask = ids != unknown_id
    keep_mask[
        run_starts(
            ids, np.repeat(np.arange(len(row_offsets) - 1), np.diff(row_offsets))
        )
    ] = True
    return ids[keep_mask], lengths_to_offsets(keep_mask)[row_offsets]
