"""Store a corpus once as compressed blocks that later passes can read without a shuffle.

Blocks are bucketed by block id, so a join on that id shuffles only the other side. Recovering from
a lost executor only requires rereading its blocks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.arrays import lengths_to_offsets, flatten_binary
from raincheck.llm.frames import LAST_RANK, utf8_bytes
from raincheck.runtime.scratch import scratch_folder
from raincheck.runtime.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
# Sending an Arrow batch to Python keeps several copies in memory, all outside the executor's heap.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_SCHEMA = "block long, bytes long, rows binary, top_id long"


class TextBlock(NamedTuple):
    """A block of whole documents with their ids, concatenated bytes and byte offsets.

    `ranks` preserves the sort order of the ids, with nulls last.
    """

    number: int
    ids: pa.ChunkedArray
    ranks: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


class TextBlocks(NamedTuple):
    """Stored text blocks and the number of partitions (`lanes`) for shuffling their output.

    There is one partition per block's worth of text, so each receives about one block's output.
    Ids above `unused_id` are ranked one lower, which reserves the last rank for null ids.
    """

    stored: DataFrame
    lanes: int
    unused_id: int

    @classmethod
    def of(
        cls, docs: DataFrame, identifier: str, text: str, block_bytes: int
    ) -> TextBlocks:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, rows in iter_numbered_blocks(batches, "text", block_bytes):
                block = {
                    "block": [block_id],
                    "bytes": [rows.nbytes],
                    "rows": [serialize_rows(rows)],
                }
                yield pa.record_batch(
                    {**block, "top_id": pa.repeat(pc.max(rows["id"]), 1)}
                )

        rows = docs.select(
            F.col(identifier).cast("long").alias("id"), utf8_bytes(text).alias("text")
        )
        stored = store_blocks(rows.mapInArrow(serialize_blocks, _BLOCK_SCHEMA))
        total_bytes, max_id = stored.agg(F.sum("bytes"), F.max("top_id")).first()
        num_partitions = max(
            math.ceil((total_bytes or 0) / block_bytes),
            get_shuffle_partitions(docs.sparkSession),
        )
        return cls(
            stored,
            num_partitions,
            _find_unused_id(rows) if max_id == LAST_RANK else LAST_RANK,
        )

    def map(self, func: Callable[[TextBlock], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block and return the results as a DataFrame."""
        decode_block = partial(_decode_text_block, self.unused_id)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from func(decode_block(batch, row)).to_batches()

        return self.stored.mapInArrow(map_partition, schema)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[TextBlock, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with `messages` on `block` = `receiver` and apply `func` to each group."""
        decode_block = partial(_decode_text_block, self.unused_id)
        cogrouped = self.stored.groupBy("block").cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda block, rows: func(decode_block(block, 0), rows), schema
        )


def iter_numbered_blocks(
    batches: Iterator[pa.RecordBatch], text: str, block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each block from `rebatch_by_size` with an id that is unique across partitions."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    return zip(block_ids, rebatch_by_size(batches, text, block_bytes))


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], text: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each with the row that brings it to `block_bytes`.

    Blocks can span input batches, so short texts and small batches do not reduce the block size.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    buffered, remaining_bytes = [], block_bytes
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[text]).to_numpy()
        row_overhead = (batch.nbytes - lengths.sum()) // len(batch)
        offsets = lengths_to_offsets(lengths + row_overhead)
        start = 0
        while (
            end := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            block = pa.concat_batches([*buffered, batch[start:end]])
            buffered = []
            remaining_bytes = block_bytes
            start = end
            yield block
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.concat_batches(buffered)


def store_blocks(blocks: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage, bucketed by `block`, and read them back.

    Bucketing requires a catalog table. It is dropped immediately, which leaves the files in place.
    """
    spark = blocks.sparkSession
    table_name = f"raincheck_blocks_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    with _limit_arrow_batch_size(spark):
        blocks.write.bucketBy(
            min(get_shuffle_partitions(spark), max_buckets), "block"
        ).saveAsTable(
            table_name,
            format="parquet",
            path=scratch_folder(spark, "blocks"),
            compression="zstd",
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def serialize_rows(rows: pa.RecordBatch) -> bytes:
    """Serialize a record batch to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def deserialize_rows(value: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_py(), options=options).read_all()


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's Arrow batch size, restoring it even if uses overlap."""
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    new_limit = str(BATCH_BYTES)
    if previous_limit == new_limit:
        yield
        return
    spark.conf.set(_BATCH_BYTES_CONF, new_limit)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def _find_unused_id(rows: DataFrame) -> int:
    """Return an id that does not occur in `rows`."""
    candidates = rows.select(F.try_subtract("id", F.lit(1)).alias("id"))
    return (
        candidates.distinct()
        .subtract(rows.select("id").distinct())
        .agg(F.max("id"))
        .first()[0]
    )


def _decode_text_block(
    unused_id: int, stored: pa.Table | pa.RecordBatch, row: int
) -> TextBlock:
    rows = deserialize_rows(stored["rows"][row])
    ids = rows["id"].fill_null(0).to_numpy()
    ranks = np.where(rows["id"].is_valid(), ids - (ids > unused_id), LAST_RANK)
    return TextBlock(
        stored["block"][row].as_py(), rows["id"], ranks, *flatten_binary(rows["text"])
    )
