"""Tests for splitting a corpus into stored blocks."""

from __future__ import annotations

import pyarrow as pa
import pytest

from raincheck.llm.blocks import TextBlocks, rebatch_by_size
from tests.llm.corpus import documents


def split_into_blocks(
    table: pa.Table, batch_rows: int, block_bytes: int
) -> list[pa.RecordBatch]:
    return list(
        rebatch_by_size(iter(table.to_batches(batch_rows)), "text", block_bytes)
    )


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_blocks_are_independent_of_input_batch_size(batch_rows):
    table = pa.table(
        {"text": [bytes(size) for size in (400, 400, 400, 5000, 0, 0, 999, 7)]}
    )
    blocks = split_into_blocks(table, batch_rows, 1000)
    assert [len(block) for block in blocks] == [3, 1, 3, 1]
    assert pa.Table.from_batches(blocks) == table


def test_non_text_columns_count_toward_block_size():
    table = pa.table({"text": [b""] * 10, "image": [bytes(500)] * 10})
    assert [len(block) for block in split_into_blocks(table, 10, 1000)] == [2] * 5


def test_short_texts_share_one_block_and_session_config_is_unchanged(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    docs_df = documents(spark, [(n, "short") for n in range(25_000)], partitions=1)
    assert TextBlocks.of(docs_df, "doc_id", "text", 1 << 20).stored.count() == 1
    assert spark.conf.get(config_key) == original_value
