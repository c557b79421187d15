"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition sorts its SHA-256 digests into runs. In each round, `fan_in` adjacent reducers
exchange and merge runs, keeping one entry per digest with the smallest id. The reducers also
range-partition the digests, so each range is merged in its own binomial tree and no reducer holds
more than about one partition's digests. A duplicate group of any size is reduced to one entry per
run at the leaves.

Entries merge only if the text lengths and a second, independent hash also match. Duplicates are
then compared byte for byte. A mismatch fails the job to prevent data loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.llm.arrays import binary_array, flatten_binary, run_starts
from raincheck.llm.frames import (
    LAST_RANK,
    skew_aware_left_join,
    deduplicate_by_keys,
    bloom_prefilter,
    null_safe_id_key,
    utf8_bytes,
)
from raincheck.runtime.scratch import materialize_with_metrics

COLLISION = "different texts have the same digest"

_ENTRY = np.dtype(
    [
        ("digest", "S32"),
        ("length", "i4"),
        ("witness", "i8"),
        ("rank", "i8"),
        ("has_id", "?"),
        ("rows", "i8"),
    ]
)
_RUNS = "holder long, part long, run binary"
_WINNERS = "digest binary, rank long, group_size long"


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = 16,
    compare_texts: bool = True,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Each duplicate group keeps the row with the smallest id, or the largest with `keep_largest`.
    Verification shuffles the duplicated texts; `compare_texts=False` skips it and trusts the hashes.

    Null text is treated as empty, and texts are hashed in full regardless of length. A row with a
    null id is kept only if all ids in its group are null. Repeated rows are each counted, and
    exactly one is kept. Other columns are ignored, and empty input produces empty output.
    """
    rows = _compute_digests(docs, identifier, text)
    canonical_ids = _select_canonical_ids(rows, keep_largest, fan_in, compare_texts)
    joined = skew_aware_left_join(
        rows.select("id", "digest"), canonical_ids, "digest", "group_size", F.col("id")
    )
    is_first_occurrence = (
        F.row_number().over(Window.partitionBy("digest", "id").orderBy("id")) == 1
    )
    return joined.select(
        F.col("id").alias(identifier),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & is_first_occurrence).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = 16,
    compare_texts: bool = True,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    canonical_ids = _select_canonical_ids(
        _compute_digests(docs, identifier, text), keep_largest, fan_in, compare_texts
    )
    keys_to_keep = canonical_ids.select(
        null_safe_id_key("keep_id").alias("rank"), "digest"
    )
    duplicate_keys = canonical_ids.where(F.col("group_size") > 1).select("digest")
    return deduplicate_by_keys(
        docs,
        keys_to_keep,
        duplicate_keys,
        rank=null_safe_id_key(identifier),
        digest=text_digest(text),
    )


def text_digest(text: str) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return F.unhex(F.sha2(utf8_bytes(text), 256))


def _compute_digests(docs: DataFrame, identifier: str, text: str) -> DataFrame:
    return docs.select(
        F.col(identifier).cast("long").alias("id"),
        utf8_bytes(text).alias("text"),
        text_digest(text).alias("digest"),
    )


def _select_canonical_ids(
    rows: DataFrame, keep_largest: bool, fan_in: int, compare_texts: bool
) -> DataFrame:
    """Return each distinct `digest` with its `keep_id` and `group_size`."""

    def apply_sort_order(value: Column) -> Column:
        return F.bitwise_not(value) if keep_largest else value

    entries = rows.select(
        "digest",
        F.length("text").alias("length"),
        F.xxhash64("text").alias("witness"),
        F.coalesce(apply_sort_order(F.col("id")), F.lit(LAST_RANK)).alias("rank"),
        F.col("id").isNotNull().alias("has_id"),
    )
    keep_id = apply_sort_order(F.col("rank")).alias("keep_id")
    has_duplicates = F.col("group_size") > 1
    canonical_ids, metrics = materialize_with_metrics(
        _tree_merge(entries, fan_in).select("digest", keep_id, "group_size"),
        copied=F.count_if(has_duplicates),
    )
    if compare_texts and metrics["copied"]:
        candidates = bloom_prefilter(
            rows, canonical_ids.where(has_duplicates), "digest", metrics["copied"]
        )
        text_counts = (
            candidates.select("digest", "text").distinct().groupBy("digest").count()
        )
        if text_counts.where(F.col("count") > 1).count():
            raise ValueError(COLLISION)
    return canonical_ids


def _tree_merge(entries: DataFrame, fan_in: int) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    num_leaves = max(entries.rdd.getNumPartitions(), 2)
    num_rounds = math.ceil(math.log(num_leaves, fan_in))
    merge_factor = math.ceil(num_leaves ** (1 / num_rounds))

    def sort_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holder = TaskContext.get().partitionId() % merge_factor**num_rounds
        for batch in batches:
            yield from _partition_run(
                _merge_entries(_to_entries(batch)), holder // merge_factor, merge_factor
            ).to_batches()

    def merge_level(runs: DataFrame, num_ranges: int) -> DataFrame:
        def merge_and_partition(group: pa.Table) -> pa.Table:
            return _partition_run(
                _merge_entries(_decode_entries(group)),
                group["holder"][0].as_py() // merge_factor,
                num_ranges,
            )

        return runs.groupBy("holder", "part").applyInArrow(merge_and_partition, _RUNS)

    runs = entries.mapInArrow(sort_leaf, _RUNS)
    for level in range(2, num_rounds + 1):
        runs = merge_level(runs, merge_factor**level)
    return runs.groupBy("holder", "part").applyInArrow(_merge_root, _WINNERS)


def _to_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.ones(len(batch), _ENTRY)
    entries["digest"] = flatten_binary(batch["digest"])[0].view(_ENTRY["digest"])
    for name in ("length", "witness", "rank", "has_id"):
        entries[name] = batch[name].to_numpy(zero_copy_only=False)
    return entries


def _decode_entries(runs: pa.Table) -> np.ndarray:
    return flatten_binary(runs["run"])[0].view(_ENTRY)


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Merge entries into one per digest, sorted by digest, and check for hash collisions.

    The stable sort detects and merges presorted runs.
    """
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    starts = run_starts(entries["digest"])
    if len(starts) != len(
        run_starts(entries["digest"], entries["length"], entries["witness"])
    ):
        raise ValueError(COLLISION)
    merged = entries[starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], starts)
    merged["has_id"] = np.logical_or.reduceat(entries["has_id"], starts)
    merged["rows"] = np.add.reduceat(entries["rows"], starts)
    return merged


def _partition_run(run: np.ndarray, holder: int, num_ranges: int) -> pa.Table:
    """Partition a run into `num_ranges` equal digest ranges for the next round's reducers."""
    digest_prefix = (
        np.ascontiguousarray(run["digest"]).view(">u4")[::8].astype(np.int64)
    )
    range_ids = digest_prefix * num_ranges >> 32
    starts = run_starts(range_ids)
    slices = binary_array(run, np.append(starts, len(run)))
    return pa.table(
        {
            "holder": np.full(len(starts), holder),
            "part": range_ids[starts],
            "run": slices,
        }
    )


def _merge_root(runs: pa.Table) -> pa.Table:
    run = _merge_entries(_decode_entries(runs))
    digests = binary_array(run["digest"], np.arange(len(run) + 1))
    ranks = pa.array(run["rank"].copy(), mask=~run["has_id"])
    group_sizes = run["rows"].copy()
    return pa.table({"digest": digests, "rank": ranks, "group_size": group_sizes})
