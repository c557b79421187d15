"""Near-duplicate detection with SimHash fingerprints and Golay-code fuzzy keys.

Fingerprints are deduplicated first, and each distinct one gets several keys (see `golay`).
Fingerprints that share a key form candidate pairs, which are verified by Hamming distance and
grouped into connected components. No pair within the distance threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.llm import golay
from raincheck.llm.components import (
    LINK_SCHEMA,
    connected_components,
    contract_to_stars,
)
from raincheck.llm.frames import (
    skew_aware_left_join,
    deduplicate_by_keys,
    null_safe_id_key,
    utf8_bytes,
)
from raincheck.runtime.scratch import materialize, materialize_with_metrics
from raincheck.runtime.session import get_shuffle_partitions

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
# Keys are widened until a bucket averages at most this many unrelated fingerprints.
TARGET_BUCKET_SIZE = 32


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_size: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, 64-bit `fingerprint`, `component_id` and `component_size`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id`
    is the smallest id in the connected component. Buckets are compared in slices of about
    `slice_size` fingerprints, which bounds the work per task and does not affect the result.

    Null and blank texts have fingerprint zero, which is linked like any other. Text is never
    truncated, and tied bit votes resolve to 0. Rows with a null id are included, but
    `component_id` is null only if every id in the component is null. Duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    members = _assign_components(fingerprints, max_distance, slice_size)
    components = members.groupBy("root").agg(
        F.min("first.rank.id").alias("component_id"),
        F.sum("rows").alias("component_size"),
    )
    with_roots = skew_aware_left_join(
        fingerprints, members.drop("first"), "fingerprint", "rows", F.col("id")
    )
    result = skew_aware_left_join(
        with_roots, materialize(components), "root", "component_size", F.col("id")
    )
    return result.select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_size: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, per `find_near_duplicates` component."""
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    members = _assign_components(fingerprints, max_distance, slice_size)
    canonical_keys = (
        members.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    duplicate_keys = (
        fingerprints.select("content", F.lit(1).alias("rows"))
        .union(canonical_keys.select("content", F.lit(-1)))
        .groupBy("content")
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") > 0)
        .select("content")
    )
    text_hash = F.xxhash64(utf8_bytes(text_col))
    return deduplicate_by_keys(
        docs,
        canonical_keys,
        duplicate_keys,
        content=text_hash,
        rank=null_safe_id_key(id_col),
    )


def fingerprint(text_col: str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(value.as_py(), shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(utf8_bytes(text_col))


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, exact_blocks: int, slice_size: int
) -> DataFrame:
    """Return `LINK_SCHEMA` edges between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    layouts = golay.key_layouts(max_distance, exact_blocks)
    patterns = golay.error_patterns()

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, values in golay.fuzzy_keys(
                batch[0].to_numpy(), layouts, patterns
            ):
                yield pa.record_batch({"key": keys, "fingerprint": values})

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield contract_to_stars(
            pairs for b in batches for pairs in _find_similar_pairs(b[0], max_distance)
        )

    # Set the partition count explicitly: AQE coalesces by input size, but the keys are much larger.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    keyed = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    keyed = keyed.mapInArrow(generate_keys, "key long, fingerprint long")
    # Force a sort-merge join: Spark estimates the keys at the input size and would broadcast them.
    shared_keys = keyed.groupBy("key").count().where(F.col("count") > 1).hint("merge")
    num_slices = F.ceil(F.col("count") / slice_size)
    slice_id = F.pmod(F.xxhash64("fingerprint"), num_slices)
    tiles = (
        keyed.join(shared_keys, "key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .groupBy("key", F.least(slice_id, "other"), F.greatest(slice_id, "other"))
        .agg(F.collect_list("fingerprint").alias("tile"))
    )
    return tiles.select("tile").mapInArrow(verify_candidates, LINK_SCHEMA)


def choose_exact_blocks(num_fingerprints: int, max_distance: int) -> int:
    """Return the fewest exact blocks per key that keep random collisions rare.

    Using more blocks requires more keys per fingerprint.
    """
    for num_blocks in count(1):
        key_bits = 64 * num_blocks // (max_distance + num_blocks) + golay.INDEX_BITS
        if num_fingerprints * golay.MAX_KEYS <= TARGET_BUCKET_SIZE << key_bits:
            return num_blocks


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    return materialize(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.xxhash64(utf8_bytes(text_col)).alias("content"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )


def _assign_components(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Return each distinct fingerprint's row count (`rows`), `first` row and component `root`."""
    first_row = F.min(F.struct(null_safe_id_key("id").alias("rank"), "content")).alias(
        "first"
    )
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(first_row, F.count("*").alias("rows")),
        total=F.count("*"),
    )
    exact_blocks = choose_exact_blocks(metrics["total"], max_distance)
    edges = link_similar_fingerprints(distinct, max_distance, exact_blocks, slice_size)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots.hint("merge"), "fingerprint", "left")
    return materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    hashes = np.fromiter(hashes, np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _find_similar_pairs(tiles: pa.Array, max_distance: int) -> Iterator[np.ndarray]:
    """Yield pairs within `max_distance` in each tile, vectorized across tiles for each offset."""
    values = tiles.flatten().to_numpy()
    sizes = pc.list_value_length(tiles).to_numpy()
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    left = np.arange(len(values))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < tile_ends[left]]
        pairs = np.array([values[left], values[left + offset]])
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]
