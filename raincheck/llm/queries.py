"""Queries that run each corpus operator on its full input table in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.exact_dedup import find_exact_duplicates, text_digest
from raincheck.llm.frames import utf8_bytes
from raincheck.llm.mixing import capped_weights, mix_sources
from raincheck.llm.neighbours import build_index, search
from raincheck.llm.quality import fit_quality_model, score_quality
from raincheck.llm.sharding import pack_shards
from raincheck.llm.simhash import find_near_duplicates
from raincheck.llm.substring_dedup import remove_repeated_words
from raincheck.llm.suffix_dedup import remove_repeated_bytes
from raincheck.llm.tables import (
    load_default_piece_model,
    held_out,
    read_corpus_table,
    read_training_labels,
)
from raincheck.llm.tokenization import encode
from raincheck.runtime.scratch import materialize


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_corpus_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", F.xxhash64(utf8_bytes("text")).alias("hash"))
    return encode(docs, load_default_piece_model(), decode_again=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.xxhash64("text") == F.col("hash")).alias("round_trip"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (Hamming distance up to 4)."""
    docs = read_corpus_table(spark, folder, "documents")
    groups = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    result = search(build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5)
    return result.neighbours.withColumns(
        {"leaf_visits": F.lit(result.visits), "calibrated_recall": F.lit(result.recall)}
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return find_exact_duplicates(
        read_corpus_table(spark, folder, "documents"), keep_largest=True
    )


def repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier; return counts and a checksum per document."""
    deduped = remove_repeated_words(
        read_corpus_table(spark, folder, "documents"), window=20
    )
    normalized = F.trim(F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training order, with each source's weight capped at twice the average."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, capped_weights(docs))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    doc_sizes = materialize(
        read_corpus_table(spark, folder, "documents").select(
            "doc_id",
            (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
            F.crc32(utf8_bytes("text")).alias("text_crc32"),
            text_digest("text").alias("digest"),
        )
    )
    packed = pack_shards(doc_sizes, F.col("digest"), F.col("size"), shards=8)
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return packed.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, folder))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def repeated_byte_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte sequences found in earlier documents; return counts and checksums."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, folder, "documents"), window=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
