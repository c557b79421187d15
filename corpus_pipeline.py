"""Convert raw documents to token IDs for training: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the dataset directory.
`run` materializes each stage's result under `spark.checkpoint.dir` for the next stage to read.

    spark-submit --py-files raincheck.zip corpus_pipeline.py DATASET OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.exact_dedup import drop_exact_duplicates
from raincheck.llm.mixing import capped_weights, mix_sources
from raincheck.llm.quality import drop_low_quality, fit_quality_model
from raincheck.llm.simhash import drop_near_duplicates
from raincheck.llm.tables import (
    load_default_piece_model,
    read_corpus_table,
    read_training_labels,
)
from raincheck.llm.tokenization import encode
from raincheck.runtime.scratch import materialize, scratch_scope
from raincheck.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the dataset's labels and drop documents scoring below 0.5.

    Null text is scored as empty text, and identical texts get the same result. If no document
    is labelled, the classifier cannot be trained and all documents are kept.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, treating null as empty and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs, keep_largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources larger than twice the average and sort the result in mixture order.

    A null source is treated like any other source. Sampling is without replacement.
    """
    packed_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return (
        mix_sources(packed_df, capped_weights(docs))
        .orderBy("slot")
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with `token_ids` and `n_tokens`. Null and empty texts yield no tokens.

    Sorting by `sequence` restores the documents' stored order, which is the mixture order. These
    three columns overwrite any existing columns with the same names.
    """
    encoded = encode(
        docs.withColumn("sequence", _file_order_key(docs)), load_default_piece_model()
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", filter_quality),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", balance_sources),
    ("sentencepiece encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents. Extra columns pass through every stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _file_order_key(docs: DataFrame) -> Column:
    """Build a sort key from Parquet part number and row index; Spark reads files in any order."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    part_number = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return F.shiftleft(F.coalesce(part_number, F.lit(0)), 33) + metadata["row_index"]


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
