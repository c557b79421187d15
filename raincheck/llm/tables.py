"""Readers for a dataset folder's corpus tables, and settings shared by queries and the pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.piece_model import PieceModel

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """True for the holdout set: the third of documents whose labels must not be trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").where(~held_out())


def load_default_piece_model(folder: str | None = None) -> PieceModel:
    """Load the 32,000-piece BPE model from `folder`, which defaults to $TOKENIZER_DIR."""
    return PieceModel.load(
        Path(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
