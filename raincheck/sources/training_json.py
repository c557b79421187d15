"""Training and test sets as JSON records, with predictors and labels in separate folders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raincheck.plans.training_set import TEST, TRAIN, in_split
from raincheck.runtime.scratch import materialize
from raincheck.runtime.session import run_concurrently
from raincheck.schemas import FEATURES
from raincheck.weather import LABEL, LOG_LABEL, PREDICTORS


def _schemas() -> dict[str, StructType]:
    key_fields = StructType.fromDDL("timestamp STRING, city STRING").fields
    predictor_fields = [field for field in FEATURES.schema if field.name in PREDICTORS]
    return {
        "predictors": StructType([*key_fields, *predictor_fields]),
        "labels": StructType([*key_fields]).add(LOG_LABEL, "double"),
    }


def write_training_json(split_df: DataFrame, folder: str) -> None:
    """Write `<split>_predictors` and `<split>_labels` for both splits into a new `folder`."""
    records = materialize(
        split_df.withColumns(
            {"timestamp": F.col("timestamp").cast("string"), LOG_LABEL: F.log1p(LABEL)}
        )
    )

    def write(split: str, part: str, schema: StructType) -> None:
        records.where(in_split(split)).select(*schema.names).write.json(
            f"{folder}/{split}_{part}"
        )

    writes = (
        partial(write, split, *part)
        for split in (TRAIN, TEST)
        for part in _schemas().items()
    )
    run_concurrently(split_df.sparkSession, writes)


def read_training_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read both splits and join predictors to labels; return one row per key with its `split`."""

    def read_split(split: str) -> DataFrame:
        predictors, labels = (
            spark.read.json(f"{folder}/{split}_{part}", schema, mode="FAILFAST")
            for part, schema in _schemas().items()
        )
        return predictors.join(labels, list(FEATURES.key)).withColumn(
            "split", F.lit(split)
        )

    combined_df = read_split(TRAIN).unionByName(read_split(TEST))
    return combined_df.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
