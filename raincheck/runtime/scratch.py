"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from raincheck.errors import RaincheckError
from raincheck.runtime.files import resolve_hadoop_path

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

# Observed metrics are serialized to JSON, which encodes timestamps and values like NaN as strings.
_TO_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_JSON_DECODERS = {"timestamp_ntz": datetime.fromisoformat, "double": float}


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path under the shared folder that `spark.checkpoint.dir` names."""
    parent = (
        _scope_folder.get() or f"{_get_checkpoint_root(spark).rstrip('/')}/raincheck"
    )
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RaincheckError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="raincheck-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for the block's intermediate results and delete it on exit.

    DataFrames materialized inside the block cannot be used after it exits.
    """
    with _temporary_folder(spark, "run") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def _temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    folder = scratch_folder(spark, purpose)
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def materialize(rows: DataFrame, **options: int | str) -> DataFrame:
    """Write `rows` to shared scratch storage and return a DataFrame backed by those files.

    `options` are passed to the Parquet writer.
    """
    return _round_trip_parquet(
        rows, scratch_folder(rows.sparkSession, "intermediate"), **options
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the block and delete the files on exit."""
    with _temporary_folder(rows.sparkSession, "brief") as folder:
        yield _round_trip_parquet(rows, f"{folder}/rows")


def _round_trip_parquet(
    rows: DataFrame, folder: str, **options: int | str
) -> DataFrame:
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **aggs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics during the write, avoiding an extra pass."""
    agg_columns = [agg.alias(name) for name, agg in aggs.items()]
    observation = Observation()
    metrics_json = F.to_json(F.struct(*agg_columns), _TO_JSON_OPTIONS).alias("totals")
    materialized_df = materialize(rows.observe(observation, metrics_json))
    metrics = json.loads(observation.get["totals"])
    for name, dtype in rows.agg(*agg_columns).dtypes:
        if dtype in _JSON_DECODERS and metrics[name] is not None:
            metrics[name] = _JSON_DECODERS[dtype](metrics[name])
    return materialized_df, metrics


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the block exits. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
