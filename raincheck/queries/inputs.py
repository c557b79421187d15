"""Input readers and scratch storage helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raincheck import schemas
from raincheck.models.registry import Registry
from raincheck.runtime.scratch import scratch_folder
from raincheck.schemas import TableSpec
from raincheck.sources.dataset import read_table, repartition_for_parsing
from raincheck.sources.warehouse import Warehouse, read_star


def read_for_parsing(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table of JSON strings and repartition it for parallel parsing."""
    return repartition_for_parsing(read_table(spark, folder, spec), spec.key[0])


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_star(spark, folder).readings()


def read_stored_features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, schemas.FEATURES)


def tracking_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, schemas.TRACKING_LOG)


def read_lookup_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the site list and the holiday calendar."""
    return read_table(spark, folder, schemas.SITES), read_table(
        spark, folder, schemas.HOLIDAYS
    )


def create_scratch_warehouse(
    spark: SparkSession, base_folder: str | None = None
) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"), base_folder)


def create_scratch_registry(
    spark: SparkSession, base_folder: str | None = None
) -> Registry:
    return Registry(spark, scratch_folder(spark, "registry"), base_folder)
