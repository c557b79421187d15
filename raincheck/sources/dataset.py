"""Readers for dataset folders that contain one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raincheck.errors import EmptyInputError
from raincheck.schemas import TableSpec


def table_path(folder: str, spec: TableSpec) -> str:
    return f"{folder.rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(table_path(folder, spec))


def read_validated_table(
    spark: SparkSession, folder: str, spec: TableSpec
) -> DataFrame:
    """Read a table, raising an error if it is empty or missing a declared column."""
    df = spec.conform(spark.read.parquet(table_path(folder, spec)))
    if df.isEmpty():
        raise EmptyInputError(f"{spec.name} has no rows")
    return df


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def repartition_for_parsing(df: DataFrame, column: str) -> DataFrame:
    """Repartition `df` by `column` so that parsing uses every core.

    JSON compresses so well that a few megabytes of Parquet can take one task seconds to parse.
    Input with at least one partition per core, as any large scan has, is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, column)
