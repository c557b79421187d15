"""Initialize a warehouse and migrate existing tables into it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from raincheck.errors import SchemaError
from raincheck.runtime import files
from raincheck.runtime.session import run_concurrently
from raincheck.schemas import WAREHOUSE_TABLES, TableSpec
from raincheck.sources.table import Table


def create_warehouse(
    spark: SparkSession,
    root: str,
    read_existing: Callable[[TableSpec], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Create any missing warehouse tables under `root` and return all seven, keyed by name.

    `read_existing` reads a table from its previous location; its rows seed any table that has
    never been written. A null in a required column fails that table's entire copy.
    This is idempotent: rerunning it neither truncates a table nor loads one twice.
    """

    def create_table(spec: TableSpec) -> DataFrame:
        table = Table(spark, root, spec)
        schema_path = f"{table.path}/_schema.json"
        if not files.exists(spark, schema_path):
            files.write_text(spark, schema_path, spec.schema.json())
        elif files.read_text(spark, schema_path) != spec.schema.json():
            raise SchemaError(f"{table.path} was declared with other columns")
        if read_existing and not table.version():
            table.append(read_existing(spec))
        return table.read()

    tables = run_concurrently(
        spark, (partial(create_table, spec) for spec in WAREHOUSE_TABLES)
    )
    return {spec.name: df for spec, df in zip(WAREHOUSE_TABLES, tables)}
