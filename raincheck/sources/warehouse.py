"""The warehouse: staging, the star schema and the feature table under one folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from raincheck import schemas
from raincheck.plans.star import StarSchema
from raincheck.schemas import TableSpec
from raincheck.sources.dataset import read_table
from raincheck.sources.staging import StagingTable
from raincheck.sources.table import Table


class Warehouse:
    """The tables under `root`. An optional `base` dataset supplies initial rows, read in place."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self.staging = StagingTable(spark, root, base)
        self.facts = Table(spark, root, schemas.FACTS, base)
        self.dates = Table(spark, root, schemas.DIM_DATE, base)
        self.times = Table(spark, root, schemas.DIM_TIME, base)
        self.locations = Table(spark, root, schemas.DIM_LOCATION, base)
        self.categories = Table(spark, root, schemas.DIM_CATEGORY, base)
        self.features = Table(spark, root, schemas.FEATURES, base)

    @property
    def dimensions(self) -> tuple[Table, ...]:
        return self.dates, self.times, self.locations, self.categories

    def star(self) -> StarSchema:
        """Return a snapshot of the star schema.

        Fact batches are listed first, so every dimension row they reference is included.
        """
        return StarSchema(
            self.facts.read(), *(table.read() for table in self.dimensions)
        )

    def table(self, spec: TableSpec) -> Table:
        """Return an auxiliary table in this warehouse, such as a quarantine table."""
        return Table(self.spark, self.root, spec)


def read_star(spark: SparkSession, folder: str) -> StarSchema:
    """Read the star schema tables from a dataset folder."""
    return StarSchema(
        *(read_table(spark, folder, spec) for spec in schemas.STAR_TABLES)
    )
