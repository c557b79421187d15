"""File-based tables with atomic writes, safe for jobs that can fail at any point.

Each write is a regular Spark write to a new subfolder and is committed once Spark creates its
`_SUCCESS` marker. Readers never see partial writes, and no file is overwritten or deleted. A table
supports one writer at a time. Streams cannot see the marker, so each commit also writes a small
notification file containing its version number.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raincheck.operators.keys import get_max_id, last_per_key, new_rows
from raincheck.runtime import files
from raincheck.schemas import TableSpec
from raincheck.sources.dataset import empty_table, read_table

# Partition column for tables partitioned by the date of a timestamp column.
DATE_PARTITION_COLUMN = "partition_date"


class ColumnRange(NamedTuple):
    """An inclusive range of `column` values from `low` to `high`. Empty if the bounds are None."""

    column: str
    low: object
    high: object

    @classmethod
    def of(cls, df: DataFrame, column: str) -> ColumnRange:
        bounds = (agg(column).cast("string") for agg in (F.min, F.max))
        return cls(column, *df.agg(*bounds).first())

    def select(self, df: DataFrame) -> DataFrame:
        """Filter `df` to this range, using literal bounds to allow predicate pushdown."""
        dtype = df.schema[self.column].dataType
        bounds = (
            None if bound is None else str(bound) for bound in (self.low, self.high)
        )
        return df.where(
            F.col(self.column).between(*(F.lit(bound).cast(dtype) for bound in bounds))
        )


class Batch(NamedTuple):
    """One write: an `append` of new rows, or a `snapshot` of the whole table."""

    number: int
    kind: str
    attempt: str
    label: str

    @classmethod
    def parse(cls, folder: str) -> Batch:
        number, kind, attempt, label = folder.removeprefix("batch=").split("-", 3)
        return cls(int(number), kind, attempt, label)

    @property
    def folder(self) -> str:
        return f"batch={self.number:08d}-{self.kind}-{self.attempt}-{self.label}"


class Table:
    """A table defined by `spec` and stored in its own folder under `root`.

    If `base` is given, that dataset folder supplies the initial rows. They are read in place and
    never modified, so adopting a large table requires no copy.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, base: str | None = None
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self.notices = f"{self.path}/_notices"
        self.base = base

    @classmethod
    def at(cls, spark: SparkSession, path: str, spec: TableSpec) -> Table | None:
        """Return the new or existing table at `path`, or None if the path holds plain files."""
        table_entries = files.list_matching_names(spark, path, "{batch=*,_notices}")
        if not table_entries and files.exists(spark, path):
            return None
        root, _, name = path.rstrip("/").rpartition("/")
        return cls(
            spark, root if "/" in path.rstrip("/") else ".", replace(spec, name=name)
        )

    def read(self, within: ColumnRange | None = None) -> DataFrame:
        """Read the current rows, optionally `within` a range. Later writes are not visible."""
        batches = self.batches()
        snapshot_indices = [
            i for i, batch in enumerate(batches) if batch.kind == "snapshot"
        ]
        if snapshot_indices or self.base is None:
            df = self.scan(batches[max(snapshot_indices, default=0) :], within)
        else:
            df = read_table(self.spark, self.base, self.spec)
            df = df.unionByName(self.scan(batches, within)) if batches else df
        return within.select(df) if within else df

    def last_id(self, column: str) -> int:
        """Return the maximum of an id column that increases across writes, or 0 for an empty table.

        Only the latest batch is scanned, unless it is empty.
        """
        latest_batch = self.batches()[-1:]
        max_id = get_max_id(self.scan(latest_batch), column) if latest_batch else 0
        return max_id or get_max_id(self.read(), column)

    def version(self) -> int:
        """Return the number of committed writes."""
        return max((batch.number for batch in self.batches()), default=0)

    def has_batch(self, label: str) -> bool:
        return any(batch.label == label for batch in self.batches())

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` and return the stored rows. An already committed `label` skips the write."""
        return self._write(df, "append", label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        return self._write(df, "snapshot", label)

    def insert_missing(
        self, df: DataFrame, within: ColumnRange | None = None, label: str | None = None
    ) -> DataFrame:
        """Append and return the rows whose key is not already in the table.

        `within` limits the scan of existing rows and must cover all of `df`. If no existing rows
        fall in that range, as is the case for new data, the anti join is skipped.
        """
        existing_df = self.read(within)
        new_df = (
            df if existing_df.isEmpty() else new_rows(df, existing_df, self.spec.key)
        )
        return self.append(new_df, label)

    def compact(self, min_appends: int = 1) -> None:
        """Rewrite the table into well-sized files so that reads skip earlier small batches.

        This is a no-op unless the last `min_appends` writes were appends.
        """
        if [batch.kind for batch in self.batches()[-min_appends:]] == [
            "append"
        ] * min_appends:
            self.replace(self.read().hint("rebalance"))

    def announce(self, version: int) -> None:
        """Notify streams that all writes up to `version` are committed."""
        with suppress(FileExistsError):
            files.write_text(self.spark, f"{self.notices}/{version:08d}", str(version))

    def batches(self) -> list[Batch]:
        """Return the committed batches in order, skipping most `_SUCCESS` marker checks.

        A batch number is only assigned after the previous one commits, so a batch with a single
        attempt and a successor is known to be committed.
        """
        all_batches = list(
            map(
                Batch.parse, files.list_matching_names(self.spark, self.path, "batch=*")
            )
        )
        attempt_counts = Counter(batch.number for batch in all_batches)
        return [
            batch
            for batch in all_batches
            if (
                attempt_counts[batch.number] == 1 and batch.number + 1 in attempt_counts
            )
            or files.exists(self.spark, f"{self.path}/{batch.folder}/_SUCCESS")
        ]

    def scan(
        self, batches: Sequence[Batch], within: ColumnRange | None = None
    ) -> DataFrame:
        """Read the rows stored in the given batches."""
        if not batches:
            return empty_table(self.spark, self.spec)
        schema = self.spec.schema
        if self.spec.daily_by:
            schema = StructType([*schema]).add(DATE_PARTITION_COLUMN, "date")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        folders = [f"{self.path}/{batch.folder}" for batch in batches]
        df = reader.load(folders, self.spec.file_format)
        if within and within.column == self.spec.daily_by:
            df = within._replace(column=DATE_PARTITION_COLUMN).select(df)
        return df.selectExpr(*self.spec.columns)

    def _write(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        batches = self.batches()
        matching_batches = [batch for batch in batches if batch.label == label]
        if matching_batches:
            return self.scan(matching_batches)
        number = batches[-1].number + 1 if batches else 1
        batch = Batch(number, kind, uuid.uuid4().hex[:8], label or "")
        df = self._refuse_nulls(self.spec.conform(df))
        partition_col = self.spec.partition_by
        if self.spec.daily_by:
            df = df.withColumn(
                DATE_PARTITION_COLUMN, F.col(self.spec.daily_by).cast("date")
            )
            partition_col = DATE_PARTITION_COLUMN
        if partition_col:
            # Rebalance to avoid small files while still splitting skewed partitions.
            df = df.hint("rebalance", partition_col)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            f"{self.path}/{batch.folder}",
            self.spec.file_format,
            partitionBy=partition_col,
        )
        self.announce(number)
        return self.scan([batch])

    def _refuse_nulls(self, df: DataFrame) -> DataFrame:
        def require_not_null(name: str) -> Column:
            return F.coalesce(
                name, F.raise_error(f"{self.spec.name}.{name} must not be null")
            )

        return df.withColumns(
            {name: require_not_null(name) for name in self.spec.required}
        )


def read_committed(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read the committed rows of the table at `path`, falling back to plain Parquet files."""
    table = Table.at(spark, path, spec)
    return table.read() if table else spark.read.schema(spec.schema).parquet(path)


class KeyedTable:
    """A merge-on-read table that supports upserts by key.

    Upserts write only the changed rows, and reads return the latest revision of each key. The table
    is compacted into a snapshot every `compact_every` writes to keep reads fast. The default suits
    update-heavy tables; append-heavy tables should be compacted less often.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, compact_every: int = 24
    ):
        self.spec = spec
        self.compact_every = compact_every
        self._changes = Table(
            spark, root, spec.with_columns("revision BIGINT NOT NULL")
        )

    def read(self, within: ColumnRange | None = None) -> DataFrame:
        """Return the latest row for each key, optionally `within` a range of a key column."""
        return self._newest(self._changes.read(within)).drop("revision")

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert `df`, which must have one row per key. No-op if `label` is already committed."""
        revision = self._changes.version() + 1
        updates_df = self.spec.conform(df).withColumn("revision", F.lit(revision))
        if revision % self.compact_every == 0:
            self._changes.replace(
                self._newest(self._changes.read().unionByName(updates_df)), label
            )
        else:
            self._changes.append(updates_df, label)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return last_per_key(changes_df, self.spec.key, "revision")
