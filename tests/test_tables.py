"""Tests for table storage, scratch space and export formats."""

from __future__ import annotations

import gzip
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.errors import EmptyInputError, SchemaError
from raincheck.jobs.setup import create_warehouse
from raincheck.runtime import files
from raincheck.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from raincheck.runtime.session import run_concurrently
from raincheck.schemas import TableSpec
from raincheck.sources.dataset import read_validated_table, table_path
from raincheck.sources.delimited import read_delimited, write_delimited
from raincheck.sources.table import KeyedTable, ColumnRange, Table
from tests.builders import at, create_df, staged, collect_sorted

NOTES = TableSpec("notes", "id INT NOT NULL, text STRING", key=("id",))
VISITS = TableSpec("visits", "at TIMESTAMP_NTZ NOT NULL", key=("at",), daily_by="at")

# Synthetic values that a file format could corrupt in a write/read round trip.
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    '""',
    "null",
    "\\N",
    " 007 ",
    'a,"b"\\',
    "\r",
    "x\r\ny\n",
    "#",
    "☂ 비",
)


@pytest.fixture
def notes(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), NOTES)


def _get_first_input_path(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_insert_missing_does_not_overwrite_existing_rows(spark, notes):
    notes.insert_missing(create_df(spark, NOTES, [(1, None)]))
    snapshot_df = notes.read()
    inserted_df = notes.insert_missing(
        create_df(spark, "text STRING, id INT", [("new", 1), ("b", 2)])
    )
    assert collect_sorted(inserted_df) == [(2, "b")]
    assert collect_sorted(notes.read()) == [(1, None), (2, "b")]
    assert collect_sorted(snapshot_df) == [(1, None)]


def test_labelled_append_is_idempotent_after_compaction(spark, notes):
    notes.append(create_df(spark, NOTES, [(1, "first")]), "delivery-1")
    notes.compact()
    retry_df = notes.append(create_df(spark, NOTES, [(1, "second")]), "delivery-1")
    assert collect_sorted(retry_df) == collect_sorted(notes.read()) == [(1, "first")]


def test_append_with_null_key_fails_atomically(spark, notes):
    with pytest.raises(Exception, match="notes.id must not be null"):
        notes.append(create_df(spark, NOTES, [(1, "fine"), (None, "not")]))
    assert notes.version() == 0 and notes.read().isEmpty()


def test_read_ignores_uncommitted_files(spark, notes):
    writer = create_df(spark, NOTES, [(1, "half")]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{notes.path}/batch=00000001-append-0badf00d-")
    assert notes.read().isEmpty()
    for note_id in (2, 3):
        notes.append(create_df(spark, NOTES, [(note_id, "whole")]))
    assert collect_sorted(notes.read()) == [(2, "whole"), (3, "whole")]


def test_table_extends_base_dataset_without_modifying_it(spark, tmp_path):
    base_dir = str(tmp_path / "dataset")
    create_df(spark, NOTES, [(1, "old")]).write.parquet(table_path(base_dir, NOTES))
    table = Table(spark, str(tmp_path), NOTES, base_dir)
    table.append(create_df(spark, NOTES, [(2, "new")]))
    table.replace(table.read().withColumn("text", F.upper("text")))
    assert collect_sorted(table.read()) == [(1, "OLD"), (2, "NEW")]
    assert collect_sorted(read_validated_table(spark, base_dir, NOTES)) == [(1, "old")]


def test_range_read_prunes_date_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), VISITS)
    table.append(create_df(spark, VISITS, []))
    table.append(
        create_df(
            spark, VISITS, [(at(day, hour),) for day in (8, 9, 10) for hour in (2, 23)]
        )
    )
    for path in tmp_path.glob("visits/*/partition_date=2025-03-10/*.parquet"):
        path.write_text("spoiled by the test, so that reading it fails")
    assert collect_sorted(table.read(ColumnRange("at", at(8, 23), at(9, 2)))) == [
        (at(8, 23),),
        (at(9, 2),),
    ]
    assert table.read(ColumnRange("at", None, None)).isEmpty()


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NOTES, compact_every=2)
    batches = {
        "a": [(1, "one"), (2, "two")],
        "b": [(2, None)],
        "c": [(1, "uno"), (3, "tre")],
    }
    for label in "abca":
        table.upsert(create_df(spark, NOTES, batches[label]), label)
    assert collect_sorted(table.read()) == [(1, "uno"), (2, None), (3, "tre")]


def test_acknowledged_rows_are_no_longer_pending(spark, warehouse):
    processed_flags = (False, None, True, False, False, False)
    rows = [staged(n, processed=flag) for n, flag in enumerate(processed_flags, 1)]
    table = warehouse.staging
    table.rows.append(create_df(spark, table.rows.spec, rows))
    table.acknowledge_through(4)
    table.acknowledge_through(2)
    for _ in range(2):
        table.acknowledge(create_df(spark, "staging_id BIGINT", [(6,), (6,)]))
    assert collect_sorted(table.pending(), "staging_id") == [(5,)]
    actual = collect_sorted(table.read(), "staging_id", "processed")
    assert [flag for _, flag in actual] == [True, None, True, True, False, True]


def test_create_warehouse_rejects_schema_mismatch(spark, tmp_path):
    assert all(
        df.isEmpty() for df in create_warehouse(spark, str(tmp_path / "new")).values()
    )
    files.write_text(
        spark, f"{tmp_path}/{schemas.FACTS.name}/_schema.json", NOTES.schema.json()
    )
    with pytest.raises(SchemaError):
        create_warehouse(spark, str(tmp_path))


def test_read_validated_table_rejects_empty_input_and_missing_columns(spark, tmp_path):
    create_df(spark, NOTES, []).write.parquet(table_path(str(tmp_path), NOTES))
    with pytest.raises(EmptyInputError):
        read_validated_table(spark, str(tmp_path), NOTES)
    with pytest.raises(SchemaError, match="author"):
        read_validated_table(spark, str(tmp_path), NOTES.with_columns("author STRING"))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_path = _get_first_input_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        (inner_path,) = run_concurrently(
            spark, [lambda: _get_first_input_path(materialize(spark.range(3)))]
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_path.exists() and not inner_path.exists()


@pytest.mark.parametrize(
    "moments", [[], [at(9, 2, 30) + timedelta(microseconds=7), at(1)]]
)
def test_materialize_with_metrics_returns_aggregates(spark, moments):
    df = create_df(spark, VISITS, [(timestamp,) for timestamp in moments])
    inf_metric = F.max(F.lit(float("inf")))
    materialized_df, metrics = materialize_with_metrics(
        df, n=F.count("*"), last=F.max("at"), endless=inf_metric
    )
    assert materialized_df.count() == metrics["n"] == len(moments)
    assert metrics["last"] == max(moments, default=None)
    assert metrics["endless"] == (float("inf") if moments else None)


def test_delimited_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_STRINGS))
    write_delimited(create_df(spark, NOTES, rows), str(tmp_path / "text"))
    assert (
        collect_sorted(read_delimited(spark, str(tmp_path / "text"), NOTES.ddl)) == rows
    )


def test_write_delimited_uses_gzip_unless_compression_is_disabled(spark, tmp_path):
    df = create_df(spark, schemas.STAGING, [staged(n) for n in range(500)]).coalesce(1)
    write_delimited(df, str(tmp_path / "packed"))
    write_delimited(df, str(tmp_path / "plain"), compression="none")
    (gzip_path,), (csv_path,) = tmp_path.glob("packed/*.csv.gz"), tmp_path.glob(
        "plain/*.csv"
    )
    assert gzip.decompress(gzip_path.read_bytes()) == csv_path.read_bytes()
    assert gzip_path.stat().st_size < csv_path.stat().st_size / 10
