"""Tests for the ingest and star schema load jobs: output, idempotency and failure recovery."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from raincheck import schemas
from raincheck.errors import EmptyInputError
from raincheck.jobs import ingest, load
from raincheck.jobs.catch_up import catch_up
from raincheck.jobs.features import HOURLY_OMISSIONS
from raincheck.plans import star
from raincheck.plans.quality import audit_constraints
from raincheck.plans.staging import with_item_fields
from raincheck.sources.staging import LOAD_WATERMARK
from raincheck.sources.warehouse import Warehouse, read_star
from tests.builders import (
    at,
    body,
    create_df,
    hourly_responses,
    item,
    lookup_tables,
    response,
    staged,
    collect_sorted,
)

QUARANTINE_TABLES = (
    ingest.RESPONSE_QUARANTINE,
    ingest.ITEM_QUARANTINE,
    load.STAGING_REJECTS,
)


def land_responses(spark, path, responses) -> str:
    create_df(spark, schemas.RESPONSES, responses).write.parquet(
        str(path), mode="append"
    )
    return str(path)


def stage(warehouse: Warehouse, rows) -> None:
    table = warehouse.staging.rows
    table.append(create_df(warehouse.spark, table.spec, rows))


def collect_table_rows(warehouse: Warehouse) -> dict:
    """Return each table's sorted rows by table name, excluding the staging load_timestamp."""
    specs = (
        *schemas.STAR_TABLES,
        schemas.FEATURES,
        HOURLY_OMISSIONS,
        *QUARANTINE_TABLES,
    )
    tables = {spec.name: warehouse.table(spec).read() for spec in specs}
    tables["staging"] = warehouse.staging.read().drop("load_timestamp")
    return {name: collect_sorted(df) for name, df in tables.items()}


def test_ingest_stages_valid_items_once_and_quarantines_invalid_records(
    spark, warehouse, tmp_path
):
    item_with_note = item(note="it's ☂", nx=9)
    first_batch = [
        response(5, body([item_with_note, item(day="20250230")])),
        response(6, "{", nx=2),
    ]
    landing_path = land_responses(spark, tmp_path / "landing", first_batch)
    ingest.ingest(landing_path, warehouse, loaded_at=at(13, 0, 11))
    land_responses(
        spark,
        landing_path,
        [response(4, body([item_with_note])), response(7, None, http_status=None)],
    )
    assert collect_sorted(
        ingest.ingest(landing_path, warehouse).staged, "response_id"
    ) == [(4,)]

    rows = warehouse.staging.pending().orderBy("staging_id").collect()
    assert [(row.response_id, row.nx) for row in rows] == [(5, 1), (4, 1)]
    assert [json.loads(row.raw_json) for row in rows] == [
        item_with_note,
        item_with_note,
    ]
    assert rows[0].load_timestamp == at(13, 0, 11)
    response_quarantine_df = warehouse.table(ingest.RESPONSE_QUARANTINE).read()
    quarantined = collect_sorted(
        response_quarantine_df, "response_id", "reason", "body"
    )
    assert quarantined == [
        (5, "bad_item", first_batch[0]["body"]),
        (6, "not_json", "{"),
        (7, "timeout", None),
    ]
    item_quarantine_df = warehouse.table(ingest.ITEM_QUARANTINE).read()
    assert collect_sorted(item_quarantine_df, "response_id", "item_pos", "reason") == [
        (5, 1, "bad_date")
    ]


def test_incremental_ingest_parses_only_new_responses(
    spark, warehouse, tmp_path, monkeypatch
):
    landing_path = land_responses(
        spark, tmp_path / "landing", [response(n, body([item()])) for n in (2, 2**62)]
    )
    assert collect_sorted(
        ingest.ingest(landing_path, warehouse).staged, "staging_id"
    ) == [(1,), (2,)]
    parsed_ids = []
    original_check = ingest.check_responses

    def check_responses_spy(responses_df):
        parsed_ids.append(collect_sorted(responses_df, "response_id"))
        return original_check(responses_df)

    monkeypatch.setattr(ingest, "check_responses", check_responses_spy)
    land_responses(spark, landing_path, [response(n, body([item()])) for n in (1, 3)])
    assert [ingest.ingest(landing_path, warehouse).items for _ in range(2)] == [4, 4]
    assert parsed_ids == [[(1,), (3,)], []]


def test_unquoted_numbers_are_staged_verbatim_and_loaded(spark, warehouse):
    numbers = ["1.50", "1e2", "12345678.9", "1.00499999999999999999", "-0", "7"]
    note = 'looks like a number": 1.50, but is text'
    payload = body(
        [item(value=f"<{n}>", time=f"090{n}", note=note) for n in range(len(numbers))]
    )
    for n, number in enumerate(numbers):
        payload = payload.replace(f'"<{n}>"', number)
    invalid_literals = enumerate(("01.5", "1.", "1e"), start=2)
    malformed_responses = [
        response(n, payload.replace("1e2", literal)) for n, literal in invalid_literals
    ]
    responses_df = create_df(
        spark, schemas.RESPONSES, [response(1, payload), *malformed_responses]
    )
    result = ingest.stage_responses(responses_df, warehouse)

    rows = with_item_fields(result.staged).orderBy("staging_id").collect()
    assert [row.obsr_value for row in rows] == numbers and result.faulty_responses == 3
    assert json.loads(rows[0].raw_json) == item(value=1.5, note=note)
    load.load_pending(warehouse, *lookup_tables(spark))
    values = collect_sorted(
        warehouse.star().readings(), "observed_at", "measurement_value"
    )
    assert [str(v) for _, v in values] == [
        "1.50",
        "100.00",
        "12345678.90",
        "1.00",
        "0.00",
        "7.00",
    ]


@pytest.mark.parametrize(
    "responses", [[], [response(1, body([]))]], ids=["none", "empty"]
)
def test_ingest_raises_without_items(spark, warehouse, tmp_path, responses):
    with pytest.raises(EmptyInputError):
        ingest.ingest(land_responses(spark, tmp_path / "landing", responses), warehouse)
    assert warehouse.table(ingest.RESPONSE_QUARANTINE).read().count() == len(responses)


def test_first_write_wins_within_and_across_loads(spark, warehouse):
    stage(
        warehouse,
        [
            staged(1, value="x"),
            staged(2, value="2.675"),
            staged(3, value="9", base_time="900"),
            staged(4, "ZZZ", base_date=date(2025, 3, 12), nx=7),
            staged(5, value="-1", nx=7),
        ],
    )
    result = load.load_pending(warehouse, *lookup_tables(spark))
    assert (result.rows, result.rejected, result.facts.count()) == (5, 2, 2)
    stage(warehouse, [staged(6, value="8")])
    assert load.load_pending(warehouse, *lookup_tables(spark)).facts.isEmpty()

    facts = collect_sorted(
        warehouse.star().readings(), "city", "measurement_value", "is_holiday"
    )
    assert facts == [
        ("Aster", Decimal("2.68"), "TRUE"),
        ("UNKNOWN", Decimal(-1), "TRUE"),
    ]
    assert [table.read().count() for table in warehouse.dimensions] == [2, 1, 2, 1]
    effective_dates = collect_sorted(
        warehouse.locations.read(), "location_id", "nx", "effective_date"
    )
    assert effective_dates == [(1, 1, date(2025, 3, 13)), (2, 7, date(2025, 3, 12))]
    rejects = collect_sorted(
        warehouse.table(load.STAGING_REJECTS).read(), "staging_id", "verdict"
    )
    assert rejects == [(1, "bad_value"), (4, "unknown_category")]
    assert warehouse.staging.pending().isEmpty()


@pytest.mark.parametrize("limit", [0, 1440], ids=["whole days", "by time"])
def test_large_batch_deduplicates_against_existing_facts(
    spark, warehouse, monkeypatch, limit
):
    monkeypatch.setattr(load, "MAX_BROADCAST_KEYS", limit)
    staging_rows = [staged(n, nx=n) for n in range(1, 1501)]
    for batch, expected_inserts in ((staging_rows[:1000], 1000), (staging_rows, 500)):
        result = load.load_rows(
            create_df(spark, schemas.STAGING, batch), warehouse, *lookup_tables(spark)
        )
        assert result.facts.count() == expected_inserts


def test_load_succeeds_with_no_pending_or_no_valid_rows(spark, warehouse):
    assert load.load_pending(warehouse, *lookup_tables(spark)).rows == 0
    stage(warehouse, [staged(1, base_date=None, base_time=None)])
    result = load.load_pending(warehouse, *lookup_tables(spark))
    assert (result.rows, result.rejected) == (1, 1)
    assert warehouse.facts.read().isEmpty() and warehouse.staging.pending().isEmpty()


def test_catch_up_recovers_from_interruption_at_any_stage(
    spark, warehouse, tmp_path, stopped_before
):
    partially_invalid_response = response(
        9, body([item(value="x"), item("REH"), item(day="0")]), nx=2
    )
    responses = [
        *hourly_responses(1, (at(13, hour) for hour in (8, 9, 11))),
        partially_invalid_response,
    ]
    landing_path = land_responses(spark, tmp_path / "landing", responses)
    baseline_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
    assert (
        catch_up(landing_path, baseline_warehouse, *lookup_tables(spark)).inserted == 3
    )

    dimensions = (schemas.DIM_LOCATION,)
    for spec in (
        schemas.STAGING,
        *dimensions,
        schemas.FACTS,
        LOAD_WATERMARK,
        schemas.FEATURES,
    ):
        with stopped_before(spec.name):
            catch_up(landing_path, warehouse, *lookup_tables(spark))
        assert warehouse.star().joined().count() == warehouse.facts.read().count()
    catch_up(landing_path, warehouse, *lookup_tables(spark))
    assert collect_table_rows(warehouse) == collect_table_rows(baseline_warehouse)


def test_location_scd2_merge_is_idempotent(spark, warehouse):
    effective_date = date(2025, 1, 1)
    merge_date = date(2025, 3, 10)
    rows = [
        (4, 1, 1, "01", "Old name", "Quay"),
        (5, 2, 1, "02", "Birch", None),
        (6, 3, 1, *"abc"),
    ]
    existing_rows = [(*row, effective_date, None, True) for row in rows]
    warehouse.locations.append(create_df(spark, schemas.DIM_LOCATION, existing_rows))
    merged_df = load.update_locations(warehouse, lookup_tables(spark)[0], merge_date)
    assert collect_sorted(
        merged_df, "location_id", "city", "expiration_date", "is_current", "change"
    ) == [
        (4, "Old name", merge_date, False, "closed"),
        (5, "Birch", None, True, "kept"),
        (6, "b", None, True, "kept"),
        (7, "Aster", None, True, "added"),
    ]
    load.update_locations(warehouse, lookup_tables(spark)[0], date(2025, 3, 11))
    assert collect_sorted(warehouse.locations.read()) == collect_sorted(
        merged_df.drop("change")
    )


def test_compaction_removes_duplicates_without_creating_orphans(
    spark, datasets, tmp_path, stopped_before
):
    warehouse = Warehouse(spark, str(tmp_path), base=str(datasets / "sf0.001"))
    with stopped_before(schemas.DIM_TIME.name):
        load.compact_star(warehouse)
    assert warehouse.star().joined().count() == warehouse.facts.read().count()
    load.compact_star(warehouse)
    audit_df = audit_constraints(
        warehouse.staging.read(), warehouse.star(), warehouse.features.read()
    )
    violations = {(table, rule): count for table, rule, count in audit_df.collect()}
    assert violations[schemas.FACTS.name, "orphan"] == 0
    assert violations["dim_date", "repeated_natural_key"] == 0
    assert violations["dim_time", "repeated_natural_key"] == 0


@pytest.mark.parametrize("listed", [0, 100], ids=["by range", "by list"])
def test_date_pruning_keeps_all_readings_in_range(spark, dataset, monkeypatch, listed):
    monkeypatch.setattr(star, "MAX_LISTED_DATES", listed)
    star_schema = read_star(spark, dataset)
    start = at(3, 23)
    end = at(9, 2)
    expected = [
        row for row in collect_sorted(star_schema.readings()) if start <= row[0] <= end
    ]
    assert (
        expected
        and collect_sorted(star_schema.readings_between(start, end)) == expected
    )
