"""Streams that are stopped in the middle of a batch and resumed from their saved progress."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from raincheck import schemas
from raincheck.jobs import ingest, scoring, training
from raincheck.models.forest import ForestParams
from raincheck.models.registry import ALL_CITIES, Registry
from raincheck.plans.hourly import RUN_FEATURES, replay_features
from raincheck.queries import streams, streams_sql
from raincheck.runtime.session import run_concurrently
from raincheck.sources.table import KeyedTable, Table
from raincheck.sources.warehouse import read_star
from raincheck.streaming import models, observations, runner
from raincheck.streaming.features import (
    LATE_READINGS,
    PENDING_READINGS,
    HourlyFeatureStream,
)
from raincheck.streaming.runner import Progress, read_file_stream
from raincheck.streaming.warehouse import stream_ingest, stream_star_load
from tests import builders as make
from tests.builders import at, event, create_df, staged, collect_sorted
from tests.comparison import assert_matches_sql, assert_dataframes_equal


@pytest.fixture
def deliver(spark, tmp_path, stopped_before):
    """Lands rows and runs a stream job over them. With `stop`, it first fails at that table."""
    landing = str(tmp_path / "landing")
    progress = Progress(str(tmp_path / "progress"))

    def run(start, spec, rows, stop=None):
        create_df(spark, spec, rows).write.parquet(landing, mode="append")
        if stop:
            with stopped_before(stop.name):
                start(
                    read_file_stream(spark, landing, spec), progress
                ).awaitTermination()
        start(read_file_stream(spark, landing, spec), progress).awaitTermination()

    return run


@pytest.fixture
def append(spark, tmp_path, stopped_before):
    """Like `deliver`, for a job that follows the writes to a table."""
    progress = Progress(str(tmp_path / "progress"))

    def run(start, spec, *writes, stop=None):
        source = Table(spark, str(tmp_path / "source"), spec)
        for rows in writes:
            source.append(create_df(spark, spec, rows))
        if stop:
            with stopped_before(stop.name):
                start(source, progress).awaitTermination()
        start(source, progress).awaitTermination()

    return run


def test_the_smallest_batch_size_changes_no_ordered_stream(spark, dataset, monkeypatch):
    def check(query) -> None:
        sql = getattr(streams_sql, query.__name__.upper())
        assert_matches_sql(query(spark, dataset), sql, dataset)

    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    ordered = streams.stream_hourly_features, streams.stream_star_load
    run_concurrently(
        spark,
        (partial(check, q) for q in (*ordered, streams.stream_dedup_observations)),
    )


def test_a_backlog_is_handled_write_by_write_whole_and_in_order(
    append, monkeypatch, caplog
):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    seen = []

    def start(source, progress):
        def note(rows, label):
            assert len(rows.inputFiles()) > 1
            seen.append([n for (n,) in collect_sorted(rows, "staging_id")])

        return progress.follow(source, note, rising_id="staging_id")

    writes = [[3, 1, 2], [6, 5, 4], [9, 7, 8], [0, 10]]
    append(start, schemas.STAGING, *([staged(n) for n in ids] for ids in writes[:3]))
    assert "out of order" not in caplog.text
    append(start, schemas.STAGING, [staged(n) for n in writes[3]])
    assert seen == list(map(sorted, writes))
    assert "1 rows came out of order, after staging_id 9" in caplog.text


def test_responses_are_staged_once_however_late(warehouse, deliver):
    run = partial(
        deliver, partial(stream_ingest, warehouse=warehouse), schemas.RESPONSES
    )
    first = [*make.hourly_responses(5, [at(13, 9)]), make.response(6, "")]
    run(first, stop=ingest.RESPONSE_QUARANTINE)
    run([*first, *make.hourly_responses(1, [at(13, 9)])])
    rows = collect_sorted(
        warehouse.staging.pending(), "staging_id", "response_id", "item_pos"
    )
    assert [row[1:] for row in rows] == [
        (n, place) for n in (5, 1) for place in range(8)
    ]
    assert len({row[0] for row in rows}) == 16
    assert collect_sorted(
        warehouse.table(ingest.RESPONSE_QUARANTINE).read(), "response_id"
    ) == [(6,)]


def test_the_star_keeps_first_writes_and_its_ids(spark, warehouse, append):
    sites, holidays = make.lookup_tables(spark)
    start = partial(
        stream_star_load, warehouse=warehouse, sites=sites, holidays=holidays
    )
    append(start, schemas.STAGING, [staged(1, value="1", nx=2)], stop=schemas.FACTS)
    late = staged(3, value="3", base_date=date(2024, 1, 1))
    append(start, schemas.STAGING, [staged(2, value="2", nx=2), late])
    readings = warehouse.star().readings()
    found = collect_sorted(
        readings, "date_id", "location_id", "city", "measurement_value"
    )
    assert found == [(1, 1, "Birch", Decimal(1)), (2, 2, "Aster", Decimal(3))]


def test_hourly_features_do_not_depend_on_where_batches_are_cut(
    spark, dataset, tmp_path, append
):
    star = read_star(spark, dataset)
    root = str(tmp_path)
    readings = star.readings_between(at(8), at(10))
    facts = [
        row[1:]
        for row in collect_sorted(readings, "observed_at", *schemas.FACTS.columns)
    ]
    table = Table(spark, root, RUN_FEATURES)
    late = Table(spark, root, LATE_READINGS)
    job = HourlyFeatureStream(
        lambda: star, table, Table(spark, root, PENDING_READINGS), late
    )
    # The cuts fall inside an observation time, so its hour must wait for the next batch.
    append(job.start, schemas.FACTS, facts[:20])
    append(job.start, schemas.FACTS, facts[20:55], stop=PENDING_READINGS)
    assert {hour for (hour,) in collect_sorted(table.read(), "run_hour")} == {
        at(8, 22),
        at(9, 1),
    }
    append(job.start, schemas.FACTS, facts[55:])
    assert late.read().isEmpty()
    append(job.start, schemas.FACTS, facts[:3])
    assert late.read().count() == 3
    job.finish()
    assert_dataframes_equal(table.read(), replay_features(readings))


def test_only_the_first_timely_copy_goes_on(spark, tmp_path, append):
    timely = Table(spark, str(tmp_path), observations.TIMELY_OBSERVATIONS)
    untimely = Table(spark, str(tmp_path), observations.UNTIMELY_ROWS)
    start = partial(observations.stream_first_copies, timely=timely, untimely=untimely)
    arrivals = [at(13, 3), None, at(13, 2, 59), at(13, 0)]
    rows = [staged(n, load_timestamp=arrival) for n, arrival in enumerate(arrivals, 1)]
    append(start, schemas.STAGING, rows[:3], stop=timely.spec)
    append(start, schemas.STAGING, rows[3:])
    assert collect_sorted(timely.read(), "staging_id") == [(3,)]
    assert collect_sorted(untimely.read(), "staging_id") == [(1,), (2,)]


def test_an_hour_becomes_complete_across_batches(spark, tmp_path, deliver):
    table = KeyedTable(spark, str(tmp_path), observations.HOUR_COMPLETENESS)
    start = partial(observations.stream_hour_completeness, table=table)
    codes = ("PTY", "REH", "RN1", "T1H", "PTY", "UUU", "VEC", "VVV", "WSD", "FOG")
    rows = [staged(n, code, base_time=f"090{n}") for n, code in enumerate(codes)]
    deliver(start, schemas.STAGING, rows[:4])
    assert collect_sorted(table.read(), "row_count", "codes", "complete") == [
        (4, 4, False)
    ]
    deliver(start, schemas.STAGING, rows[4:], stop=table.spec)
    assert collect_sorted(table.read(), "row_count", "codes", "complete") == [
        (9, 8, True)
    ]


def test_a_late_row_never_replaces_newer_conditions(spark, tmp_path, deliver):
    table = KeyedTable(spark, str(tmp_path), observations.CURRENT_CONDITIONS)
    start = partial(observations.stream_current_conditions, table=table)
    first = [staged(5), staged(6, "REH"), staged(7, "WSD")]
    deliver(start, schemas.STAGING, first, stop=table.spec)
    later = [
        staged(1, base_time="0800"),
        staged(2, "REH"),
        staged(8, "WSD", base_time="1000"),
    ]
    deliver(start, schemas.STAGING, later)
    holders = collect_sorted(table.read(), "category_code", "staging_id")
    assert holders == [("REH", 2), ("T1H", 5), ("WSD", 8)]


def test_a_late_event_changes_the_aliases_as_if_it_had_come_in_time(
    spark, tmp_path, append
):
    aliases = KeyedTable(spark, str(tmp_path), models.MODEL_ALIASES)
    history = Table(spark, str(tmp_path), models.ALIAS_HISTORY)
    start = partial(models.stream_aliases, history=history, aliases=aliases)
    run = partial(append, start, schemas.TRACKING_LOG)
    run([event(1, "promote"), event(2)], stop=aliases.spec)
    assert collect_sorted(aliases.read()) == [("Aster", 1, 0, 1, None, None)]
    run([event(3, event_time=at(1))])
    assert collect_sorted(aliases.read()) == [("Aster", 2, 1, 2, 1, None)]


def test_each_request_is_scored_once_by_the_model_then_in_production(
    spark, tmp_path, deliver
):
    registry = Registry(spark, str(tmp_path / "registry"))
    output = str(tmp_path / "scored")
    rows = make.feature_rows("Aster", 10)
    start = partial(models.stream_predictions, registry=registry, output=output)
    text = make.request_body([{**rows[0], "city": "Birch"}, rows[1]])
    for version, stop in ((1, scoring.UNSCORABLE_ROWS), (2, None)):
        features = create_df(
            spark, schemas.FEATURES, [{**r, "delay_hours": version} for r in rows]
        )
        stump = ForestParams(n_estimators=1, max_depth=1)
        training.train_and_register(
            training.prepare(features), ALL_CITIES, registry, stump, True
        )
        calls = [make.request(n, text) for n in (1, version)] + [make.request(9, "{")]
        deliver(start, schemas.SCORING_REQUESTS, calls, stop)

    def stored(spec, *columns):
        return collect_sorted(Table(spark, output, spec).read(), "request_id", *columns)

    predictions = stored(models.REQUEST_PREDICTIONS, "row_pos", "version", "y_pred")
    assert predictions == [(n, 1, n, pytest.approx(n)) for n in (1, 2)]
    assert stored(scoring.UNSCORABLE_ROWS, "reason") == [
        (1, "other_city"),
        (2, "other_city"),
    ]
    assert stored(scoring.REFUSED_REQUESTS, "reason", "body") == [(9, "not_json", "{")]
