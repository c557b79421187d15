"""End-to-end CLI tests, from an empty directory to scoring responses."""

from __future__ import annotations

import json

import pytest

from raincheck import cli, schemas
from raincheck.jobs.reports import REPORTS
from raincheck.models.registry import ALL_CITIES, Registry
from raincheck.sources.dataset import read_table
from raincheck.sources.warehouse import Warehouse
from raincheck.weather import KNOWN_CODES
from tests import builders as make
from tests.builders import at, create_df, collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, defaulting omitted required options to paths under tmp_path."""

    def run_command(name: str, /, **kwargs: object) -> int:
        options = {f"--{key.replace('_', '-')}": value for key, value in kwargs.items()}
        for option in cli.COMMANDS[name][1]:
            if cli.OPTIONS[option].get("required"):
                options.setdefault(option, tmp_path / option.removeprefix("--"))
        return cli.main(
            [name, *(o if v is True else f"{o}={v}" for o, v in options.items())]
        )

    return run_command


def test_feature_pipeline_end_to_end(spark, warehouse, tmp_path, run, monkeypatch):
    for name, df in zip(("sites", "holidays"), make.lookup_tables(spark), strict=True):
        df.write.parquet(str(tmp_path / name))
    bodies = {
        t: make.body([make.item(c, time=t) for c in KNOWN_CODES])
        for t in ("0900", "1000")
    }

    def fake_transport(parameters, timeout):
        return 200, bodies[parameters["base_time"]]

    (tmp_path / "key-file").write_text("a key made up for the test")
    landing_path = tmp_path / "output" / schemas.RESPONSES.name

    assert run("setup") == 0
    assert run("hourly") == 1
    monkeypatch.setattr(
        cli, "HttpTransport", lambda url, key: lambda *_: (401, "refused")
    )
    assert run("fetch", at=at(13, 0, 10)) == 1
    monkeypatch.setattr(cli, "HttpTransport", lambda url, key: fake_transport)

    # Simulate uncommitted writes, whose rows must not appear in any output.
    uncommitted = {
        landing_path: create_df(
            spark, schemas.RESPONSES, [make.response(900, bodies["0900"], nx=8)]
        ),
        warehouse.staging.rows.path: create_df(
            spark, schemas.STAGING, [make.staged(900, nx=9)]
        ),
    }
    for (path, df), batch_id in zip(uncommitted.items(), (2, 1)):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(f"{path}/batch={batch_id:08d}-append-0badf00d-")

    for hour, ingest, load in (
        (0, "ingest", "load"),
        (1, "stream-ingest", "stream-load"),
    ):
        assert (
            run("fetch", at=at(13, hour, 10))
            == run(ingest, landing=landing_path)
            == run(load)
            == 0
        )
    assert run("hourly", at=at(13, 1, 10)) == run("backfill") == 0

    expected = [(at(13, hour), city) for hour in (9, 10) for city in ("Aster", "Birch")]
    assert collect_sorted(warehouse.features.read(), "timestamp", "city") == expected
    assert run("report", name="reconciliation", output=tmp_path / "report") == 0
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "report")), "status")
        == [("equal",)] * 32
    )

    assert run("compact") == run("stream-load") == 0
    assert len(warehouse.staging.rows.read().inputFiles()) == 1
    assert (
        collect_sorted(warehouse.star().readings(), "nx") == [(1,)] * 16 + [(2,)] * 16
    )


def test_training_and_scoring_end_to_end(spark, dataset, warehouse, tmp_path, run):
    rows = make.feature_rows("Aster", 120)
    all_rows = rows + make.feature_rows("Wild", 5, noise=40)
    warehouse.features.append(create_df(spark, schemas.FEATURES, all_rows))
    requests = [make.request(1, make.request_body(rows[:3])), make.request(2, "")]
    create_df(spark, schemas.SCORING_REQUESTS, requests).write.parquet(
        str(tmp_path / "requests")
    )

    assert run("train", model="Wild", trees=2, depth=2) == 1
    assert run("train", model="Aster", trees=8, depth=4) == 0
    assert run("score", model="Aster") == 1
    assert run("promote", model="Aster") == run("score", model="Aster") == 0
    assert run("score", model="Aster") == 0

    paths = (tmp_path / "output" / "responses").glob("*/*.json")
    (response,) = [
        json.loads(line) for path in paths for line in path.read_text().splitlines()
    ]
    assert response["y_true"] == [row["delay_hours"] for row in rows[:3]]
    assert response["y_pred"] == pytest.approx(response["y_true"], abs=0.5)
    assert response["time"] == "2025-03-03 00:00:00"

    assert run("predict", by_city=True, output=tmp_path / "predicted") == 0
    predictions_df = spark.read.parquet(str(tmp_path / "predicted"))
    assert (
        collect_sorted(predictions_df, "city", "version")
        == [("Aster", 1)] * 120 + [("Wild", None)] * 5
    )

    assert (
        run("retrain-cities", trees=2, depth=2)
        == run("verify-models", history=dataset)
        == 0
    )
    assert run("retrain", at=at(9, 14, 59)) == 0
    assert Registry(spark, str(tmp_path / "registry")).stages(ALL_CITIES).isEmpty()


def test_every_report_builds_a_query_plan(spark, dataset, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), base=dataset)
    assert all(report(warehouse).columns for report in REPORTS.values())
