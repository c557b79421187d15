"""Tests for fetching, using fake transports. No test accesses the network."""

from __future__ import annotations

import io
import socket
import urllib.error
import urllib.request
from collections import Counter
from urllib.parse import parse_qs, urlparse

from raincheck import schemas
from raincheck.jobs.fetch import fetch_hour
from raincheck.plans.fetching import (
    classify_fetch_outcomes,
    build_request_grid,
    get_requested_span,
)
from raincheck.sources.provider import HttpTransport, RetryPolicy
from raincheck.sources.table import Table
from tests.builders import at, body, create_df, item, lookup_tables, collect_sorted

NO_BACKOFF = RetryPolicy(backoff_seconds=0)


def test_retries_only_server_errors_and_isolates_cell_failures(spark, tmp_path):
    statuses_by_nx = {
        1: [200],
        2: [503, 500, 200],
        3: [502] * 9,
        4: [404],
        5: [504, None],
    }
    call_counts = Counter()

    def fake_transport(parameters, timeout):
        status = statuses_by_nx[parameters["nx"]][call_counts[parameters["nx"]]]
        call_counts[parameters["nx"]] += 1
        if status is None:
            raise TimeoutError
        return status, f"{parameters['base_date']} {parameters['base_time']} {timeout}"

    cells = [
        {"entry_id": n, "nx": nx, "ny": 1}
        for n, nx in enumerate([*statuses_by_nx, 1, None])
    ]
    landing = Table(spark, str(tmp_path), schemas.RESPONSES)
    fetch_hour(
        create_df(spark, schemas.SITES, cells),
        landing,
        fake_transport,
        at(12, 15, 10),
        NO_BACKOFF,
    )

    assert collect_sorted(
        classify_fetch_outcomes(landing.read()), "nx", "recorded", "outcome"
    ) == [
        (1, 1, "ok"),
        (2, 3, "ok"),
        (3, 4, "exhausted"),
        (4, 1, "failed"),
        (5, 2, "timeout"),
    ]
    assert set(collect_sorted(landing.read(), "body")) == {
        (None,),
        ("20250313 0000 30",),
    }


def test_fetch_is_idempotent_per_hour_and_continues_id_sequence(spark, tmp_path):
    (sites_df, _), landing = lookup_tables(spark), Table(
        spark, str(tmp_path), schemas.RESPONSES
    )
    body_0900, body_1000 = (
        bodies := {time: body([item(time=time)]) for time in ("0900", "1000")}
    ).values()
    for run_time in (at(1, 0, 10), at(1, 0, 50), at(1, 1, 10)):
        fetch_hour(
            sites_df,
            landing,
            lambda parameters, _: (200, bodies[parameters["base_time"]]),
            run_time,
        )
    responses = collect_sorted(landing.read(), "response_id", "fetch_id", "body")
    assert [row[1:] for row in responses] == [
        (1, body_0900),
        (2, body_0900),
        (3, body_1000),
        (4, body_1000),
    ]


def test_rerun_fetches_only_cells_without_valid_response(spark, tmp_path):
    (sites_df, _), landing = lookup_tables(spark), Table(
        spark, str(tmp_path), schemas.RESPONSES
    )
    valid_body = body([item()])

    def partially_failing_transport(parameters, timeout):
        if parameters["nx"] == 2:
            raise urllib.error.URLError(socket.gaierror("no such host"))
        return 200, valid_body

    assert collect_sorted(
        fetch_hour(sites_df, landing, partially_failing_transport, at(1)).missing, "nx"
    ) == [(2,)]
    rerun = fetch_hour(sites_df, landing, lambda *_: (200, valid_body), at(1, 0, 30))
    assert rerun.missing.isEmpty()
    attempts = collect_sorted(rerun.attempts, "fetch_id", "nx", "http_status", "body")
    assert attempts == [
        (1, 1, 200, valid_body),
        (2, 2, None, "gaierror"),
        (3, 2, 200, valid_body),
    ]


def test_http_transport_sends_api_key_and_returns_error_responses(monkeypatch):
    captured = {}

    def fake_urlopen(url, timeout):
        captured.update(parse_qs(urlparse(url).query), timeout=timeout)
        raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and API key are dummy values.
    transport = HttpTransport("https://provider.invalid/now", "made-up key+1")
    assert transport({"nx": 3}, 30) == (503, "later")
    assert captured.pop("timeout") == 30
    assert captured == {
        "serviceKey": ["made-up key+1"],
        "dataType": ["JSON"],
        "nx": ["3"],
    }
    assert "made-up key" not in repr(transport)


def test_request_grid_is_empty_without_responses(spark):
    span = get_requested_span(create_df(spark, schemas.RESPONSES, []))
    assert build_request_grid(lookup_tables(spark)[0], span).isEmpty()
