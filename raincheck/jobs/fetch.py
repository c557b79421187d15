"""Fetch the current hour's observations for each listed grid cell into the landing table."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.clock import local_run_hour
from raincheck.operators.keys import new_rows, with_sequential_ids
from raincheck.plans.fetching import HourSpan, build_request_grid
from raincheck.plans.responses import parse_responses
from raincheck.sources.provider import RetryPolicy, Transport, fetch
from raincheck.sources.table import Table
from raincheck.weather import GRID_CELL_KEY


class FetchResult(NamedTuple):
    """All recorded attempts for an hour, and the requests that still lack a valid response."""

    attempts: DataFrame
    missing: DataFrame


def fetch_hour(
    sites: DataFrame,
    landing: Table,
    transport: Transport,
    run_time: datetime,
    policy: RetryPolicy = RetryPolicy(),
) -> FetchResult:
    """Fetch data for the local hour of `run_time` (UTC), recording successful and failed attempts.

    A rerun requests only the grid cells that still lack a valid response for that hour.
    """
    hour = local_run_hour(run_time)
    requests = build_request_grid(sites, HourSpan(hour, hour))
    prefix = f"{hour:%Y%m%d%H}-"

    def read_fetch_state() -> FetchResult:
        attempts = landing.scan(
            [b for b in landing.batches() if b.label.startswith(prefix)]
        )
        valid_responses = parse_responses(attempts).where(F.col("reason").isNull())
        return FetchResult(attempts, new_rows(requests, valid_responses, GRID_CELL_KEY))

    pending = read_fetch_state().missing
    if not pending.isEmpty():
        fetch_requests(
            pending, landing, transport, policy, label=f"{prefix}{landing.version()}"
        )
    return read_fetch_state()


def fetch_requests(
    requests: DataFrame,
    landing: Table,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    label: str | None = None,
) -> DataFrame:
    """Send the requests and append every attempt to `landing`, with IDs above the existing ones."""
    numbered = with_sequential_ids(
        requests, "fetch_id", ["base_date", "base_time", *GRID_CELL_KEY]
    )
    id_offset = (F.col("fetch_id") - 1) * (policy.retries + 1) + F.col("attempt")
    attempts = fetch(numbered, transport, policy).withColumns(
        {
            "response_id": id_offset + landing.last_id("response_id"),
            "fetch_id": F.col("fetch_id") + landing.last_id("fetch_id"),
        }
    )
    return landing.append(attempts, label)
