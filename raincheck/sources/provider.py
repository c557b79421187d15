"""Fetch observations from the provider's HTTP API on the executors."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sends one request with the given parameters and timeout; returns the status and the body.
Transport = Callable[[Mapping[str, object], float], tuple[int, str]]

REQUEST_PARAMETERS = ("base_date", "base_time", "nx", "ny")

_ATTEMPTS_SCHEMA = """fetch_id BIGINT, attempt INT, requested_at TIMESTAMP_NTZ, nx INT, ny INT,
               http_status INT, body STRING"""


@dataclass(frozen=True)
class RetryPolicy:
    """Settings for retrying server errors with exponential backoff. Timeouts are not retried."""

    timeout_seconds: float = 30
    retries: int = 3
    statuses: tuple[int, ...] = (500, 502, 503, 504)
    backoff_seconds: float = 1


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests to `url`. The service key is a query parameter, never logged or stored."""

    url: str
    service_key: str = field(repr=False)

    def __call__(
        self, parameters: Mapping[str, object], timeout: float
    ) -> tuple[int, str]:
        query = {"serviceKey": self.service_key, "dataType": "JSON", **parameters}
        try:
            response = urllib.request.urlopen(
                f"{self.url}?{urllib.parse.urlencode(query)}", timeout=timeout
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


def fetch(
    requests: DataFrame,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    tasks: int | None = None,
    connections_per_task: int = 4,
) -> DataFrame:
    """Send each request (`fetch_id` and the request parameters); return one row per attempt.

    Failures are recorded and do not stop other requests. If no response is received, the status is
    null and the body holds the exception type name, or null for a timeout.
    At most `tasks * connections_per_task` requests are in flight at once. Every action on the
    result resends the requests, so write it once and read it back for downstream use.
    """
    schema = StructType.fromDDL(_ATTEMPTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def send_request(request: dict) -> list[dict]:
        parameters = {name: request[name] for name in REQUEST_PARAMETERS}
        attempts = []
        for retry in range(policy.retries + 1):
            if retry:
                time.sleep(policy.backoff_seconds * 2 ** (retry - 1))
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            try:
                status, body = transport(parameters, policy.timeout_seconds)
            except (OSError, HTTPException) as error:
                status, body = None, _classify_failure(error)
            attempts.append(
                dict(
                    request,
                    attempt=retry + 1,
                    requested_at=now,
                    http_status=status,
                    body=body,
                )
            )
            if status not in policy.statuses:
                break
        return attempts

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                rows = [
                    row
                    for attempts in pool.map(send_request, batch.to_pylist())
                    for row in attempts
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    partitioned_df = requests.select("fetch_id", *REQUEST_PARAMETERS).repartition(
        tasks, "fetch_id"
    )
    return partitioned_df.mapInArrow(fetch_partition, schema)


def _classify_failure(error: Exception) -> str | None:
    """Return the exception type name, or None for a timeout.

    The message is omitted because it could contain the URL, which includes the service key.
    """
    reason = getattr(error, "reason", None)
    cause = reason if isinstance(reason, Exception) else error
    return None if isinstance(cause, TimeoutError) else type(cause).__name__
