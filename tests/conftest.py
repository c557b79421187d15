"""Shared pytest fixtures, including the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from raincheck.operators.series import MAX_ROWS_SETTING
from raincheck.runtime.session import build_session
from raincheck.sources.table import Table
from raincheck.sources.warehouse import Warehouse
from tests.odd_rows import write_edge_case_dataset

# Each Hypothesis example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a DST gap in the data, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the directory containing one dataset per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dataset(spark, datasets, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows in every table."""
    dataset_dir = tmp_path_factory.mktemp("dataset")
    write_edge_case_dataset(datasets / "sf0.001", dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="module")
def result_of(request, spark, dataset) -> Iterator[Callable[[Callable], DataFrame]]:
    """Yield a function that returns the result on `dataset` of a query listed in a `runs` marker.

    Planning dominates the runtime of small queries, so a module's queries run concurrently.
    """

    def run_query(query: Callable) -> DataFrame:
        return query(spark, dataset).checkpoint()

    tests = (test for test in request.session.items if test.module is request.module)
    marks = (mark for test in tests for mark in test.iter_markers("runs"))
    queries = dict.fromkeys(query for mark in marks for query in mark.args[0])
    with ThreadPoolExecutor(5) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
        yield lambda query: futures[query].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def rows_per_key(spark):
    """Yield a setter for the hot-key row threshold, so small inputs exercise skew handling."""
    yield lambda limit: spark.conf.set(MAX_ROWS_SETTING, str(limit))
    spark.conf.unset(MAX_ROWS_SETTING)


@pytest.fixture
def stopped_before():
    """Return a context manager that injects and expects a crash before a write to a named table."""

    @contextmanager
    def fail_before_write(table_name: str) -> Iterator[None]:
        original_write = Table._write

        def failing_write(table: Table, *args):
            if table.spec.name == table_name:
                raise InterruptedError(f"stopped before {table_name}")
            return original_write(table, *args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Table, "_write", failing_write)
            with pytest.raises(Exception, match=f"stopped before {table_name}"):
                yield

    return fail_before_write
