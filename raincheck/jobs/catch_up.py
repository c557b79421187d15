"""Run the ingest, load and hourly feature jobs in sequence for all landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from raincheck.jobs.features import FeatureWriteResult, run_hours
from raincheck.jobs.ingest import ingest
from raincheck.jobs.load import load_pending
from raincheck.plans.features import FeatureOptions
from raincheck.plans.fetching import get_requested_span
from raincheck.schemas import RESPONSES
from raincheck.sources.table import read_committed
from raincheck.sources.warehouse import Warehouse


def catch_up(
    landing_path: str,
    warehouse: Warehouse,
    sites: DataFrame,
    holidays: DataFrame,
    options: FeatureOptions = FeatureOptions(),
) -> FeatureWriteResult:
    """Stage the responses, load all pending rows, and build features for every requested hour.

    Each stage is idempotent, so the whole job can be rerun after an interruption.
    """
    ingest(landing_path, warehouse)
    load_pending(warehouse, sites, holidays)
    hour_span = get_requested_span(
        read_committed(warehouse.spark, landing_path, RESPONSES)
    )
    return run_hours(
        warehouse, hour_span.first, hour_span.last, options, allow_empty=True
    )
