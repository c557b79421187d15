"""Reports that run against a live warehouse, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from raincheck.plans import feature_table, quality, reports, staging, training_set
from raincheck.sources.warehouse import Warehouse

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "backlog": lambda w: staging.backlog(w.staging.read()),
    "late-arrivals": lambda w: staging.late_arrivals(w.staging.rows.read()),
    "conflicting-replays": lambda w: staging.conflicting_replays(w.staging.rows.read()),
    "distinct-observations": lambda w: staging.estimate_distinct_counts(
        w.staging.rows.read()
    ),
    "reconciliation": lambda w: quality.reconcile_staging_with_facts(
        w.staging.read(), w.star()
    ),
    "constraints": lambda w: quality.audit_constraints(
        w.staging.rows.read(), w.star(), w.features.read()
    ),
    "rejected-cities": lambda w: quality.rejected_cities(w.star().readings()),
    "gaps": lambda w: quality.find_series_gaps(w.star().readings()),
    "weather": lambda w: reports.build_weather_rollup(w.star().readings()),
    "quantiles": lambda w: reports.estimate_measure_quantiles(w.star().readings()),
    "latest-features": lambda w: feature_table.get_latest_rows(w.features.read()),
    "feature-audit": lambda w: feature_table.audit_features(w.features.read()),
    "drift": lambda w: training_set.drift(w.features.read()),
}
