"""Weekly retraining: train one pooled (all-cities) model for each week of history."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from itertools import batched, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.clock import wall_clock
from raincheck.jobs.promotion import publish
from raincheck.jobs.training import (
    Run,
    derive_run_id,
    prepare,
    record_run,
    train_and_save,
)
from raincheck.models.forest import POOLED_PARAMS, ForestParams
from raincheck.models.registry import ALL_CITIES, Registry
from raincheck.plans.lifecycle import passes_gate
from raincheck.plans.training_set import is_complete
from raincheck.runtime.session import run_concurrently


def weekly_cutoffs(features: DataFrame) -> list[datetime]:
    """Return the sorted end-of-week cutoffs (Monday 00:00) for weeks that have a complete row."""
    week_end = F.next_day(F.col("timestamp").cast("date"), "Mon").cast("timestamp_ntz")
    weeks = features.where(is_complete()).select(week_end.alias("cutoff")).distinct()
    return sorted(week.cutoff for week in weeks.collect())


def retrain_weekly(
    features: DataFrame,
    registry: Registry,
    params: ForestParams = POOLED_PARAMS,
    until: datetime | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Train, validate and promote a model on rows before each weekly cutoff; return the history.

    Resumes after the latest recorded cutoff, so backfilled data never puts an older model in
    production. Cutoffs after `until` (local time) are skipped because their week is incomplete.
    A run that fails the quality gate leaves production unchanged. Fits are independent, so up to
    `parallelism` run concurrently; they are recorded in date order and then published.
    """

    def get_run_id(cutoff: datetime) -> str:
        return derive_run_id(ALL_CITIES, params, cutoff)

    def train(cutoff: datetime) -> Run | None:
        data = prepare(features.where(F.col("timestamp") < wall_clock(cutoff)))
        if not data.summary.train_rows:
            return None
        return train_and_save(get_run_id(cutoff), data, params, registry, ALL_CITIES)

    eligible = [
        cutoff
        for cutoff in weekly_cutoffs(features)
        if until is None or cutoff <= until
    ]
    pending = takewhile(
        lambda cutoff: not registry.has_recorded(get_run_id(cutoff)), reversed(eligible)
    )
    for cutoffs in batched(sorted(pending), parallelism):
        runs = run_concurrently(
            registry.spark, (partial(train, cutoff) for cutoff in cutoffs)
        )
        for cutoff, run in zip(cutoffs, runs):
            if run is not None:
                record_run(run, ALL_CITIES, registry, promote=True, cutoff=cutoff)
    publish(registry)
    return get_version_history(registry)


def get_version_history(registry: Registry) -> DataFrame:
    """Return the weekly runs with their registered version and current alias."""
    runs = registry.log.read().where(
        (F.col("city") == ALL_CITIES) & F.col("cutoff").isNotNull()
    )
    versions = registry.stages(ALL_CITIES).select("run_id", "version", "alias")
    return runs.join(versions, "run_id", "left").withColumn("passed", passes_gate())
