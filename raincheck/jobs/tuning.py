"""Tune forest hyperparameters on a chronological validation set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.numeric import rmse
from raincheck.jobs.training import (
    TrainingData,
    derive_run_id,
    fit,
    create_single_row_df,
    prepare,
)
from raincheck.models.forest import POOLED_PARAMS, Forest, ForestParams
from raincheck.models.registry import ALL_CITIES, Registry, params_column
from raincheck.runtime.session import run_concurrently
from raincheck.weather import LABEL

TRIAL_PARAMS = replace(POOLED_PARAMS, n_estimators=10)


def tune(
    data: TrainingData,
    registry: Registry,
    max_depth_values: Sequence[int] = (3, 6, 9),
    max_features_values: Sequence[int] = (3, 15),
    base_params: ForestParams = TRIAL_PARAMS,
) -> DataFrame:
    """Run a grid search, validating on the latest training rows; the test set is never read.

    Returns one row per trial, with `best` marking the lowest error (ties go to the simplest model).
    Trials are logged as runs without artifacts, so none is registered as a model version.
    """
    spark = registry.spark
    tuning_data = prepare(data.train)
    param_grid = [
        replace(base_params, max_depth=max_depth, max_features=max_features)
        for max_depth in sorted(max_depth_values)
        for max_features in sorted(max_features_values)
    ]
    forests = run_concurrently(
        spark, (partial(fit, tuning_data, params) for params in param_grid)
    )
    output_cols = [f"setting{n}" for n in range(len(param_grid))]
    scored = tuning_data.holdout
    for forest, output_col in zip(forests, output_cols):
        scored = forest.predict(scored, output_col)
    errors = scored.agg(
        *(rmse(F.col(output_col), F.col(LABEL)) for output_col in output_cols)
    ).first()
    best_params = param_grid[errors.index(min(errors))]

    def build_trial_record(params: ForestParams, error: float) -> DataFrame:
        return create_single_row_df(
            spark,
            city=ALL_CITIES,
            run_id=derive_run_id("tuning", params, tuning_data.fingerprint),
            params=params_column(Forest.applied(params)),
            rmse=error,
            best=params == best_params,
            **tuning_data.summary._asdict(),
        )

    trials = reduce(DataFrame.union, map(build_trial_record, param_grid, errors))
    registry.record_runs(
        trials, derive_run_id("tuning", param_grid, tuning_data.fingerprint)
    )
    return trials
