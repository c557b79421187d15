"""Training job: fit a model on the feature table and register it as a model version."""

from __future__ import annotations

import hashlib
import json
import logging
from datetime import datetime
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.errors import EmptyInputError, ModelError
from raincheck.functions.clock import wall_clock
from raincheck.functions.numeric import rmse
from raincheck.jobs.promotion import publish
from raincheck.models.city_forests import CityForests
from raincheck.models.forest import Forest, ForestParams
from raincheck.models.registry import ALL_CITIES, Model, Registry, params_column
from raincheck.plans import training_set
from raincheck.plans.lifecycle import MAX_RMSE
from raincheck.plans.saved_models import VERIFIED
from raincheck.plans.training_set import (
    TEST,
    TEST_FRACTION,
    TRAIN,
    in_split,
    is_complete,
)
from raincheck.runtime import files
from raincheck.runtime.scratch import materialize_with_metrics
from raincheck.runtime.session import run_concurrently
from raincheck.schemas import FEATURES, TableSpec, require_columns
from raincheck.weather import LABEL

log = logging.getLogger(__name__)

BASELINE_RUNS = TableSpec(
    "baseline_runs",
    """city STRING NOT NULL, train_rows BIGINT, test_rows BIGINT,
       data_timestamp_min TIMESTAMP_NTZ, data_timestamp_max TIMESTAMP_NTZ,
       persistence_rmse DOUBLE, mean_rmse DOUBLE""",
    key=("city", "data_timestamp_max"),
)

# Maximum prediction difference, in hours, between a reloaded model and the trained one.
RELOAD_TOLERANCE = 1e-9

IMPORTANCES_FILE = "feature_importances.json"


class DataSummary(NamedTuple):
    """Dataset statistics logged with a training run."""

    train_rows: int
    test_rows: int
    dropped_rows: int
    data_timestamp_min: datetime | None
    data_timestamp_max: datetime | None
    baseline_rmse: float | None


class TrainingData(NamedTuple):
    """A train/test split that is cheap to re-read, with its summary and content hash."""

    split: DataFrame
    summary: DataSummary
    fingerprint: int

    @property
    def train(self) -> DataFrame:
        return self.split.where(in_split(TRAIN))

    @property
    def holdout(self) -> DataFrame:
        """The test rows, or all rows if there is no test set (the error is then in-sample)."""
        return (
            self.split.where(in_split(TEST)) if self.summary.test_rows else self.split
        )


class Run(NamedTuple):
    """A finished training run. `predictions` are the holdout rows with `y_true` and `y_pred`."""

    run_id: str
    summary: DataSummary
    params: ForestParams
    forest: Model
    artifact_uri: str
    predictions: DataFrame
    rmse: float

    @property
    def passed(self) -> bool:
        return self.rmse <= MAX_RMSE


def count_incomplete(features: DataFrame) -> int:
    """Count the incomplete rows that training drops; raise on empty input or a missing column."""
    require_columns(features, FEATURES.columns)
    total, incomplete = features.agg(F.count("*"), F.count_if(~is_complete())).first()
    _report_incomplete(incomplete, total)
    return incomplete


def _report_incomplete(incomplete: int, total: int) -> None:
    if not total:
        raise EmptyInputError("there are no feature rows")
    log.info("%d of %d feature rows are incomplete", incomplete, total)


def content_hash(*extra_columns: str) -> Column:
    """Return an aggregate hash of feature columns and `extra_columns`, independent of row order."""
    return F.bit_xor(F.xxhash64(*extra_columns, *FEATURES.columns))


def prepare(features: DataFrame, test_share: Fraction = TEST_FRACTION) -> TrainingData:
    """Validate the feature rows, split them chronologically per city, and materialize the result.

    If `test_share` is zero, all complete rows are used for training; nothing is sorted or copied.
    """
    rows = FEATURES.conform(features)
    aggs = {
        "fingerprint": content_hash("split"),
        **training_set.split_summary_aggregates(),
    }

    def split_and_summarize() -> tuple[DataFrame, dict]:
        if test_share:
            return materialize_with_metrics(
                training_set.split_by_time(rows, test_share), **aggs
            )
        train_df = rows.where(is_complete()).withColumn("split", F.lit(TRAIN))
        return (
            train_df,
            train_df.agg(*(c.alias(name) for name, c in aggs.items())).first().asDict(),
        )

    total, (split, stats) = run_concurrently(
        features.sparkSession, [rows.count, split_and_summarize]
    )
    dropped = total - stats["train_rows"] - stats["test_rows"]
    _report_incomplete(dropped, total)
    fingerprint = stats.pop("fingerprint")
    return TrainingData(split, DataSummary(dropped_rows=dropped, **stats), fingerprint)


def fit(data: TrainingData, params: ForestParams, name: str = ALL_CITIES) -> Model:
    """Fit the pooled model, or the per-city model for `name`, on the training rows."""
    if not data.summary.train_rows:
        raise EmptyInputError("there are no complete rows to train on")
    return get_model_class(name).fit(data.train, params)


def get_model_class(name: str) -> type[Model]:
    return Forest if name == ALL_CITIES else CityForests


def train_and_register(
    data: TrainingData,
    name: str,
    registry: Registry,
    params: ForestParams = ForestParams(),
    promote: bool = False,
) -> Run:
    """Fit, save, reload and verify a model, then record the run under the model `name`.

    A run that passes the quality gate becomes the staging version, or the production version if
    `promote` is set. Runs are identified by model, hyperparameters and data, so an already
    recorded run is not retrained or re-registered. The registry is published in either case.
    """
    run_id = derive_run_id(name, params, data.fingerprint)
    if registry.has_recorded(run_id):
        log.info("run %s has been recorded before; the registry stays as it is", run_id)
        uri = registry.artifact_of(run_id)
        run = _evaluate_and_verify(
            run_id, data, params, registry.load_artifact(uri), uri, registry
        )
    else:
        run = train_and_save(run_id, data, params, registry, name)
        record_run(run, name, registry, promote)
    publish(registry)
    return run


def train_and_save(
    run_id: str, data: TrainingData, params: ForestParams, registry: Registry, name: str
) -> Run:
    """Fit a model and save it with its feature importances, without logging the run."""
    forest = fit(data, params, name)
    uri = registry.save_artifact(forest, run_id)
    files.write_text(
        registry.spark, f"{uri}/{IMPORTANCES_FILE}", json.dumps(forest.importances)
    )
    return _evaluate_and_verify(run_id, data, params, forest, uri, registry)


def _evaluate_and_verify(
    run_id: str,
    data: TrainingData,
    params: ForestParams,
    forest: Model,
    uri: str,
    registry: Registry,
) -> Run:
    """Evaluate `forest` on the holdout set and verify that the model at `uri` predicts the same."""
    scored = forest.predict(data.holdout)
    y_pred = F.col("y_pred")
    error, max_abs_diff = (
        registry.load_artifact(uri)
        .predict(scored, "reloaded")
        .agg(rmse(y_pred, F.col(LABEL)), F.max(F.abs(y_pred - F.col("reloaded"))))
        .first()
    )
    if max_abs_diff is None or max_abs_diff > RELOAD_TOLERANCE:
        raise ModelError(
            f"the model saved as {uri} does not predict like the trained one"
        )
    predictions = scored.select(*FEATURES.key, F.col(LABEL).alias("y_true"), y_pred)
    return Run(
        run_id, data.summary, forest.applied(params), forest, uri, predictions, error
    )


def record_run(
    run: Run,
    name: str,
    registry: Registry,
    promote: bool = False,
    cutoff: datetime | None = None,
) -> None:
    """Log a run of the model `name`, registering a version if it passed the quality gate."""
    feature_names, importances = zip(*run.forest.importances.items())
    record = create_single_row_df(
        registry.spark,
        city=name,
        run_id=run.run_id,
        params=params_column(run.params),
        rmse=run.rmse,
        artifact_uri=run.artifact_uri,
        artifact_status=VERIFIED,
        importances=F.map_from_arrays(
            F.lit(list(feature_names)), F.lit(list(importances))
        ),
        cutoff=cutoff,
        **run.summary._asdict(),
    )
    registry.record_runs(record, run.run_id, promote)
    log.info(
        "run %s of model %r has an error of %.4f hours", run.run_id, name, run.rmse
    )


def record_baselines(features: DataFrame, registry: Registry) -> DataFrame:
    """Store the per-city errors of two naive baselines that a trained model should beat."""
    errors = training_set.compute_baseline_errors(training_set.split_by_time(features))
    return registry.table(BASELINE_RUNS).append(errors)


def derive_run_id(*key_parts: object) -> str:
    """Return a deterministic run id by hashing the values that identify the run."""
    return hashlib.sha256(repr(key_parts).encode()).hexdigest()[:32]


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from Python values or literal columns."""
    columns = (
        (wall_clock(value) if isinstance(value, datetime) else F.lit(value)).alias(name)
        for name, value in values.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)
