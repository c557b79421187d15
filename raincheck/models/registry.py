"""The model registry: a tracking log, saved models, and tables derived from the log.

Models are named by city. Versions and aliases are derived entirely from the log, so a single
atomic append records a run, registers it if it is ready, and optionally promotes it.

The global model is saved as a directory. Per-city models are stored as rows in the `city_trees`
table, keyed by `artifact_uri`, so any number of them can be joined to the rows they score.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from raincheck.errors import ModelError
from raincheck.functions.clock import utc_now, wall_clock
from raincheck.models.city_forests import CITY_TREES, CityForests
from raincheck.models.forest import MANIFEST, Forest, ForestParams
from raincheck.plans import lifecycle
from raincheck.plans.lifecycle import MODEL_FOLDER, PROD, PROMOTE, RUN
from raincheck.plans.saved_models import VERIFIED, artifact_status
from raincheck.runtime import files
from raincheck.schemas import TRACKING_LOG, TableSpec
from raincheck.sources.dataset import empty_table
from raincheck.sources.table import Table

# Name of the global model, which is trained on and serves all cities.
ALL_CITIES = "*"

Model = Forest | CityForests

RUN_LOG = TRACKING_LOG.with_columns(
    """train_rows BIGINT, test_rows BIGINT, dropped_rows BIGINT, baseline_rmse DOUBLE,
       cutoff TIMESTAMP_NTZ, importances MAP<STRING, DOUBLE>, rmse_in_sample BOOLEAN,
       validation_passed INT, artifact_status STRING, model_uri STRING,
       export_timestamp TIMESTAMP_NTZ"""
)


def filter_for_model(df: DataFrame, model_name: str) -> DataFrame:
    """Filter feature rows or requests to those covered by the given model."""
    return df if model_name == ALL_CITIES else df.where(F.col("city") == model_name)


def params_column(params: ForestParams) -> Column:
    """Convert forest hyperparameters to the log's `params` struct."""
    return F.struct(
        *(F.lit(value).alias(name) for name, value in asdict(params).items())
    )


def _with_audit_fields(runs: DataFrame) -> DataFrame:
    status = artifact_status(F.col("artifact_status"))
    is_verified = status == VERIFIED
    return runs.withColumns(
        {
            "artifact_status": status,
            "rmse_in_sample": F.when(
                F.col("rmse").isNotNull(), F.col("test_rows") == 0
            ),
            "validation_passed": lifecycle.validation_passed().cast("int"),
            "model_uri": F.when(
                is_verified, F.concat("artifact_uri", F.lit(f"/{MODEL_FOLDER}"))
            ),
            "export_timestamp": F.when(is_verified, wall_clock(utc_now())),
        }
    )


class Registry:
    """Model registry under `root`. If `base` is set, it extends that dataset's tracking log."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = Table(spark, root, RUN_LOG, base)
        self.city_trees = Table(spark, root, CITY_TREES)
        # Saved models are immutable, so the most recently loaded one is safe to cache.
        self.load_artifact = lru_cache(maxsize=1)(self._load_artifact)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def new_artifact_uri(self, run_id: str) -> str:
        """Generate a unique artifact URI for a run, so retries never overwrite existing files."""
        return f"{self.root}/artifacts/{run_id}-{uuid.uuid4().hex[:8]}"

    def save_artifact(self, model: Model, run_id: str) -> str:
        """Save a run's model and return its artifact URI."""
        uri = self.new_artifact_uri(run_id)
        if isinstance(model, CityForests):
            self.city_trees.append(model.trees.withColumn("artifact_uri", F.lit(uri)))
        else:
            model.save(self.spark, f"{uri}/{MODEL_FOLDER}")
        return uri

    def has_recorded(self, batch_id: str) -> bool:
        return self.log.has_batch(batch_id)

    def record_runs(
        self, runs: DataFrame, batch_id: str, promote: bool = False
    ) -> None:
        """Append runs to the log, unless `batch_id` has already been recorded.

        `runs` may contain any subset of the log's columns. `artifact_status` holds the result of
        verifying the saved model; the other audit fields are derived. If `promote` is set, each
        ready run is followed by a promotion request.
        """
        is_ready = lifecycle.gate_verdict() == "ready"
        event_types = F.when(
            F.lit(promote) & is_ready, F.lit([RUN, PROMOTE])
        ).otherwise(F.lit([RUN]))
        events = _with_audit_fields(self._padded(runs)).withColumn(
            "event_type", F.explode(event_types)
        )
        run_cols = [
            name for name in events.columns if name not in ("city", "event_type")
        ]
        is_run = F.col("event_type") == RUN
        self._append(
            events.withColumns({c: F.when(is_run, F.col(c)) for c in run_cols}),
            batch_id,
        )

    def request_promotions(
        self, cities: DataFrame, batch_id: str | None = None
    ) -> None:
        """Request promotion of each `city`'s staging version to production."""
        requests = cities.select("city", F.lit(PROMOTE).alias("event_type")).distinct()
        self._append(self._padded(requests), batch_id)

    def stages(self, model_name: str) -> DataFrame:
        """Return a model's versions with their runs, stages and aliases."""
        return lifecycle.model_stages(self._events_of(model_name))

    def version_of(self, model_name: str, run_id: str) -> int | None:
        """Return the model version registered for a run, or None if it was not registered."""
        versions = lifecycle.model_versions(self._events_of(model_name))
        version_row = (
            versions.where(F.col("run_id") == run_id).select("version").first()
        )
        return version_row and version_row.version

    def artifact_of(self, run_id: str) -> str:
        """Return the artifact URI of a recorded run."""
        return self.log.read().where(F.col("run_id") == run_id).first().artifact_uri

    def resolve(self, model_name: str, alias: str = PROD) -> Row:
        """Resolve an alias to its `version`, `run_id` and `artifact_uri`."""
        version_row = self.stages(model_name).where(F.col("alias") == alias).first()
        if version_row is None:
            raise ModelError(
                f"no version of the model {model_name!r} has the alias {alias!r}"
            )
        return version_row

    def load(self, model_name: str, alias: str = PROD) -> Model:
        return self.load_artifact(self.resolve(model_name, alias).artifact_uri)

    def _events_of(self, model_name: str) -> DataFrame:
        return self.log.read().where(F.col("city") == model_name)

    def _load_artifact(self, artifact_uri: str) -> Model:
        model_dir = f"{artifact_uri}/{MODEL_FOLDER}"
        if files.exists(self.spark, f"{model_dir}/{MANIFEST}"):
            return Forest.load(self.spark, model_dir)
        trees = self.city_trees.read().where(F.col("artifact_uri") == artifact_uri)
        if trees.isEmpty():
            raise ModelError(f"there is no saved model named {artifact_uri}")
        return CityForests(trees)

    def _padded(self, events: DataFrame) -> DataFrame:
        missing_cols_df = empty_table(self.spark, RUN_LOG).drop(*events.columns)
        return events.unionByName(missing_cols_df, allowMissingColumns=True)

    def _append(self, events: DataFrame, batch_id: str | None) -> None:
        """Append events with IDs and timestamps that keep them in order after all logged events."""
        last_id, last_time = (
            self.log.read().agg(F.max("event_id"), F.max("event_time")).first()
        )
        now = utc_now()
        ordering_cols = {
            "event_id": F.monotonically_increasing_id() + (last_id or 0) + 1,
            "event_time": wall_clock(max(now, last_time or now)),
        }
        self.log.append(events.withColumns(ordering_cols), batch_id)
