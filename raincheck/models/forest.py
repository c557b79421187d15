"""Pooled model for all cities: an MLlib random forest regressor on the log-transformed delay."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.errors import ModelError
from raincheck.functions.numeric import all_finite
from raincheck.runtime import files
from raincheck.weather import LABEL, LOG_LABEL, PREDICTORS

MANIFEST = "manifest.json"
_VECTOR, _PREDICTION = "_predictors", "_log_delay"


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. The defaults are tuned for a single-city model."""

    n_estimators: int = 339
    max_depth: int = 17
    min_samples_split: int | None = 9
    min_samples_leaf: int = 1
    random_state: int = 42
    max_features: int = 3


# A pooled model has enough rows to approach the label's noise floor with far fewer nodes.
POOLED_PARAMS = ForestParams(n_estimators=20, max_depth=8)

# MLlib samples by partition and row position, so both must depend only on the data for training
# to be reproducible.
ROWS_PER_PARTITION, MIN_PARTITIONS = 500_000, 8


@dataclass(frozen=True)
class Forest:
    """A single forest for all cities. It is sent to every task, so scoring needs no shuffle."""

    KIND = "random_forest"

    params: ForestParams
    partitions: int
    model: RandomForestRegressionModel

    @classmethod
    def fit(cls, df: DataFrame, params: ForestParams) -> Forest:
        """Train on any number of complete feature rows, which should be read from files."""
        num_partitions = max(math.ceil(df.count() / ROWS_PER_PARTITION), MIN_PARTITIONS)
        key_cols = ("city", "timestamp")
        ordered = df.repartition(num_partitions, *key_cols).sortWithinPartitions(
            *key_cols
        )
        train_df = _assemble_features(ordered).select(
            _VECTOR, F.log1p(LABEL).alias(LOG_LABEL)
        )
        regressor = RandomForestRegressor(
            featuresCol=_VECTOR,
            labelCol=LOG_LABEL,
            predictionCol=_PREDICTION,
            numTrees=params.n_estimators,
            maxDepth=params.max_depth,
            minInstancesPerNode=params.min_samples_leaf,
            featureSubsetStrategy=str(params.max_features),
            seed=params.random_state,
            cacheNodeIds=True,
        )
        return cls(cls.applied(params), num_partitions, regressor.fit(train_df))

    @staticmethod
    def applied(params: ForestParams) -> ForestParams:
        """Return the effective hyperparameters; MLlib does not support `min_samples_split`."""
        return replace(params, min_samples_split=None)

    def predict(self, df: DataFrame, output: str = "y_pred") -> DataFrame:
        """Add the predicted delay in hours; null where a predictor is not finite."""
        delay_hours = F.when(all_finite(PREDICTORS), F.expm1(_PREDICTION))
        scored = self.model.transform(_assemble_features(df))
        return scored.withColumn(output, delay_hours).drop(_VECTOR, _PREDICTION)

    @cached_property
    def importances(self) -> dict[str, float]:
        """Each predictor's share of the reduction in squared error, averaged over the trees."""
        return dict(zip(PREDICTORS, self.model.featureImportances.toArray().tolist()))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, writing the manifest last so that its presence marks a complete save."""
        self.model.save(f"{folder}/forest")
        manifest = {
            "kind": self.KIND,
            "predictors": PREDICTORS,
            "params": asdict(self.params),
        }
        manifest_json = json.dumps(
            {**manifest, "partitions": self.partitions}, indent=2
        )
        files.write_text(spark, f"{folder}/{MANIFEST}", manifest_json)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        if not files.exists(spark, f"{folder}/{MANIFEST}"):
            raise ModelError(f"there is no saved model in {folder}")
        manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))
        if (manifest.get("kind"), manifest.get("predictors")) != (
            cls.KIND,
            list(PREDICTORS),
        ):
            raise ModelError(
                f"the model in {folder} is of another kind or has other predictors"
            )
        model = RandomForestRegressionModel.load(f"{folder}/forest")
        return cls(ForestParams(**manifest["params"]), manifest["partitions"], model)


def _assemble_features(df: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"coalesce(double({name}), double('NaN'))" for name in PREDICTORS
    )
    return df.withColumn(_VECTOR, array_to_vector(F.expr(f"array({features_sql})")))
