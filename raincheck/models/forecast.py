"""Recursive multi-step forecasting that feeds predictions back in as lag features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.clock import hours_between, plus_hours
from raincheck.models.forest import Forest
from raincheck.weather import LABEL, PREDICTORS

_LAG1, _LAG2 = f"{LABEL}_lag1", f"{LABEL}_lag2"


def recursive_forecast(
    split_df: DataFrame, forest: Forest, horizon: int = 6
) -> DataFrame:
    """Forecast hourly delays after each city's training cutoff, using the known weather.

    From the second step on, earlier predictions replace actual delays in the lag features. A
    city's forecast ends at its first missing hour. Up to `horizon` rows per city are aggregated
    into one row so that all steps run in a single stage.
    """
    timestamp = F.col("timestamp")
    origin = F.col("train_until")
    step = F.col("step")
    row = F.struct("timestamp", *PREDICTORS, LABEL)
    cities = (
        split_df.withColumn("step", hours_between(origin, timestamp).cast("int"))
        .where(step.between(1, horizon) & (plus_hours(origin, step) == timestamp))
        .groupBy("city")
        .agg(F.map_from_entries(F.collect_list(F.struct(step, row))).alias("ahead"))
    )
    step_cols: list[str] = []
    for n in range(1, horizon + 1):
        inputs = cities.select(
            "city", "ahead", *step_cols, F.col("ahead")[n].alias("now")
        )
        predicted_lags = {
            lag: F.col(step_col)["y_pred"]
            for lag, step_col in zip((_LAG1, _LAG2), step_cols[::-1])
        }
        scored = forest.predict(inputs.select("*", "now.*").withColumns(predicted_lags))
        is_valid_step = timestamp.isNotNull() & F.col(_LAG1).isNotNull()
        result = F.struct(
            F.lit(n).alias("step"),
            timestamp,
            F.col(_LAG1).alias("used_lag1"),
            F.col(_LAG2).alias("used_lag2"),
            F.col(LABEL).alias("y_true"),
            "y_pred",
        )
        step_cols.append(f"step{n}")
        cities = scored.withColumn(step_cols[-1], F.when(is_valid_step, result))
    return cities.select("city", F.inline(F.array_compact(F.array(*step_cols))))
