"""Tests for queries that SQL cannot fully specify: estimates, random noise and trained models.

Deterministic columns are compared with SQL; the rest are checked against error bounds.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from raincheck.functions.calendar import WEEKDAYS
from raincheck.queries import scoring, series, staging, streams, training, warehouse
from raincheck.queries.lifecycle_sql import REGISTER_MODEL_VERSIONS, RETRAINING_DUE
from raincheck.queries.scoring_sql import (
    PARSE_SCORING_REQUESTS,
    PERSISTENCE_ERRORS,
    RESPONSE_VALUES,
)
from raincheck.queries.series_sql import DELAY_LABELS
from raincheck.queries.staging_sql import EXACT_DISTINCT_OBSERVATIONS
from raincheck.queries.training_sql import BASELINE_RUN_SUMMARY, SPLIT_ROWS
from raincheck.queries.warehouse_sql import SORTED_DAILY_VALUES
from raincheck.weather import CALENDAR_FEATURES, PREDICTORS
from tests.comparison import assert_matches_sql, run_sql

HUB_CITY = "Velmoru"


@pytest.fixture(scope="module")
def split(dataset) -> pd.DataFrame:
    return run_sql(SPLIT_ROWS, dataset).to_pandas()


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


def compute_baseline_rmse(split: pd.DataFrame) -> float:
    train, test = (
        split.loc[split["split"] == name, "delay_hours"] for name in ("train", "test")
    )
    return rmse(train.mean(), test)


def held_out(predictions: pd.DataFrame, split: pd.DataFrame) -> pd.DataFrame:
    """Join predictions to the test set, asserting full coverage and matching labels."""
    test_pdf = split[split["split"] == "test"]
    join_keys = [name for name in ("timestamp", "city") if name in predictions]
    joined = predictions.merge(test_pdf, on=join_keys, validate="one_to_one")
    assert (
        len(joined) == len(test_pdf)
        and (joined["y_true"] == joined["delay_hours"]).all()
    )
    return joined


@pytest.mark.runs([staging.approx_distinct_observations])
def test_distinct_estimates_are_within_five_percent(result_of, dataset):
    periods = run_sql(EXACT_DISTINCT_OBSERVATIONS, dataset).to_pylist()
    exact = {row["period"]: row for row in periods}
    estimates = result_of(staging.approx_distinct_observations).collect()
    counts = {row["period"]: row["row_count"] for row in periods}
    assert {row.period: row.row_count for row in estimates} == counts
    for row in estimates:
        for name in ("cells", "observations"):
            assert row[name] == pytest.approx(exact[row.period][name], rel=0.05, abs=2)


@pytest.mark.runs([warehouse.approx_measure_quantiles])
def test_approx_quantiles_are_within_rank_tolerance(result_of, dataset):
    columns = run_sql(SORTED_DAILY_VALUES, dataset).to_pydict().values()
    daily_values = {(code, day): values for code, day, values in zip(*columns)}
    quantiles = result_of(warehouse.approx_measure_quantiles).collect()
    assert len(quantiles) == 5 * len(daily_values)
    for code, day, percent, count, value in quantiles:
        values, rank, tolerance = (
            daily_values[code, day],
            count * percent / 100,
            count / 1000 + 1,
        )
        assert count == len(values) and value in values
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert min_rank - tolerance <= rank <= max_rank + tolerance


@pytest.mark.runs([series.noisy_delay_labels])
def test_label_noise_is_within_bounds(result_of, dataset):
    labels = result_of(series.noisy_delay_labels)
    expected_sql = (
        f"SELECT city, observed_at, delay_hours AS base_delay FROM ({DELAY_LABELS})"
    )
    assert_matches_sql(labels.drop("delay_hours"), expected_sql, dataset)
    noise = labels.toPandas().eval("delay_hours - base_delay")
    assert 0.15 < noise.max() <= 0.2 and -0.2 <= noise.min() < -0.15


@pytest.mark.runs([scoring.format_scoring_responses])
def test_responses_preserve_request_row_order(result_of, dataset):
    responses = result_of(scoring.format_scoring_responses)
    assert_matches_sql(responses.drop("response"), RESPONSE_VALUES, dataset)
    for row in responses.collect():
        assert json.loads(row.response) == {
            key: row[key] for key in ("y_pred", "y_true", "time")
        }


@pytest.mark.runs([training.train_and_register_model])
def test_hub_model_beats_baseline_and_gets_next_version(result_of, dataset, split):
    hub_split = split[split["city"] == HUB_CITY]
    test_pdf = held_out(
        result_of(training.train_and_register_model).toPandas(), hub_split
    )
    run = test_pdf.iloc[0]
    train_ts = hub_split.loc[hub_split["split"] == "train", "timestamp"]
    assert run["rmse"] == pytest.approx(rmse(test_pdf["y_pred"], test_pdf["y_true"]))
    assert run["passed"] and run["rmse"] < compute_baseline_rmse(hub_split)
    time_range = run["data_timestamp_min"], run["data_timestamp_max"]
    assert (run["train_rows"], *time_range) == (
        len(train_ts),
        train_ts.min(),
        train_ts.max(),
    )
    runs_sql = f"""FROM tracking_log WHERE city = '{HUB_CITY}' AND event_type = 'run' AND rmse <= 0.5
                  AND run_id IS NOT NULL AND artifact_uri IS NOT NULL"""
    assert run["version"] == len(run_sql(runs_sql, dataset)) + 1


@pytest.mark.runs([training.train_pooled_model])
def test_pooled_model_beats_baseline_by_twenty_percent(result_of, dataset, split):
    pdf = held_out(result_of(training.train_pooled_model).toPandas(), split)
    assert pdf["rmse"].unique() == pytest.approx([rmse(pdf["y_pred"], pdf["y_true"])])
    assert (
        pdf["rmse"][0] <= 0.8 * compute_baseline_rmse(split)
        and (pdf["y_pred"] >= 0).all()
    )


@pytest.mark.runs([training.feature_importances])
def test_weather_feature_importance_exceeds_calendar(result_of, dataset):
    ranked = result_of(training.feature_importances).orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 16))
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    scores = pd.Series({row.feature: row.importance for row in ranked})
    assert scores[list(PREDICTORS)].sum() == pytest.approx(1)
    assert (
        scores[["pty", "rn1", "t1h", "wsd"]].sum()
        > scores[list(CALENDAR_FEATURES)].sum()
    )


@pytest.mark.runs([training.train_city_models])
def test_city_models_beat_baseline_on_average(result_of, dataset):
    runs = result_of(training.train_city_models)
    sql = f"""SELECT * EXCLUDE (persistence_rmse, mean_rmse), mean_rmse AS baseline_rmse
                FROM ({BASELINE_RUN_SUMMARY}) WHERE train_rows > 0"""
    assert_matches_sql(runs.drop("rmse", "passed"), sql, dataset)
    metrics = runs.toPandas()
    assert metrics["rmse"].mean() < metrics["baseline_rmse"].mean()
    assert (metrics["passed"] == (metrics["rmse"] <= 0.5)).all()


@pytest.mark.runs([training.retrain_and_deploy])
def test_only_due_cities_are_retrained_and_versioned(result_of, dataset):
    runs = result_of(training.retrain_and_deploy)
    expected_sql = f"""
        SELECT city, coalesce(train_rows, 0) AS train_rows, due.prod_version AS former,
               (SELECT count(*) + 1 FROM ({REGISTER_MODEL_VERSIONS}) WHERE city = due.city) AS next
        FROM ({RETRAINING_DUE}) due LEFT JOIN ({BASELINE_RUN_SUMMARY}) USING (city) WHERE due.due"""
    due_cities = {
        row["city"]: row for row in run_sql(expected_sql, dataset).to_pylist()
    }
    assert sorted(run.city for run in runs.collect()) == sorted(due_cities)
    for run in runs.collect():
        _, train_rows, old_version, new_version = due_cities[run.city].values()
        versions = run.version, run.archived_version, run.prod_version
        assert run.train_rows == train_rows and (run.outcome == "no_data") == (
            not train_rows
        )
        if train_rows and run.rmse <= 0.5:
            assert (run.outcome, *versions) == (
                "deployed",
                new_version,
                old_version,
                new_version,
            )
        else:
            assert (run.model_uri, run.artifact_status, *versions) == (
                *[None] * 4,
                old_version,
            )
    metrics = runs.toPandas()
    assert metrics["rmse"].mean() < metrics["baseline_rmse"].mean()
    assert metrics["model_uri"].dropna().is_unique


@pytest.mark.runs([training.continuous_training])
def test_weekly_runs_use_only_data_before_cutoff(result_of, dataset, split):
    runs = result_of(training.continuous_training).toPandas().sort_values("cutoff")
    weeks = sorted(split["timestamp"].dt.to_period("W").unique())
    assert list(runs["cutoff"]) == [(week + 1).start_time for week in weeks]
    for run in runs.itertuples():
        city_counts = split[split["timestamp"] < run.cutoff].groupby("city").size()
        n_test = np.ceil(city_counts / 5).sum()
        assert (run.train_rows, run.test_rows) == (city_counts.sum() - n_test, n_test)
        assert run.train_rows < 500 or run.rmse < run.baseline_rmse
    passing = runs[runs["passed"]]
    assert list(passing["version"]) == list(range(1, len(passing) + 1))
    assert (
        list(passing["alias"].dropna())
        == list(passing["alias"][-2:])
        == ["archived", "prod"]
    )


@pytest.mark.runs([training.tune_forest])
def test_tuning_validates_on_training_rows_and_flags_best_trial(
    result_of, dataset, split
):
    trials = result_of(training.tune_forest).toPandas()
    city_counts = split[split["split"] == "train"].groupby("city").size()
    n_val = np.ceil(city_counts / 5).sum()
    (best,) = trials[trials["best"]].itertuples()
    assert len(trials) == 6 and best.rmse == trials["rmse"].min() < best.baseline_rmse
    assert (best.fit_rows, best.validation_rows) == (city_counts.sum() - n_val, n_val)


def test_forecasts_stay_within_the_error_limit(spark, datasets):
    data_dir = str(datasets / "sf0.01")
    pdf = training.recursive_delay_forecast(spark, data_dir).toPandas()
    train = run_sql(f"FROM ({SPLIT_ROWS}) WHERE split = 'train'", data_dir).to_pandas()
    error = rmse(pdf["y_pred"], pdf["y_true"])
    assert len(pdf) > 100 and error < min(
        0.5, rmse(train["delay_hours"].mean(), pdf["y_true"])
    )


@pytest.mark.runs([scoring.score_feature_table])
def test_reloaded_model_scores_every_row_with_finite_predictors(
    result_of, dataset, split
):
    scored = result_of(scoring.score_feature_table).toPandas()
    joined = scored.merge(
        run_sql("FROM feature_delays", dataset).to_pandas(), how="outer"
    )
    assert len(joined) == len(scored)
    assert joined["same_as_trained"].all() and (joined["version"] == 1).all()
    assert (
        joined["y_pred"].notna() == np.isfinite(joined[list(PREDICTORS)]).all(axis=1)
    ).all()
    test_pdf = held_out(scored, split)
    assert rmse(test_pdf["y_pred"], test_pdf["y_true"]) < compute_baseline_rmse(split)


@pytest.mark.runs([scoring.score_city_models])
def test_city_models_score_test_rows(result_of, dataset, split):
    test_pdf = held_out(result_of(scoring.score_city_models).toPandas(), split)
    scored = test_pdf[test_pdf["version"] == 1]
    assert len(scored) > 0.9 * len(test_pdf)
    assert rmse(scored["y_pred"], scored["y_true"]) < compute_baseline_rmse(split)


@pytest.mark.runs([scoring.score_requests_by_city])
def test_city_models_score_requests(result_of, dataset, split):
    responses = result_of(scoring.score_requests_by_city)
    requests = run_sql(RESPONSE_VALUES, dataset).to_pandas()
    joined = responses.toPandas().merge(
        requests, on=["request_id", "time"], suffixes=("", "_sent")
    )
    assert len(joined) == responses.count() > 0.7 * len(requests)
    predicted, actual, expected = (
        np.concatenate(list(joined[name]))
        for name in ("y_pred", "y_true", "y_true_sent")
    )
    assert list(actual) == list(expected)
    assert rmse(predicted, actual) < rmse(split["delay_hours"].mean(), actual)


@pytest.mark.runs([scoring.serving_errors])
def test_serving_errors_cover_every_scored_row_and_beat_persistence(result_of, dataset):
    daily_errors = result_of(scoring.serving_errors)
    assert_matches_sql(
        daily_errors.drop("bias", "rmse", "passed"), PERSISTENCE_ERRORS, dataset
    )
    metrics = daily_errors.toPandas()
    assert (metrics["bias"].abs() <= metrics["rmse"] + 1e-9).all()
    assert (metrics["passed"] == (metrics["rmse"] <= 0.5)).all()
    assert metrics.eval("row_count * (rmse ** 2 - persistence_rmse ** 2)").sum() < 0


@pytest.mark.runs([scoring.score_requests, streams.stream_score_requests])
def test_batch_and_streaming_predictions_match_and_beat_baseline(
    result_of, dataset, split
):
    batch_df = result_of(scoring.score_requests)
    batch_sql = f"SELECT request_id, time, y_true FROM ({RESPONSE_VALUES})"
    assert_matches_sql(batch_df.drop("city", "y_pred"), batch_sql, dataset)
    stream_df = result_of(streams.stream_score_requests)
    stream_sql = f"""SELECT request_id, row_pos, city, timestamp, delay_hours AS y_true
                   FROM ({PARSE_SCORING_REQUESTS})"""
    assert_matches_sql(stream_df.drop("y_pred"), stream_sql, dataset)

    pdf = stream_df.toPandas().sort_values(["request_id", "row_pos"])
    batch_preds = np.concatenate(
        list(batch_df.toPandas().sort_values("request_id")["y_pred"])
    )
    assert batch_preds == pytest.approx(list(pdf["y_pred"]))
    assert rmse(batch_preds, pdf["y_true"]) < rmse(
        split["delay_hours"].mean(), pdf["y_true"]
    )
