"""Tests for training jobs on small synthetic series, checking holdout error and run metadata."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from raincheck.errors import EmptyInputError, ModelError, SchemaError
from raincheck.jobs import city_training, training
from raincheck.jobs.city_training import retrain_due_cities, train_per_city
from raincheck.jobs.promotion import DEPLOYMENTS, MODEL_STAGES, MODEL_VERSIONS
from raincheck.jobs.retraining import retrain_weekly
from raincheck.jobs.scoring import score_by_city
from raincheck.models import growth
from raincheck.models.city_forests import CITY_TREES, CityForests
from raincheck.models.forecast import recursive_forecast
from raincheck.models.forest import MANIFEST, Forest, ForestParams
from raincheck.models.registry import ALL_CITIES, RUN_LOG, Registry
from raincheck.plans.lifecycle import MODEL_FOLDER, STAGING
from raincheck.plans.training_set import split_by_time
from raincheck.runtime import files
from raincheck.schemas import FEATURES, TRACKING_LOG
from raincheck.weather import PREDICTORS
from tests.builders import at, event, feature_rows, create_df, leaf, collect_sorted
from tests.comparison import assert_dataframes_equal

SMALL_FOREST_PARAMS = ForestParams(n_estimators=6, max_depth=4, max_features=8)


@pytest.fixture
def registry(spark, tmp_path) -> Registry:
    return Registry(spark, str(tmp_path))


def prepare_training_data(spark, rows) -> training.TrainingData:
    return training.prepare(create_df(spark, FEATURES, rows))


def read_published_rows(registry: Registry, spec, *columns: str) -> list[tuple]:
    return collect_sorted(registry.table(spec).read(), *columns)


def test_split_by_time_holds_out_latest_20_percent_rounded_up(spark):
    rows = [row for n in (1, 5, 6, 11, 15) for row in feature_rows(f"{n:02d}", n)]
    split_df = split_by_time(create_df(spark, FEATURES, rows[::-1]))
    test_rows = collect_sorted(split_df.where("split = 'test'"), "city_rows", "row_no")
    last_three = [(n, n - offset) for n in (11, 15) for offset in (2, 1, 0)]
    assert test_rows == [(1, 1), (5, 5), (6, 5), (6, 6), *last_three]


def test_training_rejects_insufficient_data_and_missing_columns(spark):
    with pytest.raises(EmptyInputError):
        prepare_training_data(spark, [])
    with pytest.raises(EmptyInputError):
        training.fit(
            prepare_training_data(spark, feature_rows("Aster", 1)), SMALL_FOREST_PARAMS
        )
    with pytest.raises(SchemaError, match="reh"):
        training.prepare(
            create_df(spark, FEATURES, feature_rows("Aster", 9)).drop("reh")
        )


def test_run_is_logged_and_registered_exactly_once(spark, registry, stopped_before):
    rows = feature_rows("Aster", 102)
    rows[0]["wsd"], rows[1]["delay_hours"] = None, float("nan")
    data = prepare_training_data(spark, rows)
    with stopped_before(TRACKING_LOG.name):
        training.train_and_register(data, "Aster", registry, SMALL_FOREST_PARAMS)
    run = training.train_and_register(data, "Aster", registry, SMALL_FOREST_PARAMS)
    rerun = training.train_and_register(
        prepare_training_data(spark, rows[::-1]), "Aster", registry, SMALL_FOREST_PARAMS
    )
    assert (rerun.run_id, rerun.artifact_uri) == (run.run_id, run.artifact_uri)

    (record,) = registry.log.read().collect()
    assert (record.train_rows, record.test_rows, record.dropped_rows) == (80, 20, 2)
    assert record.data_timestamp_min == rows[2]["timestamp"]
    assert record.data_timestamp_max == rows[81]["timestamp"]
    assert record.params.asDict() == {
        **asdict(SMALL_FOREST_PARAMS),
        "max_features": "8",
    }
    assert record.rmse == run.rmse < record.baseline_rmse / 2
    importances_json = files.read_text(
        spark, f"{run.artifact_uri}/{training.IMPORTANCES_FILE}"
    )
    assert json.loads(importances_json) == record.importances
    audit_fields = (
        record.validation_passed,
        record.artifact_status,
        record.rmse_in_sample,
    )
    assert audit_fields == (1, "verified", False) and record.export_timestamp
    assert record.model_uri == f"{run.artifact_uri}/{MODEL_FOLDER}"
    assert registry.resolve("Aster", STAGING).version == 1
    assert registry.version_of("Aster", run.run_id) == 1


def test_run_above_error_threshold_is_logged_but_not_registered(spark, registry):
    data = prepare_training_data(spark, feature_rows("Aster", 60, noise=9))
    run = training.train_and_register(
        data, "Aster", registry, SMALL_FOREST_PARAMS, promote=True
    )
    assert not run.passed and registry.version_of("Aster", run.run_id) is None
    log_rows = collect_sorted(
        registry.log.read(), "event_type", "validation_passed", "artifact_status"
    )
    assert log_rows == [("run", 0, "skipped")]


def test_run_logs_only_applied_params_and_flags_in_sample_rmse(spark, registry):
    data = training.prepare(
        create_df(spark, FEATURES, feature_rows("Aster", 40)), test_share=0
    )
    training.train_and_register(data, ALL_CITIES, registry, SMALL_FOREST_PARAMS)
    (record,) = registry.log.read().collect()
    assert record.params.min_samples_split is None and record.rmse_in_sample


def test_holdout_rows_do_not_leak_into_training(spark):
    rows = feature_rows("Aster", 100)
    modified_rows = rows[:80] + [
        {**row, "delay_hours": 9.0, "t1h": 50.0} for row in rows[80:]
    ]
    original_model, modified_model = (
        training.fit(prepare_training_data(spark, variant), SMALL_FOREST_PARAMS)
        for variant in (rows, modified_rows)
    )
    assert original_model.importances == pytest.approx(modified_model.importances)


def test_fits_all_trees_per_city_even_with_one_training_row(spark):
    data = prepare_training_data(
        spark, feature_rows("Aster", 50) + feature_rows("Pair", 2)
    )
    model = CityForests.fit(data.train, replace(SMALL_FOREST_PARAMS, n_estimators=11))
    trees = collect_sorted(model.trees, "city", "tree", F.col("nodes")[0]["value"])
    assert [row[:2] for row in trees] == [
        (c, n) for c in ("Aster", "Pair") for n in range(11)
    ]
    assert len({root_value for _, _, root_value in trees}) == 11 + 1
    importances = model.importances
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["pty"] + importances["rn1"] + importances["t1h"] > 0.7


@pytest.mark.parametrize("learner", [Forest, CityForests])
def test_model_is_independent_of_partitioning_and_rows_per_key_limit(
    spark, rows_per_key, learner
):
    rows = feature_rows("Hub", 200) + feature_rows("Aster", 30)
    features_df = create_df(spark, FEATURES, rows)
    expected_df = (
        learner.fit(features_df.coalesce(1), SMALL_FOREST_PARAMS)
        .predict(features_df)
        .checkpoint()
    )
    rows_per_key(15)
    model = learner.fit(
        create_df(spark, FEATURES, rows[::-1]).repartition(11), SMALL_FOREST_PARAMS
    )
    assert_dataframes_equal(model.predict(features_df), expected_df)


def test_load_rejects_missing_model_or_wrong_model_type(spark, tmp_path):
    files.write_text(spark, str(tmp_path / "other" / MANIFEST), '{"kind": "linear"}')
    for folder in ("other", "nothing"):
        with pytest.raises(ModelError):
            Forest.load(spark, str(tmp_path / folder))


def test_weekly_retraining_resumes_and_keeps_production_model_when_validation_fails(
    spark, registry, stopped_before
):
    weeks = [feature_rows("Aster", 60, at(3)), feature_rows("Birch", 60, at(10))]
    weeks += [
        feature_rows("Cedar", 90, at(17), noise=9),
        feature_rows("Lone", 1, at(1)),
    ]
    features_df = create_df(spark, FEATURES, [row for week in weeks for row in week])
    (first_run,) = retrain_weekly(
        features_df, registry, SMALL_FOREST_PARAMS, until=at(16)
    ).collect()
    backfill_df = create_df(spark, FEATURES, feature_rows("Elder", 24, at(1)))
    with stopped_before(DEPLOYMENTS.name):
        retrain_weekly(features_df, registry, SMALL_FOREST_PARAMS)
    runs_df = retrain_weekly(
        features_df.union(backfill_df), registry, SMALL_FOREST_PARAMS
    )
    assert collect_sorted(
        runs_df, "cutoff", "train_rows", "passed", "version", "alias"
    ) == [
        (at(10), 48, True, 1, "archived"),
        (at(17), 96, True, 2, "prod"),
        (at(24), 168, False, None, None),
    ]
    assert (
        registry.resolve(ALL_CITIES, "archived").artifact_uri == first_run.artifact_uri
    )
    assert read_published_rows(registry, MODEL_VERSIONS, "version") == [(1,), (2,)]
    assert read_published_rows(registry, MODEL_STAGES, "version", "alias") == [
        (1, "archived"),
        (2, "prod"),
    ]
    assert read_published_rows(
        registry, DEPLOYMENTS, "version", "archived_version"
    ) == [(1, None), (2, 1)]


def test_each_city_is_scored_by_its_own_model_with_skewed_data(
    spark, registry, rows_per_key
):
    rows_per_key(100)
    delays = {"Calm": 0.0, "Slow": 2.0}
    rows = [
        {**r, "delay_hours": delay}
        for c, delay in delays.items()
        for r in feature_rows(c, 30)
    ]
    rows += (
        feature_rows("Hub", 200)
        + feature_rows("Wild", 40, noise=9)
        + feature_rows("Lone", 1)
    )
    runs_df = train_per_city(
        prepare_training_data(spark, rows), registry, SMALL_FOREST_PARAMS, promote=True
    )
    expected_passed = {"Calm": True, "Hub": True, "Slow": True, "Wild": False}
    assert dict(collect_sorted(runs_df, "city", "passed")) == expected_passed
    assert read_published_rows(registry, DEPLOYMENTS, "city") == [
        ("Calm",),
        ("Hub",),
        ("Slow",),
    ]

    rows += [{**row, "delay_hours": 2.0} for row in feature_rows("Slow", 250, at(10))]
    rows[0] = {**rows[0], "reh": None}
    scored_pdf = score_by_city(create_df(spark, FEATURES, rows), registry).toPandas()
    assert len(scored_pdf) == len(rows)
    unscored_pdf = scored_pdf[scored_pdf["y_pred"].isna()]
    assert unscored_pdf["city"].value_counts().to_dict() == {
        "Wild": 40,
        "Lone": 1,
        "Calm": 1,
    }
    mae_by_city = (
        (scored_pdf["y_pred"] - scored_pdf["delay_hours"])
        .abs()
        .groupby(scored_pdf["city"])
        .mean()
    )
    assert (
        mae_by_city["Calm"] < 1e-9
        and mae_by_city["Slow"] < 1e-9
        and mae_by_city["Hub"] < 0.15
    )


def test_corrupt_model_artifact_does_not_block_other_cities(
    spark, registry, monkeypatch
):
    def grow_incomplete_forest(df, params):
        return growth.grow_trees(df, params).where("city != 'Birch' OR tree > 0")

    monkeypatch.setattr(city_training, "grow_trees", grow_incomplete_forest)
    data = prepare_training_data(
        spark, feature_rows("Aster", 40) + feature_rows("Birch", 40)
    )
    passed_run, failed_run = (
        train_per_city(data, registry, SMALL_FOREST_PARAMS).orderBy("city").collect()
    )
    assert (
        passed_run.passed and not failed_run.passed and failed_run.artifact_uri is None
    )


def test_scoring_plan_size_is_independent_of_artifact_count(spark, tmp_path):
    def count_plan_lines(num_artifacts: int) -> int:
        registry = Registry(spark, str(tmp_path / str(num_artifacts)))
        events = []
        for n in range(num_artifacts):
            events += [event(2 * n, city=str(n)), event(2 * n + 1, "promote", str(n))]
        trees = [
            (f"models/{2 * n}", str(n), 0, [leaf(0.0)]) for n in range(num_artifacts)
        ]
        registry.log.append(create_df(spark, RUN_LOG, events))
        registry.city_trees.append(create_df(spark, CITY_TREES, trees))
        scored_df = score_by_city(
            create_df(spark, FEATURES, feature_rows("1", 2)), registry
        )
        assert collect_sorted(scored_df, "y_pred") == [(0.0,)] * 2
        return scored_df._jdf.queryExecution().optimizedPlan().toString().count("\n")

    assert count_plan_lines(2) == count_plan_lines(200)


def test_due_cities_are_retrained_and_deployed_once(spark, registry, stopped_before):
    row_counts = {"Fresh": 40, "New": 40, "Stale": 40, "Lone": 1}
    rows = [
        row
        for city, count in row_counts.items()
        for row in feature_rows(city, count, at(20))
    ]
    features_df = create_df(
        spark, FEATURES, rows + feature_rows("Wild", 40, at(20), noise=9)
    )
    events = [event(9, city="Stale")]
    for n, (city, day) in enumerate({"Fresh": 20, "Stale": 1, "Wild": 1}.items()):
        events += [event(2 * n, "run", city, data_timestamp_max=at(day))]
        events += [event(2 * n + 1, "promote", city)]
    registry.log.append(create_df(spark, RUN_LOG, events))

    with stopped_before(DEPLOYMENTS.name):
        retrain_due_cities(features_df, registry, SMALL_FOREST_PARAMS)
    runs_df = retrain_due_cities(features_df, registry, SMALL_FOREST_PARAMS)
    columns = (
        "city",
        "train_rows",
        "outcome",
        "version",
        "archived_version",
        "prod_version",
    )
    assert collect_sorted(runs_df, *columns) == [
        ("Lone", 0, "no_data", None, None, None),
        ("New", 32, "deployed", 1, None, 1),
        ("Stale", 32, "deployed", 3, 1, 3),
        ("Wild", 32, "failed_gate", None, None, 1),
    ]
    expected_deployments = [
        ("Fresh", 1),
        ("New", 1),
        ("Stale", 1),
        ("Stale", 3),
        ("Wild", 1),
    ]
    assert (
        read_published_rows(registry, DEPLOYMENTS, "city", "version")
        == expected_deployments
    )
    assert (
        collect_sorted(registry.load("Stale").trees, "city")
        == [("Stale",)] * SMALL_FOREST_PARAMS.n_estimators
    )


def test_recursive_forecast_matches_sequential_one_step_predictions(spark):
    rows = feature_rows("Aster", 100) + feature_rows("Broken", 51)
    del rows[-9]
    data = prepare_training_data(spark, rows)
    model = training.fit(data, replace(SMALL_FOREST_PARAMS, max_features=2))
    forecast = (
        recursive_forecast(data.split, model, horizon=4)
        .orderBy("city", "step")
        .collect()
    )
    assert [row.step for row in forecast] == [1, 2, 3, 4, 1, 2]

    predictions = []
    for row, step in zip(rows[80:], forecast[:4]):
        row = {
            **row,
            **dict(zip(("delay_hours_lag1", "delay_hours_lag2"), predictions)),
        }
        predictions.insert(
            0, model.predict(create_df(spark, FEATURES, [row])).first().y_pred
        )
        expected = (
            row["timestamp"],
            row["delay_hours_lag1"],
            row["delay_hours_lag2"],
            predictions[0],
        )
        assert (step.timestamp, step.used_lag1, step.used_lag2, step.y_pred) == expected


def _fit_predict_exhaustive_tree(
    x: np.ndarray, y: np.ndarray, max_depth: int, min_samples_split: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its in-sample predictions."""
    split_masks = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    y_pred = np.full(len(y), y.mean())
    if max_depth and len(np.unique(x, axis=0)) >= min_samples_split and split_masks:
        left_mask = min(
            split_masks, key=lambda m: y[m].var() * m.sum() + y[~m].var() * (~m).sum()
        )
        for mask in (left_mask, ~left_mask):
            y_pred[mask] = _fit_predict_exhaustive_tree(
                x[mask], y[mask], max_depth - 1, min_samples_split
            )
    return y_pred


def test_city_trees_match_exhaustive_split_search(spark):
    rng = np.random.default_rng(0)
    rows = [r for city in "abcd" for r in feature_rows(city, 60)]
    for row in rows:
        row.update(zip(PREDICTORS, rng.integers(6, size=len(PREDICTORS)).tolist()))
    features_df = create_df(spark, FEATURES, rows)
    params = ForestParams(n_estimators=1, max_depth=4, max_features=len(PREDICTORS))
    bootstrap_df = growth.bootstrap_samples(
        features_df, growth.bin_edges(features_df, params), params
    )
    predictions_df = (
        CityForests.fit(features_df, params)
        .predict(features_df)
        .join(bootstrap_df, ["city", "timestamp"])
    )
    for _, city_pdf in predictions_df.toPandas().groupby("city"):
        sample_pdf = city_pdf.loc[city_pdf.index.repeat(city_pdf["weight"])]
        x = sample_pdf[list(PREDICTORS)].to_numpy()
        y = np.log1p(sample_pdf["delay_hours"].to_numpy())
        expected = _fit_predict_exhaustive_tree(
            x, y, params.max_depth, params.min_samples_split
        )
        assert 25 < len(city_pdf) < 50
        assert np.log1p(sample_pdf["y_pred"].to_numpy()) == pytest.approx(expected)


@pytest.mark.parametrize("mild_values", [20, 2000])
def test_splits_isolate_rare_freezing_temperatures(spark, mild_values):
    rows = feature_rows("Aster", 2000)
    for n, row in enumerate(rows):
        row.update(
            dict.fromkeys(PREDICTORS, 0), t1h=1 + n % mild_values / 100, delay_hours=1.0
        )
    for n, row in enumerate(rows[700:704]):
        row.update(t1h=-1 - n / 10, delay_hours=5.0)
    features_df = create_df(spark, FEATURES, rows)
    params = ForestParams(n_estimators=3, max_depth=1, max_features=len(PREDICTORS))
    predictions = collect_sorted(
        CityForests.fit(features_df, params).predict(features_df),
        "delay_hours",
        "y_pred",
    )
    # A bootstrap sample may omit a freezing row, so those predictions only need to be closer
    # to 5 than to 1.
    assert min(y_pred for delay, y_pred in predictions if delay == 5) > 3
    assert [y_pred for delay, y_pred in predictions if delay == 1] == pytest.approx(
        [1.0] * 1996
    )


@pytest.mark.parametrize(
    "params",
    [
        ForestParams(n_estimators=7, max_depth=5),
        ForestParams(
            3, 2, None, min_samples_leaf=4, random_state=-(2**40), max_features=99
        ),
    ],
)
def test_single_task_sharded_and_level_wise_training_produce_identical_trees(
    spark, rows_per_key, monkeypatch, params
):
    rows = (
        feature_rows("Hub", 300)
        + feature_rows("Twice", 20) * 2
        + feature_rows("Pair", 1) * 2
    )
    rows += [{**row, "city": None} for row in rows[:3]] + [
        {**rows[0], "timestamp": None}
    ]
    features_df = create_df(spark, FEATURES, rows)
    expected_trees = collect_sorted(growth.grow_trees(features_df, params))
    assert {city for city, _, _ in expected_trees} == {"Hub", "Pair", "Twice"}
    monkeypatch.setattr(growth, "SAMPLES_PER_SHARE", 100)
    assert collect_sorted(growth.grow_trees(features_df, params)) == expected_trees
    rows_per_key(1)
    assert collect_sorted(growth.grow_trees(features_df, params)) == expected_trees


def test_spark_job_count_is_independent_of_tree_depth_for_small_cities(spark):
    features_df = create_df(spark, FEATURES, feature_rows("Aster", 200))
    sc = spark.sparkContext

    def count_training_jobs(depth: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        try:
            CityForests.fit(features_df, replace(SMALL_FOREST_PARAMS, max_depth=depth))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"depth {depth}"))

    assert count_training_jobs(8) == count_training_jobs(1)
