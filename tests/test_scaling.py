"""Tests for how often wide rows are shuffled and how many rows each task processes."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from raincheck.jobs import scoring
from raincheck.jobs.scoring import answer_requests_by_city, score_by_city
from raincheck.models.city_forests import CITY_TREES, predict_with_trees
from raincheck.models.registry import RUN_LOG, Registry
from raincheck.operators.keys import dealt
from raincheck.operators.series import MAX_ROWS_SETTING, find_skewed_keys
from raincheck.plans.quality import audit_constraints
from raincheck.plans.staging import conflicting_replays
from raincheck.plans.star import StarSchema
from raincheck.plans.training_set import drift
from raincheck.runtime.scratch import materialize
from raincheck.runtime.session import ROWS_PER_TASK_SETTING
from raincheck.schemas import FEATURES, SCORING_REQUESTS, STAGING, WAREHOUSE_TABLES
from raincheck.sources.staging import StagingTable
from tests.builders import (
    event,
    feature_rows,
    create_df,
    leaf,
    request,
    request_body,
    split,
    staged,
    collect_sorted,
)


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that lists the input columns and partitioning of a DataFrame's shuffles."""

    def get_shuffles(df) -> list[tuple[str, str]]:
        df.explain("formatted")
        return re.findall(
            r"\) Exchange\nInput (.*)\nArguments: (.*)", capsys.readouterr().out
        )

    return get_shuffles


def test_prediction_shuffles_trees_once(session, shuffles_of):
    trees = create_df(session, CITY_TREES, [("models/0", "Aster", 0, [leaf(0.0)])])
    scored = predict_with_trees(
        create_df(session, FEATURES, feature_rows("Aster", 2)), trees
    )
    assert sum("nodes" in columns for columns, _ in shuffles_of(scored)) == 1
    assert collect_sorted(scored, "y_pred") == [(0.0,)] * 2


def get_max_shuffle_bytes(df, capsys) -> float:
    """Return the uncompressed size of the largest shuffle. `df` must already be collected."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    sizes = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", plan)
    return max(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in sizes
    )


def test_tree_shuffle_uses_under_twenty_bytes_per_node(session, capsys):
    splits = [
        split(2 * n + 1, 2 * n + 2, threshold=-1e9, value=9.0, gain=0.1)
        for n in range(511)
    ]
    nodes = [*splits, *(leaf(n / 511) for n in range(512))]
    trees = create_df(
        session, CITY_TREES, [("models/0", "Aster", n, nodes) for n in range(2)]
    )
    scored = predict_with_trees(
        create_df(session, FEATURES, feature_rows("Aster", 2)), trees
    )
    assert [row.y_pred for row in scored.collect()] == pytest.approx([math.e - 1] * 2)
    assert get_max_shuffle_bytes(scored, capsys) < 20 * 2 * len(nodes)


@pytest.fixture
def registry(session, tmp_path) -> Registry:
    """Return a registry with a zero-delay production model and an undeployed model for Aster."""
    registry = Registry(session, str(tmp_path / "registry"))
    registry.log.append(
        create_df(session, RUN_LOG, [event(0), event(1, "promote"), event(2)])
    )
    trees = [(f"models/{n}", "Aster", 0, [leaf(float(n))]) for n in (0, 2)]
    registry.city_trees.append(create_df(session, CITY_TREES, trees))
    return registry


def test_selecting_production_trees_adds_no_tree_shuffle(
    session, registry, shuffles_of
):
    scored = score_by_city(
        create_df(session, FEATURES, feature_rows("Aster", 2)), registry
    )
    assert sum("nodes" in columns for columns, _ in shuffles_of(scored)) == 1
    assert collect_sorted(scored, "y_pred", "version") == [(0.0, 1)] * 2


def test_scoring_requests_by_city_shuffles_trees_once(
    session, registry, shuffles_of, monkeypatch, tmp_path
):
    shuffles = []

    def materialize_spy(df):
        shuffles.extend(shuffles_of(df))
        return materialize(df)

    monkeypatch.setattr(scoring, "materialize", materialize_spy)
    requests = create_df(
        session, SCORING_REQUESTS, [request(1, request_body(feature_rows("Aster", 2)))]
    )
    responses = answer_requests_by_city(requests, registry, str(tmp_path / "answers"))
    assert sum("nodes" in columns for columns, _ in shuffles) == 1
    assert collect_sorted(responses, "request_id", "y_pred") == [(1, [0.0, 0.0])]


def get_shuffle_partition_counts(
    shuffles: list[tuple[str, str]], column: str
) -> list[int]:
    """Return the partition count of each shuffle whose first partitioning key is `column`."""
    matches = (
        re.match(rf"hashpartitioning\({column}#.*, (\d+)\)", spec)
        for _, spec in shuffles
    )
    return [int(match[1]) for match in matches if match]


def test_conflicting_replays_scales_partitions_with_row_count(session, shuffles_of):
    df = create_df(
        session, STAGING, [staged(n, value=str(n // 20), nx=n % 20) for n in range(40)]
    )
    session.conf.set(ROWS_PER_TASK_SETTING, "2")
    conflicts = conflicting_replays(df)
    (num_partitions,) = get_shuffle_partition_counts(
        shuffles_of(conflicts), "observed_at"
    )
    assert num_partitions >= 20
    actual = collect_sorted(
        conflicts, "nx", "copies", "kept_value", "newest_value", "changes"
    )
    assert actual == [(nx, 2, 0, 1, 1) for nx in range(20)]


def test_skewed_replay_key_keeps_other_keys_distributed(session):
    regular = [staged(n, value=str(n // 20), nx=n % 20) for n in range(40)]
    skewed = [staged(40 + n, value=str(n % 3), nx=20) for n in range(12)]
    session.conf.set(ROWS_PER_TASK_SETTING, "2")
    session.conf.set(MAX_ROWS_SETTING, "10")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    conflicts = conflicting_replays(create_df(session, STAGING, regular + skewed))
    partition_sizes = Counter(collect_sorted(conflicts.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) <= 5
    actual = collect_sorted(
        conflicts, "nx", "copies", "kept_value", "newest_value", "changes"
    )
    assert actual == [*((nx, 2, 0, 1, 1) for nx in range(20)), (20, 12, 0, 2, 11)]


def test_replay_detection_avoids_one_group_per_observation(session, monkeypatch):
    num_cells = 500 * session.sparkContext.defaultParallelism
    unique_rows = [staged(n, nx=n) for n in range(num_cells)]
    df = create_df(session, STAGING, [*unique_rows, staged(num_cells, value="9", nx=7)])
    group_counts = []
    original_group_by = type(df).groupBy

    def group_by_spy(input_df, *cols):
        group_counts.append(input_df.select(*cols).distinct().count())
        return original_group_by(input_df, *cols)

    monkeypatch.setattr(type(df), "groupBy", group_by_spy)
    session.conf.set(ROWS_PER_TASK_SETTING, str(num_cells - 1))
    assert collect_sorted(conflicting_replays(df), "nx", "copies", "newest_value") == [
        (7, 2, 9)
    ]
    assert max(group_counts) < num_cells / 2


def test_isolating_skewed_replay_keys_avoids_reparsing_and_shuffle_joins(
    session, capsys
):
    regular = [staged(n, value=str(n // 20), nx=n % 20) for n in range(40)]
    skewed = [staged(40 + n, value=str(n // 11), nx=20) for n in range(12)]
    unchanged = [staged(60 + n, nx=21) for n in range(12)]
    session.conf.set(ROWS_PER_TASK_SETTING, "4")
    session.conf.set(MAX_ROWS_SETTING, "10")
    conflicts = conflicting_replays(
        create_df(session, STAGING, regular + skewed + unchanged)
    )
    conflicts.explain("formatted")
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|raw_json", capsys.readouterr().out
    )
    actual = collect_sorted(
        conflicts, "nx", "copies", "kept_value", "newest_value", "changes"
    )
    assert actual == [*((nx, 2, 0, 1, 1) for nx in range(20)), (20, 12, 0, 1, 1)]


def test_parsed_replays_per_task_are_bounded_regardless_of_compression(
    session, monkeypatch
):
    partition_sizes = Counter()

    def repartition_spy(input_df, key, tasks):
        partition_sizes.update(collect_sorted(input_df.select(F.spark_partition_id())))
        return dealt(input_df, key, tasks)

    monkeypatch.setattr("raincheck.operators.series.dealt", repartition_spy)
    monkeypatch.setattr("raincheck.plans.staging.PARSED_ROWS_PER_FILE", 2)
    df = create_df(
        session, STAGING, [staged(n, value=str(n // 99)) for n in range(100)]
    ).coalesce(1)
    assert collect_sorted(conflicting_replays(df), "copies", "changes") == [(100, 1)]
    assert partition_sizes.total() == 100 and max(partition_sizes.values()) <= 2 * 32


def test_small_keys_in_large_bucket_are_not_flagged_as_skewed(session):
    session.conf.set(MAX_ROWS_SETTING, "3")
    regular = [(n,) for n in range(500)] * 3
    assert (
        find_skewed_keys(create_df(session, "key INT", regular), ["key"], tasks=1)
        is None
    )
    df = create_df(session, "key INT", [*regular, (7,), *[(None,)] * 4])
    assert collect_sorted(find_skewed_keys(df, ["key"], tasks=1)) == [(None,), (7,)]


def test_drift_uses_one_shuffle_sized_by_value_count(session, shuffles_of):
    df = create_df(
        session, FEATURES, feature_rows("Aster", 15) + feature_rows("Birch", 5)
    )
    expected = collect_sorted(drift(df))
    session.conf.set(ROWS_PER_TASK_SETTING, "16")
    (num_partitions,) = get_shuffle_partition_counts(shuffles_of(drift(df)), "city")
    assert num_partitions >= 20 and collect_sorted(drift(df)) == expected
    session.conf.set(MAX_ROWS_SETTING, "10")
    assert collect_sorted(drift(df)) == expected


@pytest.mark.parametrize("ranges", [1, 4, 64])
def test_acknowledged_rows_are_flagged_without_being_sorted(
    session, tmp_path, capsys, monkeypatch, ranges
):
    monkeypatch.setattr("raincheck.sources.staging.ID_RANGES", ranges)
    session.conf.set(ROWS_PER_TASK_SETTING, "2")
    table = StagingTable(session, str(tmp_path))
    acked_ids = [*range(-800, 300, 100), 1700]
    flags = dict(zip(range(-800, 2800, 100), [False, False, True, None] * 9))
    rows = [staged(n, processed=flag) for n, flag in flags.items()]
    table.rows.append(create_df(session, table.rows.spec, rows))
    table.acknowledge(
        create_df(session, "staging_id BIGINT", [(n,) for n in acked_ids])
    )
    flagged = table.read()
    flagged.explain()
    assert "Sort" not in capsys.readouterr().out
    assert collect_sorted(flagged, "staging_id", "processed", "acknowledged") == [
        (n, True, True) if flag is False and n in acked_ids else (n, flag, False)
        for n, flag in flags.items()
    ]


def test_constraint_audit_scales_partitions_with_row_count(session, shuffles_of):
    table_rows = (
        [staged(n % 39) for n in range(40)],
        [
            {"date_id": 1, "time_id": 1, "category_id": 1, "location_id": n}
            for n in range(40)
        ],
        [{"date_id": 1, "base_date": date(2025, 3, 13)}],
        [{"time_id": 1, "base_time": "0900"}],
        [{"location_id": n, "nx": n % 30, "ny": 1} for n in range(35)],
        [{"category_id": 1, "category_code": "T1H"}],
        feature_rows("Aster", 40),
    )
    staging, *star, features = (
        create_df(session, *table) for table in zip(WAREHOUSE_TABLES, table_rows)
    )
    expected = collect_sorted(audit_constraints(staging, StarSchema(*star), features))
    session.conf.set(ROWS_PER_TASK_SETTING, "2")
    audit = audit_constraints(staging, StarSchema(*star), features)
    shuffles = shuffles_of(audit)
    for column in ("staging_id", "date_id", "base_date", "timestamp"):
        assert max(get_shuffle_partition_counts(shuffles, column)) >= 20
    assert collect_sorted(audit) == expected
    violations = {(rule, count) for _, rule, count in expected}
    assert violations >= {
        ("repeated_key", 1),
        ("orphan", 5),
        ("repeated_observation", 5),
    }
