"""Tests for registry state against a sequential event replay, and for the jobs that publish it."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from raincheck.errors import ModelError
from raincheck.jobs import promotion
from raincheck.jobs.verification import audit_runs
from raincheck.models.registry import RUN_LOG, Registry
from raincheck.plans import lifecycle
from raincheck.schemas import SAVED_MODELS, TRACKING_LOG
from tests.builders import (
    HOUR,
    at,
    event,
    create_df,
    leaf,
    split,
    collect_sorted,
    upload,
)


def replay_events(events: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Replay events in order and return each version's state and each promotion's result."""
    stages = defaultdict(list)
    aliases = defaultdict(dict)
    promotions = []
    for entry in sorted(
        events, key=lambda entry: (entry["event_time"], entry["event_id"])
    ):
        versions, city_aliases = stages[entry["city"]], aliases[entry["city"]]
        if entry["event_type"] == "run":
            if entry["rmse"] is not None and entry["rmse"] <= 0.5:
                versions.append("staging")
                city_aliases["staging"] = len(versions)
        elif "staging" in city_aliases:
            previous_prod, city_aliases["prod"] = city_aliases.get(
                "prod"
            ), city_aliases.pop("staging")
            versions[city_aliases["prod"] - 1] = "production"
            if previous_prod:
                versions[previous_prod - 1], city_aliases["archived"] = (
                    "archived",
                    previous_prod,
                )
            promotions.append((entry["event_id"], city_aliases["prod"], previous_prod))
        else:
            promotions.append((entry["event_id"], None, None))
    states = [
        (
            city,
            version,
            stage,
            {v: alias for alias, v in aliases[city].items()}.get(version),
        )
        for city, versions in stages.items()
        for version, stage in enumerate(versions, 1)
    ]
    return sorted(states), sorted(promotions)


@pytest.mark.parametrize("limit", [20, 10_000], ids=["heavy", "light"])
def test_stages_and_promotions_match_event_replay(spark, rows_per_key, limit):
    rows_per_key(limit)
    rng = random.Random(4)
    events = [
        event(
            n,
            rng.choice(["run", "run", "promote"]),
            rng.choice(["hub", f"town{rng.randrange(40)}"]),
            event_time=at(1) + rng.randrange(60) * HOUR,
            rmse=rng.choice([0.1, 0.3, 0.5, 0.6, None, float("nan")]),
        )
        for n in range(500)
    ]
    log_df, (expected_states, expected_promotions) = create_df(
        spark, TRACKING_LOG, events
    ), replay_events(events)
    assert (
        collect_sorted(
            lifecycle.model_stages(log_df), "city", "version", "stage", "alias"
        )
        == expected_states
    )
    assert (
        collect_sorted(
            lifecycle.promotions(log_df), "event_id", "version", "archived_version"
        )
        == expected_promotions
    )


def test_rmse_threshold_is_inclusive(spark):
    runs = [
        event(n, rmse=rmse) for n, rmse in enumerate([0.5, 0.5001, None, float("nan")])
    ]
    validated_df = lifecycle.validate_runs(create_df(spark, TRACKING_LOG, runs))
    verdicts = collect_sorted(validated_df, "event_id", "verdict")
    assert [verdict for _, verdict in verdicts] == [
        "ready",
        "too_high",
        "no_metric",
        "no_metric",
    ]


def test_promotion_deploys_exactly_once_after_interruption(
    spark, tmp_path, stopped_before
):
    registry = Registry(spark, str(tmp_path))
    registry.log.append(
        create_df(spark, RUN_LOG, [event(1), event(2, "promote"), event(3)])
    )
    with stopped_before(promotion.DEPLOYMENTS.name):
        promotion.promote(registry, "Aster")
    assert promotion.promote(registry, "Aster").version == 2

    deployments_df = registry.table(promotion.DEPLOYMENTS).read()
    assert collect_sorted(
        deployments_df, "version", "model_uri", "archived_version"
    ) == [
        (1, "models/1/random_forest_model", None),
        (2, "models/3/random_forest_model", 1),
    ]
    stages_df = registry.table(promotion.MODEL_STAGES).read()
    assert collect_sorted(stages_df, "version", "alias") == [
        (1, "archived"),
        (2, "prod"),
    ]
    assert collect_sorted(
        registry.table(promotion.MODEL_VERSIONS).read(), "event_id"
    ) == [(1,), (3,)]
    with pytest.raises(ModelError):
        registry.resolve("Aster", lifecycle.STAGING)


def test_audit_uses_latest_upload_per_run(spark, tmp_path):
    stump = [split(), leaf(), leaf()]
    nan = float("nan")
    invalid_splits = [
        split(0, 2),
        split(1, 3),
        split(None),
        split(feature="T1H"),
        split(threshold=nan),
    ]
    corrupt_forests = [[[node, *stump[1:]]] for node in invalid_splits]
    corrupt_forests += [None, [], [stump, []], [stump, None]]
    corrupt_forests += [[[leaf(), leaf(nan)]], [[leaf(None)]], [[None]]]
    uploads = [upload(n, n, trees) for n, trees in enumerate(corrupt_forests, start=10)]
    uploads += [
        upload(1, 1, []),
        upload(2, 1, [stump, [leaf()]]),
        upload(3, 2, [stump]),
    ]
    uploads += [upload(4, 4, None, model_type=None)]
    events = [
        event(1, rmse=0.5),
        event(2, rmse=nan),
        event(3),
        event(4),
        event(5, artifact_uri=None),
    ]
    events += [
        event(6, "promote"),
        *(event(10 + n) for n in range(len(corrupt_forests))),
    ]

    inputs = create_df(spark, TRACKING_LOG, events), create_df(
        spark, SAVED_MODELS, uploads
    )
    audit_df = audit_runs(*inputs, Registry(spark, str(tmp_path)), checked_at=at(20))
    assert collect_sorted(audit_df.drop("city", "run_id")) == [
        (1, 1, "verified", 2, 4, "runs:/run1/random_forest_model", at(20)),
        (2, 0, "skipped", *[None] * 4),
        (3, 1, "missing", *[None] * 4),
        (4, 1, "wrong_type", *[None] * 4),
        (5, 1, "missing", *[None] * 4),
        *((10 + n, 1, "corrupt", *[None] * 4) for n in range(len(corrupt_forests))),
    ]
