"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from raincheck.plans.hourly import build_run_windows_between
from raincheck.queries import series, staging
from raincheck.queries import warehouse as star_queries
from raincheck.sources.warehouse import read_star
from tests.builders import at


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [series.pivot_measures, series.resample_hourly])
def test_cells_are_aggregated_before_shuffle_by_city(spark, dataset, plan_of, query):
    _, child_plan = re.split(
        r"hashpartitioning\(city#\d+, \d+\)", plan_of(query(spark, dataset))
    )
    grouping_keys = re.search(r"Aggregate\(keys?=\[(.*?)\]", child_plan)[1]
    assert "observed_at" in grouping_keys and "nx" not in grouping_keys


def test_dimension_joins_do_not_force_broadcast(spark, dataset, plan_of):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert "Broadcast" not in plan_of(
            star_queries.resolve_fact_keys(spark, dataset)
        )
        assert "Broadcast" not in plan_of(
            star_queries.star_join_measurements(spark, dataset)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hourly_job_prunes_fact_partitions(spark, dataset, warehouse, plan_of):
    star = read_star(spark, dataset)
    stored = star._replace(facts=warehouse.facts.append(star.facts))
    plan = plan_of(build_run_windows_between(stored, at(9, 1), at(9, 1)), "formatted")
    assert re.search(
        r"PartitionFilters: \[.*date_id#\d+L IN \((908,909|909,908)\)", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, dataset, plan_of):
    backlog = staging.staging_backlog(spark, dataset).where(F.col("nx") == 218)
    plan = plan_of(backlog, "formatted")
    assert "raw_json" not in plan and "EqualTo(nx,218)" in plan
