"""Tests for the corpus queries on a stored dataset."""

from __future__ import annotations

import hashlib

import pytest

from raincheck.llm import queries, queries_sql
from raincheck.llm.tables import read_corpus_table
from tests.comparison import assert_matches_sql
from tests.llm.test_simhash import simhash
from tests.llm.test_suffix_dedup import expected as without_repeated_bytes


@pytest.fixture(scope="module")
def folder(datasets) -> str:
    return str(datasets / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return dict(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.repeated_word_runs]
)
def test_query_matches_reference_sql(spark, folder, query):
    sql = getattr(queries_sql, query.__name__.upper())
    assert assert_matches_sql(query(spark, folder), sql, folder) > 0


def test_repeated_byte_runs_match_brute_force(spark, folder, texts):
    assert sorted(map(tuple, queries.repeated_byte_runs(spark, folder).collect())) == [
        (*counts, len(spans), hashlib.sha256(deduplicated_bytes).hexdigest())
        for *counts, spans, deduplicated_bytes in without_repeated_bytes(
            texts.items(), 50
        )
    ]


def test_fingerprints_are_formatted_as_16_hex_digits(spark, folder, texts):
    rows = queries.near_duplicate_groups(spark, folder).collect()
    assert (
        len({row.component_id for row in rows}) < len(set(texts.values())) < len(rows)
    )
    for row in rows[:100]:
        assert row.fingerprint == f"{simhash(texts[row.doc_id]) % 2**64:016x}"


def test_tokenization_round_trips_every_document(spark, folder, texts):
    rows = queries.tokenize_documents(spark, folder).collect()
    assert {row.doc_id for row in rows if row.round_trip} == texts.keys()


def test_classifier_beats_majority_baseline_on_held_out_labels(spark, folder):
    labels_df = read_corpus_table(spark, folder, "labels")
    rows = (
        queries.quality_scores(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    error_count = sum(row.predicted != row.quality for row in rows)
    assert error_count <= sum(row.quality == 0 for row in rows) / 2


def test_documents_are_split_into_eight_balanced_shards(spark, folder):
    shard_sizes = dict(
        queries.document_shards(spark, folder).groupBy("shard").sum("size").collect()
    )
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_every_query_embedding_gets_five_neighbours(spark, folder):
    query_count = (
        read_corpus_table(spark, folder, "embeddings").where("vec_id % 50 = 0").count()
    )
    rows = queries.nearest_embeddings(spark, folder).collect()
    assert len(rows) == 5 * query_count and rows[0].calibrated_recall >= 0.95


def test_source_mixture_plan_has_no_python_operators(spark, folder):
    plan = (
        queries.source_mixture(spark, folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
