"""Tests for source mixing and its fairness bound, using a slot-by-slot reference scheduler."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from raincheck.llm import pfair
from raincheck.llm.mixing import capped_weights, integer_weights, mix_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns


def corpus(spark, counts, extra_rows=()):
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, source, "text", n % 7 or None) for n, source in enumerate(sources)]
    schema = "doc_id long, source string, text string, tokens int"
    return add_conflicting_columns(spark.createDataFrame([*rows, *extra_rows], schema))


def earliest_deadline_first(weights: dict[str, int], num_slots: int) -> list[str]:
    total_weight = sum(weights.values())
    slot_counts = Counter()
    schedule = []
    for slot in range(num_slots):
        eligible_sources = [
            source
            for source in weights
            if slot_counts[source] * total_weight // weights[source] <= slot
        ]
        schedule.append(
            min(
                eligible_sources,
                key=lambda s: (
                    -(-(slot_counts[s] + 1) * total_weight // weights[s]),
                    s,
                ),
            )
        )
        slot_counts[schedule[-1]] += 1
    return schedule


def test_every_prefix_is_within_one_block_of_target_weights(spark):
    weights = {"books": 7, "code": 1, "forum": 1, "news": 3, "web": 19}
    docs_df = corpus(
        spark,
        {"books": 100, "code": 50, "forum": 50, "news": 31, "web": 900, "spam": 9},
    )
    mixture_rows = (
        mix_sources(docs_df, {**weights, "absent": 5}).orderBy("slot").collect()
    )
    schedule = earliest_deadline_first(weights, len(mixture_rows) + 1)
    assert [row.source for row in mixture_rows] == schedule[:-1]
    assert (schedule[-1], schedule.count("news")) == ("news", 32)
    assert [row.slot for row in mixture_rows] == list(
        range(len({row.doc_id for row in mixture_rows}))
    )
    slot_counts = Counter()
    for prefix_length, row in enumerate(mixture_rows, start=1):
        slot_counts[row.source] += 1
        assert all(
            abs(slot_counts[s] - Fraction(w * prefix_length, 31)) < 1
            for s, w in weights.items()
        )
    assert (
        mix_sources(docs_df.repartition(5), weights).orderBy("slot").collect()
        == mixture_rows
    )


def test_small_weight_is_respected_in_every_prefix_of_long_mixture(spark):
    docs_df = corpus(spark, {"rare": 1, "web": 19_999})
    mixture_df = mix_sources(docs_df, {"rare": 0.00005, "web": 0.99995})
    mixture_rows = sorted(mixture_df.select("slot", "source").collect())
    assert [row.slot for row in mixture_rows] == list(range(20_000))
    rare_count = 0
    for prefix_length, row in enumerate(mixture_rows, start=1):
        rare_count += row.source == "rare"
        assert abs(rare_count - Fraction(prefix_length, 20_000)) < 1


@pytest.mark.parametrize(
    "weights",
    [
        [3001, 1, 977, 2, 40, 40, 613, 7, 1500],
        [n * n % 211 + 1 for n in range(60)],
        [3**70, 2**110, 1, 7**38, 5**44],
        [1],
    ],
)
def test_range_partitioned_schedule_matches_sequential_reference(
    spark, monkeypatch, weights
):
    monkeypatch.setattr(pfair, "RANGE_SLOTS", 16)
    weights = dict(enumerate(weights))
    expected, slot_counts = [], Counter()
    for slot, stream in enumerate(earliest_deadline_first(weights, 7001)):
        expected.append((slot, stream, slot_counts[stream]))
        slot_counts[stream] += 1
    assert (
        sorted(map(tuple, pfair.build_pfair_schedule(spark, weights, 7001).collect()))
        == expected
    )


def test_supports_thousands_of_weighted_sources(spark):
    weights = {f"site{n:04d}": 1 for n in range(5000)}
    mixture_df = mix_sources(corpus(spark, weights), weights).select("slot", "source")
    assert sorted(map(tuple, mixture_df.collect())) == list(enumerate(weights))


def test_longer_mixture_oversamples_small_sources_by_epoch(spark):
    docs_df = corpus(spark, {"rare": 4, "web": 200})
    mixture_rows = mix_sources(docs_df, {"rare": 0.1, "web": 0.9}, slots=100).collect()
    assert Counter((row.source, row.epoch) for row in mixture_rows) == {
        ("web", 0): 90,
        ("rare", 0): 4,
        ("rare", 1): 4,
        ("rare", 2): 2,
    }
    assert len({(row.doc_id, row.epoch) for row in mixture_rows}) == 100


def test_blocks_can_be_measured_in_tokens(spark):
    docs_df = corpus(spark, {"a": 400, "b": 400})
    mixture_rows = mix_sources(
        docs_df, {"a": 3, "b": 1}, slots=20, size="tokens", block_size=50
    ).collect()
    token_counts = Counter()
    for row in mixture_rows:
        token_counts[row.source] += row.tokens or 1
    assert 750 <= token_counts["a"] < 756 and 250 <= token_counts["b"] < 256
    assert len({(row.slot, row.offset) for row in mixture_rows}) == len(mixture_rows)


def test_edge_case_rows_are_all_included_unchanged(spark):
    edge_case_rows = [(None, None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, "a", generate_text(0, 100_000), 1)
    ] * 2
    docs_df = corpus(spark, {"a": 3, "b": 4}, edge_case_rows)
    mixture_df = mix_sources(docs_df, capped_weights(docs_df))
    assert sorted(row.slot for row in mixture_df.collect()) == list(range(15))
    assert (
        mixture_df.drop("slot", "offset", "epoch")
        .exceptAll(docs_df.drop("slot", "offset"))
        .isEmpty()
    )


def test_capped_weights_limit_hot_source_to_twice_the_mean(spark):
    counts = {
        "hot": 700,
        "a": 100,
        "b": 95,
        "c": 80,
        **{f"tiny{n}": 5 for n in range(5)},
    }
    # With 1,000 documents across nine sources, twice the mean is 222.2.
    assert capped_weights(corpus(spark, counts)) == {**counts, "hot": 223}


@pytest.mark.parametrize("hot", ["web", None])
def test_downsamples_hot_source_and_preserves_long_tail(spark, hot):
    tail_counts = {f"site{n}": 2 for n in range(3000)}
    docs_df = corpus(spark, {hot: 3000, **tail_counts})
    weights = capped_weights(docs_df)
    assert weights == {hot: 6, **tail_counts}
    # The next period schedules one more hot-source document before the first site is exhausted.
    assert dict(mix_sources(docs_df, weights).groupBy("source").count().collect()) == {
        hot: 7,
        **tail_counts,
    }


def test_large_corpus_keeps_all_documents_from_sources_below_cap(spark):
    counts = {"a": 3001, "b": 2999, "c": 3005, "rare": 5, None: 2}
    docs_df = corpus(spark, counts)
    mixture_rows = (
        mix_sources(docs_df, capped_weights(docs_df)).select("doc_id", "slot").collect()
    )
    assert sorted(row.doc_id for row in mixture_rows) == list(range(9012))
    assert sorted(row.slot for row in mixture_rows) == list(range(9012))


def test_integer_weights_preserve_proportions():
    assert integer_weights({0: 0.7, 1: 0.2, 2: 0.1, 3: 0}) == {0: 7, 1: 2, 2: 1}
    assert integer_weights({0: 2**0.5, 1: 1e-9}) == {0: 14142135623730951, 1: 10**7}


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(corpus(spark, {}), {"a": -1})


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus(spark, {})
    assert mix_sources(docs_df, capped_weights(docs_df)).collect() == []
