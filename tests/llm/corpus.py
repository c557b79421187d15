"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id rank digest content fingerprint score size draw stream name block slot offset shard"
    " group words rows count key _route _range a.b"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\x00\x00 nul\x00", "Ünï 梦 😀 wide gaps"]

# The minimum and maximum int64 IDs, each with a unique text and a text duplicated under a null ID.
BOUNDARY_ID_ROWS = [
    (-(2**63), "lowest alone"),
    (2**63 - 1, "highest alone"),
    (None, "beside the lowest"),
    (-(2**63), "beside the lowest"),
    (None, "beside the highest"),
    (2**63 - 1, "beside the highest"),
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_documents(
    seed: int, num_documents: int, num_words: int
) -> list[tuple[int | None, str | None]]:
    """Generate documents from shared passages, plus edge-case texts and null or duplicate IDs."""
    rng = random.Random(seed)
    passages = [
        generate_text(seed + n, num_words, rng.choice([2, 30, 5000])).split()
        for n in range(6)
    ]
    texts = []
    for doc_index in range(num_documents):
        words = []
        for _ in range(rng.randrange(5)):
            start, end = sorted(rng.choices(range(num_words + 1), k=2))
            words += (
                rng.choice(passages)[start:end]
                + generate_text(doc_index, rng.randrange(3)).split()
            )
        texts.append(
            "".join(word + rng.choice([" "] * 30 + ["\n", " \t"]) for word in words)
        )
    texts += [
        *EDGE_CASE_TEXTS,
        "é" * 90,
        "é" * 70,
        "\x00" * 80,
        "\x00" * 51,
        *texts[:3],
    ]
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    full_passage = " ".join(passages[0])
    null_id_text = generate_text(-1, num_words)
    return [
        *rows,
        (None, full_passage),
        (None, null_id_text),
        (None, null_id_text),
        (-99, full_passage),
        (-99, full_passage),
        (-99, "x"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows and add the `CONFLICTING_COLUMNS`."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_conflicting_columns(spark.createDataFrame(table).coalesce(partitions))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_true_runs(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the [start, end) range of each maximal run of True values."""
    boundaries = [
        n
        for n, (previous, current) in enumerate(zip([False, *flags], [*flags, False]))
        if previous != current
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
