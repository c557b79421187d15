"""Document quality classifier using gradient-boosted trees over full-text statistics.

The model is trained on a bounded sample of labelled documents. Scoring is a single pass over the
corpus with no shuffle, and scores depend only on the text.
"""

from __future__ import annotations

import json
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.arrays import list_array, to_matrix
from raincheck.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from raincheck.llm.frames import bounded_sample, unwrap_rows, utf8_bytes, wrap_rows
from raincheck.runtime.files import read_text, write_text
from raincheck.runtime.scratch import materialize_with_metrics

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_|~",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    "bytes",
    "compressed_share",
    "words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "lines",
    "mean_line_length",
    "distinct_line_share",
    "finished_line_share",
    *BYTE_CLASSES,
)
SHORT_WORD_BYTES = 3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 200_000,
    params: BoostingParams = BoostingParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> BoostedTrees:
    """Fit a model for `label_col` on at most `max_rows` labelled documents, sampled by id hash.

    Features are computed on the executors, so no text is collected to the driver. Labels other
    than 0 and 1, and those with a null id or no matching document, are ignored. Conflicting labels
    are averaged, and duplicate rows count once. With no training data, every text scores 0.5.
    """
    mean_labels, metrics = materialize_with_metrics(
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.avg(label_col).alias("label")),
        total=F.count("*"),
    )

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return list_array(text_statistics(texts).ravel(), offsets)

    sample = (
        docs.select(F.col(id_col).alias("id"), utf8_bytes(text_col).alias("text"))
        .join(
            F.broadcast(bounded_sample(mean_labels, "id", max_rows, metrics["total"])),
            "id",
        )
        .select("id", "label", extract_features("text").alias("statistics"))
        .distinct()
        .orderBy("id", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    features = to_matrix(sample["statistics"], len(STATISTICS))
    return fit_boosted_trees(features, sample["label"].to_numpy(), params)


def score_quality(
    docs: DataFrame, model: BoostedTrees, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column between 0 and 1, replacing any existing column of that name.

    Null text is treated as empty, text is never truncated, and identical texts get the same score.
    Empty input produces empty output.
    """
    return docs.withColumn("score", _make_score_udf(model)(utf8_bytes(text_col)))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least `threshold`, with all columns unchanged."""
    scored = wrap_rows(docs, score=_make_score_udf(model)(utf8_bytes(text_col)))
    return unwrap_rows(scored.where(F.col("score") >= threshold))


def save_quality_model(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    arrays = {
        name: np.asarray(value).tolist() for name, value in model._asdict().items()
    }
    write_text(spark, path, json.dumps({"statistics": STATISTICS, **arrays}))


def load_quality_model(spark: SparkSession, path: str) -> BoostedTrees:
    saved = json.loads(read_text(spark, path))
    if tuple(saved.pop("statistics")) != STATISTICS:
        raise ValueError(f"{path} was fitted on other statistics")
    return BoostedTrees(
        bias=saved.pop("bias"), **{k: np.array(v) for k, v in saved.items()}
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of `STATISTICS` per UTF-8 text."""
    masks = np.array(
        [np.isin(np.arange(256), list(c)) for c in BYTE_CLASSES.values()], float
    )
    codec = pa.Codec("zstd", compression_level=1)
    features = np.empty((len(texts), len(STATISTICS)))
    for i, scalar in enumerate(texts):
        text = scalar.as_py()
        size = max(len(text), 1)
        byte_ratios = (
            masks @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / size
        )
        zstd_ratio = len(codec.compress(text)) / size
        features[i] = (
            len(text),
            zstd_ratio,
            *_word_statistics(text),
            *_line_statistics(text),
            *byte_ratios,
        )
    return features


def _word_statistics(text: bytes) -> tuple[float, ...]:
    words = text.lower().split()
    total, counts = max(len(words), 1), Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return (
        len(words),
        lengths.sum() / total,
        lengths.max(initial=0),
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / total,
        len(counts) / total,
        max(counts.values(), default=0) / total,
        sum(map(operator.eq, words, words[1:])) / total,
    )


def _line_statistics(text: bytes) -> tuple[float, ...]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    total = max(len(lines), 1)
    num_punctuated = sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines)
    return (
        len(lines),
        len(text) / total,
        len(set(lines)) / total,
        num_punctuated / total,
    )


def _make_score_udf(model: BoostedTrees):
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    return quality_score
