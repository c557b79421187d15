"""Streaming jobs that update model aliases from the tracking log and score requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincheck.jobs.scoring import handle_requests
from raincheck.models.registry import ALL_CITIES, Registry, filter_for_model
from raincheck.operators.keys import semi_join_batch
from raincheck.plans import lifecycle
from raincheck.schemas import TRACKING_LOG, TableSpec
from raincheck.sources.table import KeyedTable, ColumnRange, Table
from raincheck.streaming.runner import Progress
from raincheck.weather import LABEL

HISTORY_BUCKETS = 64
ALIAS_HISTORY = replace(
    TRACKING_LOG.with_columns("bucket INT"), name="alias_history", partition_by="bucket"
)
MODEL_ALIASES = TableSpec(
    "model_aliases",
    """city STRING NOT NULL, versions INT, promotions INT, staging_version INT, prod_version INT,
       archived_version INT""",
    key=("city",),
)
REQUEST_PREDICTIONS = TableSpec(
    "request_predictions",
    """request_id BIGINT NOT NULL, row_pos INT NOT NULL, city STRING, timestamp TIMESTAMP_NTZ,
       y_true DOUBLE, y_pred DOUBLE, version INT""",
    key=("request_id", "row_pos"),
)


def stream_aliases(
    events: Table, progress: Progress, history: Table, aliases: KeyedTable
) -> StreamingQuery:
    """Keep each city's model aliases up to date.

    A late event can renumber versions and undo a promotion, so events are stored in `history` and
    aliases are recomputed from the full history of each city in the micro-batch. The history is
    partitioned by a hash of the city, and only the affected partitions are read.
    """

    def update_aliases(batch_df: DataFrame, label: str) -> None:
        bucket = F.pmod(F.xxhash64("city"), F.lit(HISTORY_BUCKETS))
        new_df = history.append(batch_df.withColumn("bucket", bucket), label)
        affected_buckets = [
            row.bucket for row in new_df.select("bucket").distinct().collect()
        ]
        history_df = history.read().where(F.col("bucket").isin(affected_buckets))
        aliases.upsert(
            lifecycle.resolve_aliases(semi_join_batch(history_df, new_df, ["city"])),
            label,
        )
        history.compact(min_appends=aliases.compact_every)

    return progress.follow(events, update_aliases)


def stream_predictions(
    captures: DataFrame,
    progress: Progress,
    registry: Registry,
    output: str,
    name: str = ALL_CITIES,
) -> StreamingQuery:
    """Score each request once and write the results to the predictions table under `output`.

    The `prod` alias is resolved for every batch, so a promotion takes effect without a restart.
    """
    predictions = Table(registry.spark, output, REQUEST_PREDICTIONS)

    def score_batch(df: DataFrame) -> DataFrame:
        prod_model = registry.resolve(name)
        scored_df = registry.load_artifact(prod_model.artifact_uri).predict(df)
        scored_df = scored_df.withColumns(
            {"y_true": F.col(LABEL), "version": F.lit(prod_model.version)}
        )
        return predictions.insert_missing(scored_df, ColumnRange.of(df, "request_id"))

    requests = filter_for_model(captures, name)
    return progress.start(
        requests, lambda batch_df, _: handle_requests(batch_df, output, score_batch)
    )
