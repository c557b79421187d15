"""Helpers for starting streaming queries and replaying stored tables through them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincheck.runtime import files
from raincheck.runtime.scratch import scratch_scope
from raincheck.schemas import TableSpec
from raincheck.sources.table import Table

log = logging.getLogger(__name__)

# Takes a micro-batch and a label that stays the same when that batch is retried.
BatchHandler = Callable[[DataFrame, str], object]

# Approximate limit on the bytes read per micro-batch when processing a backlog of files.
MAX_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as "1 hour", the query runs indefinitely. Without one, it processes
    all available data and stops, which suits scheduled jobs.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call `handler` for each micro-batch, deleting its scratch files when it returns."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so labels are unique across streams.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df, f"{query_id}-{batch_id}")

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .start()
        )

    def follow(
        self, source: Table, handler: BatchHandler, rising_id: str | None = None
    ) -> StreamingQuery:
        """Call `handler` with all rows of each committed append to `source`, in commit order.

        Only the table's commit notifications are streamed, so a write is never split across
        batches and uncommitted writes are never read. If `rising_id` does not increase from one
        write to the next, a warning is logged and the rows are still processed.
        """
        spark = source.spark
        receipts_dir = f"{self.checkpoint}/receipts"
        # A writer may have failed between committing a write and publishing its notification.
        source.announce(source.version())

        def process_new_commits(notifications_df: DataFrame, batch_label: str) -> None:
            (latest_version,) = notifications_df.agg(
                F.max(F.col("value").cast("long"))
            ).first()
            processed_version = max(
                map(int, files.list_matching_names(spark, receipts_dir, "[0-9]*")),
                default=0,
            )
            high_watermark = (
                files.read_text(spark, f"{receipts_dir}/{processed_version}")
                if processed_version
                else ""
            )
            for batch in source.batches():
                if (
                    processed_version < batch.number <= (latest_version or 0)
                    and batch.kind == "append"
                ):
                    batch_df = source.scan([batch])
                    if rising_id:
                        high_watermark = _advance_high_watermark(
                            batch_df, rising_id, high_watermark
                        )
                    with scratch_scope(spark):
                        handler(batch_df, f"{batch_label}-{batch.number}")
                    files.write_text(
                        spark, f"{receipts_dir}/{batch.number}", high_watermark
                    )

        reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        return self.start(reader.text(source.notices), process_new_commits)


def _advance_high_watermark(rows: DataFrame, column: str, before: str) -> str:
    """Return the highest ID seen so far as a string, warning about IDs at or below `before`."""
    previous_watermark = F.lit(before).try_cast("long")
    out_of_order_count, high_watermark = rows.agg(
        F.count_if(F.col(column) <= previous_watermark),
        F.greatest(F.max(column), previous_watermark).cast("string"),
    ).first()
    if out_of_order_count:
        log.warning(
            "%d rows came out of order, after %s %s", out_of_order_count, column, before
        )
    return high_watermark or ""


def read_file_stream(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Stream Parquet files from a directory or glob, for jobs that do not depend on row order."""
    reader = spark.readStream.schema(spec.schema).option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)


def replay(
    rows: DataFrame,
    spec: TableSpec,
    order_by: str,
    landing_dir: str,
    start: Callable[[Table, Progress], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Replay stored rows through a streaming job by ascending `order_by`, nulls first.

    The rows are appended to a new table in `landing_dir` in roughly equal batches, each covering
    a disjoint range of `order_by`. After each append, the job resumes from its checkpoint and
    processes the new rows.
    """
    order_col = F.col(order_by)
    order_type = rows.schema[order_by].dataType
    probabilities = [n / num_batches for n in range(1, num_batches + 1)]
    quantiles = rows.agg(
        F.percentile_approx(order_by, probabilities).cast("array<string>")
    ).first()[0]
    above_bound_flags = (
        (order_col > F.lit(bound).cast(order_type)).cast("int")
        for bound in (quantiles or [])[:-1]
    )
    batch_index_col = F.zeroifnull(sum(above_bound_flags, F.lit(0)))
    nullable_spec = TableSpec("landing", spec.ddl.replace(" NOT NULL", ""), spec.key)
    landing_table = Table(rows.sparkSession, landing_dir, nullable_spec)
    stream_config = Progress(f"{landing_dir}/progress")
    for batch_index in range(num_batches):
        landing_table.append(rows.where(batch_index_col == batch_index))
        start(landing_table, stream_config).awaitTermination()
