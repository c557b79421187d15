"""Apply a user-defined pandas function to each entity's time series."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raincheck.operators.series import split_by_keys
from raincheck.runtime.scratch import materialize
from raincheck.runtime.session import get_shuffle_partitions


class ApplyResult(NamedTuple):
    """Output rows for successful entities, and one `error` row per failed entity."""

    results: DataFrame
    failures: DataFrame


def apply_per_entity(
    df: DataFrame,
    entity_col: str,
    time_col: str,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> ApplyResult:
    """Apply `func` to each entity's rows in time order. Its output must match `schema` (DDL).

    If `func` raises or its output does not match the schema, the entity produces no rows and is
    reported in `failures`. Other entities are unaffected.

    An arbitrary function needs the full series to give exact results, so each series must fit in a
    single task's memory. For running sums and lag/lead values over series of any length, use
    `raincheck.operators.series`.
    """
    output_schema = StructType.fromDDL(schema).toNullable()
    tag_schema = (
        StructType()
        .add("_entity", df.schema[entity_col].dataType)
        .add("_error", "string")
    )
    tagged_schema = StructType([*output_schema, *tag_schema])
    output_arrow_schema = to_arrow_schema(output_schema)
    tagged_arrow_schema = to_arrow_schema(tagged_schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        entity_id = group[entity_col][0]
        try:
            pdf = func(group.sort_by(time_col).to_pandas(use_threads=False))
            result = pa.table(
                {c: pdf[c] for c in output_arrow_schema.names}, output_arrow_schema
            )
        except Exception as error:
            failure = {
                "_entity": entity_id.as_py(),
                "_error": f"{type(error).__name__}: {error}",
            }
            return pa.Table.from_pylist([failure], tagged_arrow_schema)
        tag_arrays = pa.repeat(entity_id, len(result)), pa.nulls(
            len(result), pa.string()
        )
        return pa.table([*result.columns, *tag_arrays], schema=tagged_arrow_schema)

    # Set the partition count explicitly: AQE coalesces by size, which understates Python UDF cost.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), entity_col)
    tagged_df = materialize(
        partitioned_df.groupBy(entity_col).applyInArrow(apply_to_group, tagged_schema)
    )
    has_error = F.col("_error").isNotNull()
    failures = (
        tagged_df.where(has_error)
        .groupBy("_entity")
        .agg(F.min("_error").alias("error"))
    )
    results, _ = split_by_keys(tagged_df, failures.select("_entity"))
    return ApplyResult(
        results.select(*output_schema.names),
        failures.withColumnRenamed("_entity", entity_col),
    )
