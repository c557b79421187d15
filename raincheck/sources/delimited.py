"""Lossless CSV reading and writing that distinguishes nulls from empty strings.

As in PostgreSQL's CSV format, null is an empty field and an empty string is a pair of quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(
    df: DataFrame,
    folder: str,
    rows_per_file: int = 1_000_000,
    compression: str = "gzip",
) -> None:
    """Write `df` as CSV to a new folder. Files are kept small as multiline CSV is not splittable.

    CSV is much larger than Parquet, so output is compressed by default, which costs no parallelism
    for unsplittable files. Pass `compression="none"` for loaders that only read plain text.
    """
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(folder, compression=compression)


def read_delimited(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    # Any field equal to `nullValue` is read as null, so use a sentinel that is not in the data.
    options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(folder)
