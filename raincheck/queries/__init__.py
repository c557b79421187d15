"""Entry points for all jobs and reports on a dataset folder: `query(spark, folder) -> DataFrame`.

The dataset is read-only. Queries that write use a new scratch folder under
`spark.checkpoint.dir`, with tables initialized from the dataset. Where an exact result can be
specified, the matching `_sql` module provides a DuckDB reference implementation for the tests.
"""
