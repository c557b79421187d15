"""Avoid redundant evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Catalyst inlines projected expressions during predicate pushdown, which would parse the same
    text several times. A generator acts as a barrier because filters are not pushed through it.
    """
    passthrough_cols = (f"`{name}`" for name in rows.columns if name not in columns)
    names = ", ".join(f"`{name}`" for name in columns)
    return rows.withColumns(columns).selectExpr(
        *passthrough_cols, f"inline(array(struct({names})))"
    )
