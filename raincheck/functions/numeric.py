"""Parse numbers from untrusted text and handle missing or non-finite values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stricter than Spark's casts, which accept NaN, Infinity, hexadecimal and suffixes such as 1.5f.
_DECIMAL_NUMBER = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def parse_number(text: Column) -> Column:
    """Parse a double with optional sign, exponent and surrounding spaces; null if invalid."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_measurement(text: Column) -> Column:
    """Parse a decimal(10,2), rounding half away from zero; null if invalid or on overflow."""
    # Rescaling 1e-999999999 as a decimal would stall a task, so replace tiny values with 0 first.
    has_exponent = text.contains("e") | text.contains("E")
    rounds_to_zero = has_exponent & (F.abs(text.try_cast("double")) < 0.001)
    sanitized = F.when(rounds_to_zero, "0").otherwise(text)
    return F.when(text.rlike(_DECIMAL_NUMBER), sanitized.try_cast("decimal(10,2)"))


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(number.cast("double")) < float("inf"), F.lit(False))


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if none of the given columns is null, NaN or infinite."""
    predicates = (f"abs(double(`{name}`)) < double('Infinity')" for name in columns)
    return F.expr(f"coalesce({' AND '.join(predicates)}, false)")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, so missing values have one representation."""
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_cols}
    )


def rmse(predicted: Column, actual: Column) -> Column:
    """Aggregate the root mean squared error over rows where both values are non-null."""
    return F.sqrt(F.avg(F.pow(predicted - actual, 2)))
