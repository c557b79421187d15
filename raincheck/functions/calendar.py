"""Calendar features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(day: Column) -> Column:
    """Return the full English weekday name, regardless of locale."""
    return F.lit(list(WEEKDAYS))[F.weekday(day)]


def weekday_code(day: Column) -> Column:
    """Label-encode the weekday name in alphabetical order (Friday is 0)."""
    codes = [sorted(WEEKDAYS).index(name) for name in WEEKDAYS]
    return F.lit(codes)[F.weekday(day)].cast("smallint")


def weekend_flag(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return (F.weekday(day) >= 5).cast("int")


def cyclical_encode(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so the cycle's start and end are adjacent."""
    angle = 2 * math.pi * value / period
    return F.sin(angle), F.cos(angle)


def bool_to_text(flag: Column) -> Column:
    """Convert a boolean to the string TRUE or FALSE, as stored in the date dimension."""
    return F.when(flag, "TRUE").when(~flag, "FALSE")


def text_to_binary_flag(text: Column) -> Column:
    """Convert the string TRUE or FALSE to 1 or 0."""
    return text.try_cast("boolean").cast("int")


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Derive the model's six calendar features from a timestamp."""
    sin_hour, cos_hour = cyclical_encode(F.hour(timestamp), 24)
    return {
        "day": F.dayofmonth(timestamp),
        "hour": F.hour(timestamp),
        "sin_hour": sin_hour,
        "cos_hour": cos_hour,
        "is_weekend": weekend_flag(timestamp),
        "day_of_week_encoded": weekday_code(timestamp),
    }
