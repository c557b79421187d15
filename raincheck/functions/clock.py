"""Arithmetic, parsing and formatting for dates and timezone-naive timestamps.

Built-ins such as `date_trunc` and `date_format` convert through the session time zone, where DST
can skip or repeat an hour. These expressions use TIMESTAMP_NTZ throughout.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from raincheck.weather import UTC_OFFSET_HOURS

# HHMM below 2400, with optional leading zeros.
_TIME_OF_DAY = r"\A(?:(?:[01]?[0-9]|2[0-3])?[0-5])?[0-9]\z"
_YYYYMMDD = r"\A(?!0000)[0-9]{8}\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def local_run_hour(run_time: datetime) -> datetime:
    """Convert `run_time` to local time, truncated to the hour. Naive input is treated as UTC."""
    if run_time.tzinfo:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    return (run_time + timedelta(hours=UTC_OFFSET_HOURS)).replace(
        minute=0, second=0, microsecond=0
    )


def wall_clock(moment: datetime | None) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(moment and moment.isoformat(" ")).cast("timestamp_ntz")


def plus_hours(moment: Column, hours: Column | int) -> Column:
    return moment + F.expr("INTERVAL 1 HOUR") * hours


def plus_minutes(moment: Column, minutes: Column | int) -> Column:
    return moment + F.expr("INTERVAL 1 MINUTE") * minutes


def hour_start(moment: Column) -> Column:
    return plus_hours(moment.cast("date").cast("timestamp_ntz"), F.hour(moment))


def to_local(utc: Column) -> Column:
    return plus_hours(utc, UTC_OFFSET_HOURS)


def to_utc(local: Column) -> Column:
    return plus_hours(local, -UTC_OFFSET_HOURS)


def local_hour(utc: Column) -> Column:
    """Convert a UTC timestamp to local time, truncated to the hour."""
    return hour_start(to_local(utc))


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from `start` to `end`, assuming `end >= start`."""
    return (end - start).cast("interval hour").cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, rounded toward negative infinity."""
    truncated = (end - start).cast("interval minute")
    return truncated.cast("long") - (start + truncated > end).cast("long")


def pad_time(base_time: Column) -> Column:
    """Zero-pad strings of one to three digits to HHMM, leaving other values unchanged."""
    return F.when(
        (F.length(base_time) < 4) & base_time.rlike(r"\A[0-9]+\z"),
        F.lpad(base_time, 4, "0"),
    ).otherwise(base_time)


def valid_time(base_time: Column) -> Column:
    """Return the zero-padded HHMM string, or null if it is not a valid time of day."""
    return F.when(base_time.rlike(_TIME_OF_DAY), F.lpad(base_time, 4, "0"))


def minute_of_day(base_time: Column) -> Column:
    """Convert an HHMM string (padding optional) to minutes since midnight, or null if invalid."""
    hhmm = base_time.try_cast("int")
    return F.when(base_time.rlike(_TIME_OF_DAY), F.floor(hhmm / 100) * 60 + hhmm % 100)


def timestamp_at_minute(day: Column, minute: Column) -> Column:
    """Return the timestamp `minute` minutes after midnight on `day`."""
    return plus_minutes(day.cast("timestamp_ntz"), minute)


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd date, returning null if invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_YYYYMMDD), iso_date.try_cast("date"))


def format_compact_date(moment: Column) -> Column:
    """Format the date as yyyyMMdd."""
    return F.replace(moment.cast("date").cast("string"), F.lit("-"))


def format_compact_hour(moment: Column) -> Column:
    """Format the hour as HH00."""
    return F.lpad((F.hour(moment) * 100).cast("string"), 4, "0")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def timestamp_text(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.substring_index(moment.cast("string"), ".", 1)
