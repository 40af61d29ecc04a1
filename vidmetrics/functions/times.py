"""UTC date, time and formatting helpers, computed from epoch values so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def as_utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC. Naive datetimes are rejected because they depend on the host's time zone."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone.")
    return moment.astimezone(timezone.utc)


def start_of_day(moment: datetime) -> datetime:
    """Truncate `moment` to midnight UTC."""
    return as_utc(moment).replace(hour=0, minute=0, second=0, microsecond=0)


def format_path_timestamp(moment: datetime) -> str:
    """Format `moment` as a filename-safe string that sorts chronologically."""
    return as_utc(moment).strftime("%Y%m%dT%H%M%S.%fZ")


def instant(moment: datetime) -> Column:
    """Return `moment` as a timestamp literal."""
    return F.lit(as_utc(moment))


def lookback(moment: datetime, days: int = 0, hours: int = 0) -> Column:
    """Return a timestamp literal for `moment` minus `days` and `hours`. A day is always 24 hours."""
    return F.lit(as_utc(moment) - timedelta(days=days, hours=hours))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(moment: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(moment: Column | str) -> Column:
    """Return the Monday on or before the UTC date of `moment`."""
    date_col = utc_date(moment)
    return F.date_sub(date_col, F.weekday(date_col))


def utc_hour(moment: Column | str) -> Column:
    return F.hour(_to_utc_ntz(moment))


def month_text(date_col: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring_index(date_col.cast("string"), "-", 2)


def format_utc(moment: Column | str) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ssZ`, used for publish times and search cutoffs. Truncates fractional seconds."""
    return F.concat(_format_utc_timestamp(moment), F.lit("Z"))


def format_capture_time(moment: Column | str) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ss.ffffff+00:00`, omitting fractional seconds if they are zero."""
    micros = F.pmod(F.unix_micros(moment), MICROS_PER_SECOND)
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(_format_utc_timestamp(moment), fraction, F.lit("+00:00"))


def _to_utc_ntz(moment: Column | str) -> Column:
    return F.timestamp_add(
        "SECOND", F.unix_seconds(moment), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def _format_utc_timestamp(moment: Column | str) -> Column:
    return F.replace(_to_utc_ntz(moment).cast("string"), F.lit(" "), F.lit("T"))
