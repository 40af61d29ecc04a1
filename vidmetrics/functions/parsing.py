"""Strict parsers for the video service's string fields. Malformed input returns null and never raises."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns are anchored with `\z` because `$` would also accept a trailing newline.
_DATE_FRAGMENT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = rf"^{_DATE_FRAGMENT}\z"
TIMESTAMP_PATTERN = rf"^{_DATE_FRAGMENT}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
DIGITS_PATTERN = r"^[0-9]+\z"

# Fixed-length ISO 8601 durations. The capture groups are weeks, days, hours, minutes and whole seconds.
DURATION_PATTERN = r"^P(?=\d|T\d)(?:(\d+)W)?(?:(\d+)D)?(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z"
SECONDS_PER_UNIT = (604_800, 86_400, 3_600, 60, 1)


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that ends in `Z` or a UTC offset."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` string as a date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_count(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint, returning null on overflow."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def count_or_zero(text: Column) -> Column:
    """Parse a counter, treating null as 0 because the service omits hidden counters."""
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(parse_count(text))


def duration_seconds(text: Column) -> Column:
    """Parse an ISO 8601 duration into whole seconds. Null or empty input, as for a live video, returns 0.

    Years and months have no fixed length and are treated as malformed.
    """
    component_seconds = [
        F.try_multiply(
            F.concat(
                F.lit("0"), F.regexp_extract(text, DURATION_PATTERN, group)
            ).try_cast("bigint"),
            F.lit(unit_seconds),
        )
        for group, unit_seconds in enumerate(SECONDS_PER_UNIT, start=1)
    ]
    is_missing = text.isNull() | (text == "")
    return F.when(is_missing, F.lit(0).cast("bigint")).when(
        text.rlike(DURATION_PATTERN), reduce(F.try_add, component_seconds)
    )
