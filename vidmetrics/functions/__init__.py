"""Column expressions built from native Spark functions, all independent of the session time zone."""

from vidmetrics.functions.json_text import (
    is_json_object,
    parse_json_object,
    parse_response,
)
from vidmetrics.functions.parsing import (
    count_or_zero,
    duration_seconds,
    parse_count,
    parse_date,
    parse_utc,
)
from vidmetrics.functions.text import hashtags, requested_ids, split_ids, words
from vidmetrics.functions.times import (
    format_capture_time,
    format_utc,
    instant,
    lookback,
    month_text,
    seconds_between,
    utc_date,
    utc_hour,
    utc_week,
)

__all__ = [
    "count_or_zero",
    "duration_seconds",
    "format_capture_time",
    "format_utc",
    "hashtags",
    "instant",
    "is_json_object",
    "lookback",
    "month_text",
    "parse_count",
    "parse_date",
    "parse_json_object",
    "parse_response",
    "parse_utc",
    "requested_ids",
    "seconds_between",
    "split_ids",
    "utc_date",
    "utc_hour",
    "utc_week",
    "words",
]
