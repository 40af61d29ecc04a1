"""Column expressions for splitting id lists and tokenizing video titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"
HASHTAG_PATTERN = r"#([\p{L}\p{M}\p{Nd}_]+)"
WORD_PATTERN = r"([\p{L}\p{M}]+)"


def split_ids(text: Column | str) -> Column:
    """Split a manually entered comma-separated list into trimmed, non-empty ids, keeping duplicates."""
    return F.array_remove(
        F.transform(
            F.split(text, ","), lambda raw_id: F.btrim(raw_id, F.lit(WHITESPACE_CHARS))
        ),
        "",
    )


def requested_ids(request_key: Column | str) -> Column:
    """Return the distinct ids in a video details request, exactly as sent (not trimmed)."""
    return F.array_distinct(F.array_remove(F.split(request_key, ","), ""))


def hashtags(title: Column | str) -> Column:
    """Extract a title's distinct hashtags, lowercased and without the `#`."""
    return _extract_distinct_matches(title, HASHTAG_PATTERN)


def words(title: Column | str) -> Column:
    """Extract a title's distinct words, lowercased. A word is a sequence of Unicode letters and combining marks."""
    return _extract_distinct_matches(title, WORD_PATTERN)


def _extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), F.lower)
    )
