"""Helpers for tests with hand-computed expected rows."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tests.support import rows, snapshot


def day(number: int) -> date:
    """Return the given day of January 2024 (day 1 is a Monday). Out-of-range numbers roll into other months."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def make_daily_snapshot(
    number: int, video_id: str | None, views: int = 0, **values
) -> dict:
    """Build a video snapshot captured at 01:00 on the given day."""
    return snapshot(video_id, f"{day(number)} 01:00", view_count=views, **values)


def make_view_series(video_id: str, views: dict[int, int], **values) -> list[dict]:
    """Build a video's daily snapshots, plus a duplicate and a superseded capture that queries must ignore."""
    daily_rows = [
        make_daily_snapshot(number, video_id, count, **values)
        for number, count in views.items()
    ]
    superseded_row = snapshot(
        video_id, f"{day(max(views))} 00:30", view_count=987_654_321, **values
    )
    return [superseded_row, *daily_rows, daily_rows[-1]]


def assert_rows_equal(result_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, rounding doubles to nine decimal places."""

    def to_multiset(records) -> Counter:
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in records
        )

    actual_rows = to_multiset(row.values() for row in rows(result_df))
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {actual_rows - expected_rows}; missing: {expected_rows - actual_rows}"
