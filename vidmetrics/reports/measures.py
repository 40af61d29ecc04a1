"""Measures shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each total's output column to the counter it sums across videos.
TOTAL_COLUMNS = {
    "views": "view_count",
    "likes": "like_count",
    "comments": "comment_count",
}

# Placeholder for a rolled-up dimension in a subtotal row.
ALL = "ALL"


def totals() -> list[Column]:
    """Return aggregate expressions for `videos`, `views`, `likes` and `comments`. Assumes one row per video."""
    return [
        F.count("*").alias("videos"),
        *(F.sum(counter).alias(name) for name, counter in TOTAL_COLUMNS.items()),
    ]


def engagement_rate(
    views_col: str = "views", likes_col: str = "likes", comments_col: str = "comments"
) -> Column:
    """Return (likes + comments) / views, or null when there are no views."""
    return F.try_divide(F.col(likes_col) + F.col(comments_col), F.col(views_col)).alias(
        "engagement_rate"
    )


def fill_subtotal_label(column: str) -> Column:
    return F.coalesce(column, F.lit(ALL)).alias(column)
