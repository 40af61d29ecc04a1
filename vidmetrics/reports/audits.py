"""Data quality audits of the landed pages and snapshot table, covering issues the jobs silently ignore."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import requested_ids, utc_date
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.listings import item_count, extract_video_occurrences
from vidmetrics.operators.series import (
    get_daily_rows_with_age,
    daily_window,
    build_date_spine,
    preceding_days_window,
)
from vidmetrics.operators.snapshots import (
    REFRESH_DAYS,
    dedupe_daily,
    get_latest_per_video,
    union_batches,
)
from vidmetrics.schemas import (
    CAPTURE_DATE,
    COUNTER_COLUMNS,
    ENDPOINTS,
    LISTING_KEY,
    PAGE_KEY,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_KEY,
    VIDEOS,
)
from vidmetrics.scratch import materialize
from vidmetrics.sources.pages import Pages


def audit_listings(pages: Pages) -> DataFrame:
    """Return page counts, item counts and a status (`complete`, `gap` or `cut_short`) for each landed listing."""
    page_columns = [
        *PAGE_KEY,
        item_count().alias("item_count"),
        F.coalesce(F.col("next_page_token") != "", F.lit(False)).alias("goes_on"),
    ]
    landed_pages = union_batches(
        *(
            pages.load(endpoint).select(
                F.lit(endpoint.table).alias("page_table"), *page_columns
            )
            for endpoint in ENDPOINTS
        )
    )
    has_gap = (F.min("page_no") != 0) | (F.max("page_no") != F.count("*") - 1)
    status = (
        F.when(has_gap, "gap")
        .when(F.max_by("goes_on", "page_no"), "cut_short")
        .otherwise("complete")
    )
    listings = (
        landed_pages.groupBy(*landed_pages.columns)
        .count()
        .groupBy("page_table", *LISTING_KEY)
        .agg(
            F.count("*").alias("page_count"),
            F.sum(F.col("count") - 1).alias("repeated_pages"),
            F.sum("item_count").alias("item_count"),
            status.alias("status"),
        )
    )
    join_keys = ["page_table", "request_key"]
    latest_fetches = landed_pages.groupBy(*join_keys).agg(
        F.max("fetched_at").alias("newest")
    )
    is_current = (F.col("fetched_at") == F.col("newest")).alias("is_current")
    return lookup_join(listings, latest_fetches, join_keys).select(
        *listings.columns, is_current
    )


def audit_table(snapshots: DataFrame) -> DataFrame:
    """Count rows, duplicates, conflicts and new videos per calendar day, including days without a run."""
    version_counts = (
        snapshots.select(*SNAPSHOT_COLUMNS).distinct().groupBy(*SNAPSHOT_KEY).count()
    )
    key_stats = (
        version_counts.withColumn("day_no", F.row_number().over(daily_window()))
        .groupBy(CAPTURE_DATE)
        .agg(
            F.count("*").alias("videos"),
            F.count_if(F.col("count") > 1).alias("conflicting_videos"),
            F.count_if(F.col("day_no") == 1).alias("new_videos"),
        )
    )
    row_stats = snapshots.groupBy(CAPTURE_DATE).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("channel_id").alias("channels"),
        F.count_if(F.col("playlist_id").isNull()).alias("unattributed_rows"),
    )
    daily_stats = materialize(row_stats.join(key_stats, CAPTURE_DATE))
    all_days = (
        build_date_spine(daily_stats).join(daily_stats, CAPTURE_DATE, "left").fillna(0)
    )
    return all_days.select(
        CAPTURE_DATE,
        "row_count",
        "videos",
        "channels",
        (F.col("row_count") - F.col("videos")).alias("surplus_rows"),
        "conflicting_videos",
        "new_videos",
        "unattributed_rows",
    )


def find_missed_days(
    snapshots: DataFrame, last_full_day: date, days: int = REFRESH_DAYS
) -> DataFrame:
    """Return the date ranges with missing refreshes in each video's first `days` days."""
    daily_rows = get_daily_rows_with_age(snapshots, from_latest=["channel_id"])
    next_capture_date = F.lead(CAPTURE_DATE).over(daily_window())
    last_expected_date = F.least(
        F.date_add(utc_date("published_at"), days - 1), F.lit(last_full_day)
    )
    gaps = daily_rows.select(
        "video_id",
        F.date_add(CAPTURE_DATE, 1).alias("gap_start"),
        F.least(F.date_sub(next_capture_date, 1), last_expected_date).alias("gap_end"),
        "channel_id",
        next_capture_date.isNotNull().alias("resumed"),
    ).withColumn("missed_days", F.datediff("gap_end", "gap_start") + 1)
    return gaps.filter(F.col("missed_days") > 0).select(
        "video_id", "gap_start", "gap_end", "channel_id", "missed_days", "resumed"
    )


def find_counter_decreases(snapshots: DataFrame) -> DataFrame:
    """Return daily counter values below their previous peak, e.g. after views are revoked or likes are hidden."""

    def build_metric_struct(counter: str) -> Column:
        highest_then_earliest = F.struct(counter, -F.unix_date(CAPTURE_DATE))
        return F.struct(
            F.lit(counter).alias("metric"),
            F.col(counter).alias("metric_value"),
            F.max(counter).over(preceding_days_window()).alias("earlier_peak"),
            F.max_by(CAPTURE_DATE, highest_then_earliest)
            .over(preceding_days_window())
            .alias("peak_date"),
        )

    return (
        dedupe_daily(snapshots, "channel_id", *COUNTER_COLUMNS)
        .withColumn("readings", F.array(*map(build_metric_struct, COUNTER_COLUMNS)))
        .select(*SNAPSHOT_KEY, "channel_id", F.inline("readings"))
        .filter(F.col("metric_value") < F.col("earlier_peak"))
        .select(
            *SNAPSHOT_KEY,
            "metric",
            "channel_id",
            "metric_value",
            "earlier_peak",
            "peak_date",
        )
        .withColumn("shortfall", F.col("earlier_peak") - F.col("metric_value"))
    )


def find_unreturned_videos(video_pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find requested videos the API never returned or no longer returns, with their last stored channel and views."""
    page_keys = video_pages.select(*PAGE_KEY).distinct()
    requests = page_keys.select(
        "fetched_at", F.explode(requested_ids("request_key")).alias("video_id")
    )
    occurrences = extract_video_occurrences(video_pages, VIDEOS)
    last_returned = occurrences.groupBy("video_id").agg(
        F.max("fetched_at").alias("last_returned_at")
    )
    missing_videos = (
        lookup_join(requests, last_returned, ["video_id"], "left")
        .filter(
            F.coalesce(F.col("fetched_at") > F.col("last_returned_at"), F.lit(True))
        )
        .groupBy("video_id")
        .agg(
            F.max("last_returned_at").alias("last_returned_at"),
            F.min("fetched_at").alias("missing_since"),
            F.count("*").alias("unanswered_requests"),
        )
    )
    stored = get_latest_per_video(snapshots, "channel_id", "view_count")
    return missing_videos.join(
        stored.withColumnRenamed("view_count", "last_view_count"), "video_id", "left"
    )
