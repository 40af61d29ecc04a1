"""Named queries that run each report against a dataset directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from vidmetrics.functions.times import as_utc
from vidmetrics.reports import (
    audits,
    channels,
    gains,
    lifecycle,
    playlists,
    sketches,
    videos,
)
from vidmetrics.scratch import new_scratch_path
from vidmetrics.sinks.exports import publish_table
from vidmetrics.sources.dataset import DEFAULT_RUN_TIME, Dataset


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's current totals, median views and engagement rate."""
    return channels.build_channel_scorecard(Dataset(spark, data_dir).snapshots)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current totals by channel and publish month, with all subtotals, as a dashboard extract."""
    return publish_table(
        channels.build_totals_cube(Dataset(spark, data_dir).snapshots),
        new_scratch_path(spark, "cube"),
    )


def playlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's current totals by attributed playlist."""
    return channels.summarize_by_playlist(Dataset(spark, data_dir).snapshots)


def duration_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views and engagement across each channel's short, medium and long videos."""
    return channels.summarize_by_duration_band(Dataset(spark, data_dir).snapshots)


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's median and maximum upload gap and its longest daily streak."""
    return channels.compute_upload_cadence(Dataset(spark, data_dir).snapshots)


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each channel's views are in its top videos."""
    return channels.compute_view_concentration(Dataset(spark, data_dir).snapshots)


def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top 10 videos by view count."""
    return videos.get_top_videos(Dataset(spark, data_dir).snapshots)


def engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's engagement rate percentile within its channel and across all videos."""
    return videos.compute_engagement_percentiles(Dataset(spark, data_dir).snapshots)


def hashtag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and views for each hashtag in current titles."""
    return videos.compute_hashtag_totals(Dataset(spark, data_dir).snapshots)


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-week views by weekday and hour of publication."""
    return videos.summarize_by_publish_slot(Dataset(spark, data_dir).snapshots)


def daily_video_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view, like and comment gains between successive daily snapshots."""
    return gains.compute_video_gains(Dataset(spark, data_dir).snapshots)


def channel_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's daily totals, using the last known values for videos not captured that day."""
    return gains.compute_daily_totals(Dataset(spark, data_dir).snapshots)


def channel_rolling_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's rolling 7-day and 28-day view gains and week-over-week ratio."""
    return gains.compute_rolling_gains(Dataset(spark, data_dir).snapshots)


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 20 videos by view gain, with their rank on the previous day."""
    return gains.rank_trending_videos(Dataset(spark, data_dir).snapshots)


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a video's view gain far exceeded its median over the previous 7 days."""
    return gains.detect_view_spikes(Dataset(spark, data_dir).snapshots)


def weekly_cohort_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view gains by publish-week cohort and video age in weeks."""
    return gains.compute_cohort_gains(Dataset(spark, data_dir).snapshots)


def views_at_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's interpolated views after exactly 1, 7, 14 and 21 days, for comparing launches."""
    return lifecycle.interpolate_views(Dataset(spark, data_dir).snapshots)


def time_to_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each video reached 1K, 10K, 100K and 1M views."""
    return lifecycle.find_view_milestones(Dataset(spark, data_dir).snapshots)


def video_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each video's title, channel name and playlist."""
    return lifecycle.build_attribute_history(Dataset(spark, data_dir).snapshots)


def title_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view gains for the three days before and after each title change."""
    return lifecycle.find_title_changes(Dataset(spark, data_dir).snapshots)


def listing_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed listings for missing pages, duplicate pages and truncation, and flag those the jobs would use."""
    return audits.audit_listings(Dataset(spark, data_dir).pages)


def snapshot_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the snapshot table by day, showing duplicates, conflicts and days without data."""
    return audits.audit_table(Dataset(spark, data_dir).snapshots)


def snapshot_gaps(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the date ranges missing from each video's refresh window, through the day before `run_time`."""
    return audits.find_missed_days(
        Dataset(spark, data_dir).snapshots, as_utc(run_time).date() - timedelta(days=1)
    )


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots in which views, likes or comments are below a previous peak."""
    return audits.find_counter_decreases(Dataset(spark, data_dir).snapshots)


def vanished_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the videos the API no longer returns, with their last stored view count."""
    dataset = Dataset(spark, data_dir)
    return audits.find_unreturned_videos(dataset.pages.videos, dataset.snapshots)


def playlist_attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos whose stored playlist no longer matches their channel's current playlists."""
    dataset = Dataset(spark, data_dir)
    return playlists.find_attribution_drift(dataset.snapshots, dataset.pages)


def playlist_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of videos added to or removed from playlists between consecutive fetches."""
    return playlists.find_membership_changes(Dataset(spark, data_dir).pages.entries)


def playlist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's video count and views, including videos from other channels."""
    dataset = Dataset(spark, data_dir)
    return playlists.compute_playlist_reach(dataset.snapshots, dataset.pages)


def playlist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-channel playlist pairs that share videos, where attribution depends on listing order."""
    return playlists.compute_playlist_overlaps(Dataset(spark, data_dir).pages)


def playlist_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of playlists linked by shared videos, with distinct video counts."""
    return playlists.find_playlist_components(Dataset(spark, data_dir).pages)


def channel_feature_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's PageRank score, based on which channels feature its videos in their playlists."""
    dataset = Dataset(spark, data_dir)
    return playlists.compute_channel_page_rank(dataset.snapshots, dataset.pages)


def approx_videos_captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct videos captured by channel and month, by channel, and overall."""
    return sketches.captured_videos(Dataset(spark, data_dir).snapshots)


def approx_rolling_active_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct videos and channels captured over rolling windows, using stored daily sketches."""
    summaries = sketches.daily_summaries(Dataset(spark, data_dir).snapshots)
    return sketches.estimate_rolling_activity(
        publish_table(summaries, new_scratch_path(spark, "daily-summaries"))
    )


def approx_view_bands_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view percentiles for each day of a video's first four weeks, as a benchmark for new videos."""
    return sketches.estimate_view_percentiles(Dataset(spark, data_dir).snapshots)


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that appear in at least 1% of current titles."""
    return sketches.find_frequent_words(Dataset(spark, data_dir).snapshots)
