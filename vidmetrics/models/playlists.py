"""Suggest a playlist for a new video from the words in its title."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import instant, words
from vidmetrics.models.training import ModelResult, score
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.snapshots import get_latest_per_video
from vidmetrics.scratch import materialize


def suggest_playlists_from_titles(
    snapshots: DataFrame, train_before: datetime
) -> ModelResult:
    """Suggest one of the channel's existing playlists for each video published at or after `train_before`.

    Within a channel, each word casts a weighted vote for the playlist whose training titles contain it most often.
    With one vote per word, scoring is a lookup and avoids comparing each video with all of its channel's playlists.
    The baseline is the channel's most used playlist, which is also the fallback when no word has a vote. Channels
    with no training videos attributed to a playlist get no suggestions.
    """
    latest = get_latest_per_video(
        snapshots, "channel_id", "playlist_id", "video_title", "published_at"
    )
    videos = materialize(
        latest.select(
            "video_id",
            "channel_id",
            "playlist_id",
            words("video_title").alias("words"),
            (F.col("published_at") < instant(train_before)).alias("trains"),
        )
    )
    train_videos = videos.filter(F.col("trains") & F.col("playlist_id").isNotNull())
    playlist_sizes = train_videos.groupBy("channel_id", "playlist_id").agg(
        F.count("*").alias("playlist_videos")
    )
    baselines = playlist_sizes.groupBy("channel_id").agg(
        _top_playlist_by("playlist_videos").alias("baseline")
    )

    holdout_videos = videos.filter(~F.col("trains")).withColumnRenamed(
        "playlist_id", "stored_playlist_id"
    )
    holdout_words = holdout_videos.select(
        "video_id", "channel_id", F.explode("words").alias("word")
    )
    predictions = (
        lookup_join(
            holdout_words,
            _compute_word_votes(train_videos, playlist_sizes),
            ["channel_id", "word"],
        )
        .groupBy("video_id", "playlist_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("video_id")
        .agg(_top_playlist_by("votes").alias("elected"))
    )
    suggestions = (
        lookup_join(holdout_videos, baselines, ["channel_id"])
        .join(predictions, "video_id", "left")
        .select(
            "video_id",
            "channel_id",
            "stored_playlist_id",
            F.coalesce("elected", "baseline").alias("suggested_playlist_id"),
            "baseline",
        )
    )
    result = score(
        suggestions,
        "Share of correct playlists",
        _is_correct("suggested_playlist_id"),
        _is_correct("baseline"),
    )
    return replace(result, rows=result.rows.drop("baseline"))


def _compute_word_votes(
    train_videos: DataFrame, playlist_sizes: DataFrame
) -> DataFrame:
    """Return the top playlist per channel and word, with a vote weighted by smoothed precision and recall."""
    word_counts = (
        train_videos.withColumn("word", F.explode("words"))
        .groupBy("channel_id", "word", "playlist_id")
        .agg(F.count("*").alias("uses"))
    )
    top_playlists = word_counts.groupBy("channel_id", "word").agg(
        _top_playlist_by("uses").alias("playlist_id"),
        F.max("uses").alias("inside"),
        F.sum("uses").alias("anywhere"),
    )
    precision = F.col("inside") / (F.col("anywhere") + 1)
    recall = F.col("inside") / (F.col("playlist_videos") + 1)
    # Decimal sums do not depend on row order, which keeps tie-breaking deterministic across runs.
    vote = (precision * precision * recall).cast("decimal(19, 18)").alias("vote")
    return lookup_join(
        top_playlists, playlist_sizes, ["channel_id", "playlist_id"]
    ).select("channel_id", "word", "playlist_id", vote)


def _top_playlist_by(metric_col: str) -> Column:
    return F.min_by("playlist_id", F.struct(-F.col(metric_col), "playlist_id"))


def _is_correct(prediction_col: str) -> Column:
    return (F.col(prediction_col) == F.col("stored_playlist_id")).cast("double")
