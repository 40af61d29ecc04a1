"""Streaming jobs that track videos across the pages in the landing zone.

Each job stores its state in its output tables. Updates take the minimum or the latest records from a union of
existing and incoming rows, so reprocessing a batch is idempotent.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.functions import seconds_between, utc_date, utc_week
from vidmetrics.functions.times import SECONDS_PER_HOUR
from vidmetrics.operators.listings import explode_page_items, extract_video_occurrences
from vidmetrics.operators.snapshots import is_valid, get_known_video_ids, union_batches
from vidmetrics.operators.videos import PAYLOAD_FIELDS, flatten_payloads
from vidmetrics.operators.windows import (
    running_min,
    with_distributed_window,
    top_per_group,
)
from vidmetrics.schemas import (
    BIGINT,
    DOUBLE,
    PLAYLIST_ITEMS,
    TIMESTAMP,
    SEARCH,
    TEXT,
    VIDEOS,
    Endpoint,
    build_struct_type,
)
from vidmetrics.scratch import materialize, materialize_with_metrics
from vidmetrics.sinks.partitioned import KeyedTable, PartitionedTable
from vidmetrics.streaming.runner import Pace, run_stream, stream_pages

# Maximum time between a search hit and its video details for the two to match.
MAX_DETAIL_WAIT = timedelta(hours=1)

SEARCH_HIT_SCHEMA = build_struct_type(
    channel_id=TEXT, searched_at=TIMESTAMP, video_id=TEXT
)
VIDEO_DETAIL_SCHEMA = build_struct_type(video_id=TEXT, detail_at=TIMESTAMP)
HIT_MATCH_SCHEMA = build_struct_type(
    SEARCH_HIT_SCHEMA, detail_at=TIMESTAMP, wait_seconds=DOUBLE
)
VIEW_VELOCITY_SCHEMA = build_struct_type(
    video_id=TEXT,
    observed_at=TIMESTAMP,
    view_count=BIGINT,
    previous_at=TIMESTAMP,
    previous_view_count=BIGINT,
    views_per_hour=DOUBLE,
)


def discover_videos(
    spark: SparkSession,
    landing: str,
    location: str,
    progress: str,
    pace: Pace = Pace(),
    *,
    snapshots: DataFrame,
) -> DataFrame:
    """Upsert videos found in search and playlist pages but not in `snapshots` into a deduplicated queue, and return it."""
    known_video_ids = materialize(get_known_video_ids(snapshots))

    def stream_occurrences(endpoint: Endpoint) -> DataFrame:
        return extract_video_occurrences(
            stream_pages(spark, landing, endpoint, pace), endpoint
        ).select(
            "video_id",
            F.col("fetched_at").alias("first_seen_at"),
            F.col("request_key").alias("first_seen_in"),
            F.lit(endpoint == SEARCH).alias("in_search"),
            F.lit(endpoint == PLAYLIST_ITEMS).alias("in_playlist"),
        )

    occurrences = union_batches(
        stream_occurrences(SEARCH), stream_occurrences(PLAYLIST_ITEMS)
    )
    queue = KeyedTable(
        spark, location, occurrences.schema, utc_week("first_seen_at"), ["video_id"]
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        new_videos = _get_first_occurrences(batch).join(
            known_video_ids, "video_id", "left_anti"
        )
        queue.merge(
            new_videos,
            lambda existing, incoming: _get_first_occurrences(
                existing.unionByName(incoming)
            ),
        )

    run_stream(occurrences, progress, pace, process_batch)
    return queue.read()


def _get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    videos = occurrences.groupBy("video_id").agg(
        F.min(F.struct("first_seen_at", "first_seen_in")).alias("first"),
        F.bool_or("in_search").alias("in_search"),
        F.bool_or("in_playlist").alias("in_playlist"),
    )
    return videos.select("video_id", "first.*", "in_search", "in_playlist")


def match_searches(
    spark: SparkSession, landing: str, location: str, progress: str, pace: Pace = Pace()
) -> DataFrame:
    """Match each search hit to the first video details fetched within the next hour, and write to `<location>/matches`.

    A hit is written immediately as unmatched and updated when its details arrive. An outer stream-stream join
    would emit it only after the watermark passed, and would drop late-arriving details. Each batch recomputes
    only the affected date partitions, using the detail timestamps in `<location>/details`. Returns the matches.
    """
    matches = PartitionedTable(
        spark, f"{location}/matches", HIT_MATCH_SCHEMA, utc_date("searched_at")
    )
    details = PartitionedTable(
        spark, f"{location}/details", VIDEO_DETAIL_SCHEMA, utc_date("detail_at")
    )
    fetched_at = F.col("fetched_at")
    is_hit = F.col("is_hit")

    def stream_events(endpoint: Endpoint) -> DataFrame:
        occurrences = extract_video_occurrences(
            stream_pages(spark, landing, endpoint, pace), endpoint
        )
        flagged = occurrences.withColumn("is_hit", F.lit(endpoint == SEARCH))
        return flagged.select(
            "video_id",
            fetched_at,
            is_hit,
            F.when(is_hit, F.col("request_key")).alias("channel_id"),
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        events, metrics = materialize_with_metrics(
            batch.distinct(),
            days=F.collect_set(utc_date(fetched_at)),
            days_before=F.collect_set(
                F.when(~is_hit, utc_date(fetched_at - F.lit(MAX_DETAIL_WAIT)))
            ),
        )
        affected_days = {*metrics["days"], *metrics["days_before"]}
        new_hits = events.filter(is_hit).select(
            "channel_id", fetched_at.alias("searched_at"), "video_id"
        )
        details.append(
            events.filter(~is_hit).withColumnRenamed("fetched_at", "detail_at")
        )
        candidate_details = details.read(
            affected_days | {day + timedelta(days=1) for day in affected_days}
        )
        matches.rewrite(
            affected_days,
            lambda existing: match_hits_to_details(
                existing.select(*SEARCH_HIT_SCHEMA.names).union(new_hits).distinct(),
                candidate_details,
            ),
        )

    run_stream(
        union_batches(stream_events(SEARCH), stream_events(VIDEOS)),
        progress,
        pace,
        process_batch,
    )
    return matches.read()


def match_hits_to_details(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Return each hit with the video's earliest `detail_at` in [`searched_at`, `searched_at + MAX_DETAIL_WAIT`].

    This as-of join scans the union of each video's hits and details in descending time order, so the cost
    for a frequently searched video grows with the sum of the two row counts rather than their product.
    """
    timeline = hits.unionByName(details, allowMissingColumns=True)
    latest_first = [
        F.coalesce("searched_at", "detail_at").desc(),
        F.asc_nulls_first("channel_id"),
    ]
    with_next_detail = with_distributed_window(
        timeline, ["video_id"], latest_first, next_detail=running_min("detail_at")
    )
    matched_detail_at = F.when(
        F.col("next_detail") <= F.col("searched_at") + F.lit(MAX_DETAIL_WAIT),
        F.col("next_detail"),
    )
    return with_next_detail.filter(F.col("searched_at").isNotNull()).select(
        *SEARCH_HIT_SCHEMA.names,
        matched_detail_at.alias("detail_at"),
        seconds_between("searched_at", matched_detail_at).alias("wait_seconds"),
    )


def track_view_velocity(
    spark: SparkSession, landing: str, location: str, progress: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each video's views per hour between its two latest valid payloads, and return the table."""
    table = KeyedTable(
        spark, location, VIEW_VELOCITY_SCHEMA, utc_week("observed_at"), ["video_id"]
    )
    videos = flatten_payloads(
        explode_page_items(stream_pages(spark, landing, VIDEOS, pace)), "fetched_at"
    )
    observations = videos.filter(is_valid(list(PAYLOAD_FIELDS))).select(
        "video_id", F.col("fetched_at").alias("observed_at"), "view_count"
    )

    def update_velocity(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        latest = existing.select(*incoming.columns)
        previous = existing.filter(F.col("previous_at").isNotNull()).select(
            "video_id", "previous_at", "previous_view_count"
        )
        return compute_view_velocity(incoming.union(latest).union(previous))

    run_stream(
        observations,
        progress,
        pace,
        lambda batch, _: table.merge(batch, update_velocity),
    )
    return table.read()


def compute_view_velocity(observations: DataFrame) -> DataFrame:
    """Return each video's two latest observations and the views per hour between them.

    Observations with the same timestamp are deduplicated by keeping the highest view count.
    """
    deduplicated = observations.groupBy("video_id", "observed_at").agg(
        F.max("view_count").alias("view_count")
    )
    latest_two = top_per_group(
        deduplicated, ["video_id"], [F.desc("observed_at")], 2, "recency"
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("recency") == rank, F.col(column)))

    videos = latest_two.groupBy("video_id").agg(
        get_value_at_rank(1, "observed_at").alias("observed_at"),
        get_value_at_rank(1, "view_count").alias("view_count"),
        get_value_at_rank(2, "observed_at").alias("previous_at"),
        get_value_at_rank(2, "view_count").alias("previous_view_count"),
    )
    elapsed_hours = seconds_between("previous_at", "observed_at") / SECONDS_PER_HOUR
    return videos.withColumn(
        "views_per_hour",
        (F.col("view_count") - F.col("previous_view_count")) / elapsed_hours,
    )
