"""Playlist reports: current membership, membership changes, and the links between videos and channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.operators.graphs import connected_components, page_rank
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.listings import get_playlist_entries, scan_playlists
from vidmetrics.operators.playlists import (
    attribute_to_first_playlist,
    get_playlist_videos,
)
from vidmetrics.operators.snapshots import get_latest_per_video
from vidmetrics.operators.windows import max_before, with_distributed_window
from vidmetrics.schemas import PLAYLIST_ITEMS, LISTING_KEY, PLAYLIST_COLUMNS
from vidmetrics.scratch import materialize
from vidmetrics.sources.pages import Pages

# Target number of playlists per self-join block. One task pairs a block with the combination's earlier playlists.
PAIRING_BLOCK_SIZE = 64

_CHANNEL_VIDEO_KEYS = ("channel_id", "video_id")


def find_attribution_drift(snapshots: DataFrame, pages: Pages) -> DataFrame:
    """Find videos whose stored playlist differs from their current first one. Refresh carries it forward unchecked."""
    stored = get_latest_per_video(
        snapshots, "channel_id", *PLAYLIST_COLUMNS
    ).withColumnsRenamed({name: f"stored_{name}" for name in PLAYLIST_COLUMNS})
    current = attribute_to_first_playlist(
        get_playlist_entries(pages.entries, scan_playlists(pages.playlists))
    ).withColumnsRenamed({name: f"current_{name}" for name in PLAYLIST_COLUMNS})
    stored_id = F.col("stored_playlist_id")
    current_id = F.col("current_playlist_id")
    drift_type = (
        F.when(stored_id.isNull() & current_id.isNotNull(), "added")
        .when(stored_id.isNotNull() & current_id.isNull(), "removed")
        .when(stored_id != current_id, "moved")
        .when(
            (stored_id == current_id)
            & ~F.col("stored_playlist_name").eqNullSafe(F.col("current_playlist_name")),
            "renamed",
        )
    )
    compared = stored.join(current, ["video_id", "channel_id"], "left").withColumn(
        "drift", drift_type
    )
    drifted = compared.filter(F.col("drift").isNotNull())
    fetched_channels = pages.playlists.select(
        F.col("request_key").alias("channel_id")
    ).distinct()
    return lookup_join(drifted, fetched_channels, ["channel_id"], "left_semi").select(
        *drifted.columns
    )


def find_membership_changes(entry_pages: DataFrame) -> DataFrame:
    """Return the videos `added` to or `removed` from each playlist between consecutive fetches."""
    listings = entry_pages.select(*LISTING_KEY).distinct()
    fetch_pairs = with_distributed_window(
        listings, ["request_key"], ["fetched_at"], earlier=max_before("fetched_at")
    )
    # Each listing appears in at most two comparisons: once as the earlier fetch and once as the later.
    comparison_sides = (
        fetch_pairs.filter(F.col("earlier").isNotNull())
        .withColumnRenamed("fetched_at", "later")
        .withColumn("fetched_at", F.explode(F.array("earlier", "later")))
    )
    is_later = F.col("fetched_at") == F.col("later")
    return (
        lookup_join(entry_pages, comparison_sides, LISTING_KEY)
        .withColumn("video_id", F.explode(f"items.{PLAYLIST_ITEMS.id_path}"))
        .filter(F.col("video_id").isNotNull())
        .groupBy("request_key", "later", "video_id", "earlier")
        .agg(
            F.bool_and(is_later).alias("added"), F.bool_and(~is_later).alias("removed")
        )
        .filter(F.col("added") | F.col("removed"))
        .select(
            F.col("request_key").alias("playlist_id"),
            F.col("later").alias("fetched_at"),
            "video_id",
            F.col("earlier").alias("previous_fetched_at"),
            F.when(F.col("added"), "added").otherwise("removed").alias("change"),
        )
    )


def compute_playlist_reach(snapshots: DataFrame, pages: Pages) -> DataFrame:
    """Compute each playlist's video count, views and total duration, including videos from other channels."""
    playlists = scan_playlists(pages.playlists)
    latest = get_latest_per_video(
        snapshots, "channel_id", "view_count", "video_duration_seconds"
    )
    playlist_videos = lookup_join(
        get_playlist_videos(playlists, pages.entries), latest, ["video_id"], "left"
    )
    totals_by_owner = materialize(
        playlist_videos.groupBy("playlist_id", "channel_id").agg(
            F.count("*").alias("videos"),
            F.count("channel_id").alias("stored_videos"),
            F.sum("view_count").alias("views"),
            F.sum("video_duration_seconds").alias("duration_seconds"),
        )
    )
    count_columns = ["videos", "stored_videos"]
    metric_columns = ["views", "duration_seconds"]
    sum_exprs = [F.sum(name).alias(name) for name in count_columns + metric_columns]
    own_video_counts = totals_by_owner.select(
        "playlist_id", "channel_id", F.col("stored_videos").alias("own_videos")
    )
    return (
        lookup_join(
            playlists,
            totals_by_owner.groupBy("playlist_id").agg(*sum_exprs),
            ["playlist_id"],
            "left",
        )
        .join(own_video_counts, ["playlist_id", "channel_id"], "left")
        .fillna(0)
        .withColumn("foreign_videos", F.col("stored_videos") - F.col("own_videos"))
        .select(
            "channel_id",
            *PLAYLIST_COLUMNS,
            *count_columns,
            "foreign_videos",
            *metric_columns,
        )
    )


def compute_playlist_overlaps(pages: Pages) -> DataFrame:
    """Compute Jaccard similarity for same-channel playlist pairs that share videos, each pair in listing order.

    Videos are first counted by the combination of playlists containing them, identified by a 128-bit fingerprint.
    Pairs are generated once per combination rather than per video, and every pair contributes to an output row.
    """
    entries = get_playlist_entries(
        pages.entries, scan_playlists(pages.playlists).drop("playlist_name")
    )
    memberships = materialize(
        entries.select(*_CHANNEL_VIDEO_KEYS, "playlist_id", "playlist_place").distinct()
    )
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "playlist_id")) for seed in (0, 1)]
    fingerprints = memberships.groupBy(*_CHANNEL_VIDEO_KEYS).agg(
        F.count("*").alias("holders"), F.struct(*hash_parts).alias("fingerprint")
    )
    combinations = (
        fingerprints.filter(F.col("holders") > 1)
        .groupBy("channel_id", "holders", "fingerprint")
        .agg(F.min("video_id").alias("video_id"), F.count("*").alias("videos"))
    )
    playlist_sizes = memberships.groupBy("channel_id", "playlist_id").agg(
        F.count("*").alias("videos")
    )
    pair_keys = ["channel_id", "playlist_a", "playlist_b"]
    pairs = _generate_playlist_pairs(
        lookup_join(memberships, combinations.drop("fingerprint"), _CHANNEL_VIDEO_KEYS)
    )
    overlaps = pairs.groupBy(*pair_keys).agg(F.sum("videos").alias("shared_videos"))
    for side in ("a", "b"):
        side_sizes = playlist_sizes.withColumnsRenamed(
            {"playlist_id": f"playlist_{side}", "videos": f"videos_{side}"}
        )
        overlaps = lookup_join(overlaps, side_sizes, ["channel_id", f"playlist_{side}"])
    union_size = F.col("videos_a") + F.col("videos_b") - F.col("shared_videos")
    jaccard = (F.col("shared_videos") / union_size).alias("jaccard")
    return overlaps.select(*pair_keys, "shared_videos", "videos_a", "videos_b", jaccard)


def _generate_playlist_pairs(memberships: DataFrame) -> DataFrame:
    """Pair each of a video's playlists with the later ones, salting the self-join by block to spread it across tasks."""
    num_blocks = F.ceil(F.col("holders") / PAIRING_BLOCK_SIZE)

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        salted = memberships.withColumn("block", block)
        return salted.withColumnsRenamed(
            {"playlist_id": f"playlist_{suffix}", "playlist_place": f"place_{suffix}"}
        )

    earlier = build_join_side("a", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    later = build_join_side("b", F.pmod(F.xxhash64("playlist_id"), num_blocks)).drop(
        "holders", "videos"
    )
    return earlier.join(later, [*_CHANNEL_VIDEO_KEYS, "block"]).filter(
        F.col("place_a") < F.col("place_b")
    )


def find_playlist_components(pages: Pages) -> DataFrame:
    """Assign each playlist to a connected component (`family_id`) of playlists linked by shared videos.

    Each video links its playlists only to its anchor, the one with the minimum ID. This gives the same
    components as linking every pair, but keeps the edge count linear for videos in many playlists.
    """
    playlists = materialize(
        scan_playlists(pages.playlists).select("playlist_id").distinct()
    )
    playlist_videos = materialize(get_playlist_videos(playlists, pages.entries))
    anchors = playlist_videos.groupBy("video_id").agg(
        F.min("playlist_id").alias("target")
    )
    edges = lookup_join(playlist_videos, anchors, ["video_id"]).select(
        F.col("playlist_id").alias("source"), "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "playlist_id")
    # A video's playlists all belong to one component, so count it only at its anchor to avoid double counting.
    anchor_counts = anchors.groupBy(F.col("target").alias("playlist_id")).agg(
        F.count("*").alias("videos")
    )
    members = materialize(
        playlists.join(components, "playlist_id", "left")
        .join(anchor_counts, "playlist_id", "left")
        .select(
            "playlist_id",
            F.coalesce("component", "playlist_id").alias("family_id"),
            "videos",
        )
    )
    component_sizes = members.groupBy("family_id").agg(
        F.count("*").alias("family_playlists"),
        F.coalesce(F.sum("videos"), F.lit(0)).alias("family_videos"),
    )
    return lookup_join(members, component_sizes, ["family_id"]).select(
        "playlist_id", *component_sizes.columns
    )


def compute_channel_page_rank(snapshots: DataFrame, pages: Pages) -> DataFrame:
    """Compute channel PageRank, with an edge from A to B when A's playlists contain B's videos."""
    owners = materialize(
        get_latest_per_video(snapshots, "channel_id").withColumnRenamed(
            "channel_id", "target"
        )
    )
    entries = get_playlist_entries(
        pages.entries,
        scan_playlists(pages.playlists).select("channel_id", "playlist_id"),
    )
    featured = entries.select(
        F.col("channel_id").alias("source"), "video_id"
    ).distinct()
    cross_channel = lookup_join(featured, owners, ["video_id"]).filter(
        F.col("source") != F.col("target")
    )
    edges = materialize(
        cross_channel.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    channels = pages.playlists.select(F.col("request_key").alias("node")).union(
        owners.select("target")
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    return (
        page_rank(channels.distinct(), edges)
        .join(in_degrees, "node", "left")
        .select(
            F.col("node").alias("channel_id"),
            F.coalesce("count", F.lit(0)).alias("featured_by"),
            "score",
        )
    )
