"""Flatten nested API video payloads into typed rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import count_or_zero, duration_seconds, parse_utc
from vidmetrics.operators.channels import filter_since_cutoff
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.listings import get_current_payloads, explode_page_items
from vidmetrics.operators.windows import row_position, with_distributed_window
from vidmetrics.schemas import PAGE_KEY


def _identity(text: Column) -> Column:
    return text


# Snapshot column -> (path of the raw string in the payload, conversion function).
PAYLOAD_FIELDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "video_id": ("item.id", _identity),
    "video_title": ("item.snippet.title", _identity),
    "channel_id": ("item.snippet.channelId", _identity),
    "channel_name": ("item.snippet.channelTitle", _identity),
    "published_at": ("item.snippet.publishedAt", parse_utc),
    "video_duration_seconds": ("item.contentDetails.duration", duration_seconds),
    "like_count": ("item.statistics.likeCount", count_or_zero),
    "view_count": ("item.statistics.viewCount", count_or_zero),
    "comment_count": ("item.statistics.commentCount", count_or_zero),
}


def flatten_payloads(payloads: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns`, then the typed fields of each `item`. Missing or malformed fields are null."""
    fields = [
        convert(F.col(path)).alias(name)
        for name, (path, convert) in PAYLOAD_FIELDS.items()
    ]
    return payloads.select(*passthrough_columns, *fields)


def get_current_videos(
    video_pages: DataFrame,
    requested_videos: DataFrame | None = None,
    *,
    exact: bool = True,
) -> DataFrame:
    """Return one typed row per video from its most recently fetched payload, whether valid or not.

    Payloads are flattened before ranking, so only the fields that the caller uses are shuffled. If given,
    `requested_videos` filters the result. With `exact=False`, that filter may return a few false positives.
    """
    position_columns = [*PAGE_KEY, "item_position"]
    latest = get_current_payloads(
        video_pages,
        requested_videos,
        lambda items: flatten_payloads(items, *position_columns),
        exact=exact,
    )
    return latest.select(*PAYLOAD_FIELDS)


def lookup_videos(requested_videos: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Add the current details for each requested `video_id`. Videos without a payload are dropped.

    Existing columns, such as the configured channel, take precedence over the payload's. `requested_videos` is
    read twice (first to prefilter payloads before ranking), so wrap it in `materialize_join_side`.
    """
    existing_columns = [name for name in requested_videos.columns if name != "video_id"]
    return lookup_join(
        requested_videos,
        get_current_videos(video_pages, requested_videos, exact=False).drop(
            *existing_columns
        ),
        ["video_id"],
    )


def rank_new_videos(videos: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Rank videos published at or after their channel's cutoff, newest first within each channel.

    `at_cutoff` flags videos that an exclusive cutoff would drop.
    """
    metadata = videos.select("video_id", "channel_id", "video_title", "published_at")
    new_videos = filter_since_cutoff(
        lookup_join(metadata, cutoffs.select("channel_id", "cutoff"), ["channel_id"])
    )
    ranked = with_distributed_window(
        new_videos,
        ["channel_id"],
        [F.desc("published_at"), "video_id"],
        recency_rank=row_position(),
    )
    return ranked.select(
        *metadata.columns,
        F.col("recency_rank").cast("int"),
        (F.col("published_at") == F.col("cutoff")).alias("at_cutoff"),
    )


def find_payload_errors(video_pages: DataFrame) -> DataFrame:
    """Return one row per missing or malformed payload field, with its page key, item position and raw value.

    Errors are rare, so it is cheaper to deduplicate them than the input pages.
    """
    position_columns = [*PAGE_KEY, "item_position"]
    flattened = flatten_payloads(
        explode_page_items(video_pages), *position_columns, "item"
    )
    checks = [
        F.when(
            F.col(name).isNull(),
            F.struct(F.lit(name).alias("field"), F.col(path).alias("raw_value")),
        )
        for name, (path, _) in PAYLOAD_FIELDS.items()
    ]
    errors = flattened.select(
        *position_columns, "video_id", F.inline(F.array_compact(F.array(*checks)))
    )
    error_type = F.when(F.col("raw_value").isNull(), "missing").otherwise("malformed")
    return errors.select(
        *position_columns, "field", "video_id", error_type.alias("problem"), "raw_value"
    ).distinct()
