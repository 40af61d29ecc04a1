"""Flatten API response pages into channels, playlists, entries, search results and video payloads.

A key can be fetched many times and a page can be delivered twice. Only a key's current (most recently fetched)
listing is used, even if it is empty. DataFrames are unordered, so listing order is stored in the `*_place`
columns as a sort key that orders by page number, then by position within the page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import parse_utc
from vidmetrics.operators.joins import (
    MOST_LISTED_KEYS,
    materialize_join_side,
    lookup_join,
    prefilter_by_keys,
)
from vidmetrics.operators.windows import (
    first_per_group,
    find_duplicate_keys,
    running_sum,
    with_distributed_window,
)
from vidmetrics.schemas import LISTING_KEY, PAGE_KEY, Endpoint

# A shortened request key is a prefix of this length followed by the same number of hex digits of the key's hash.
_KEY_PREFIX_LENGTH = 16


def item_count(items: Column | str = "items") -> Column:
    """Return the length of a page's item array, treating null as empty."""
    return F.coalesce(F.array_size(items), F.lit(0))


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages that were delivered more than once."""
    return pages.dropDuplicates(list(PAGE_KEY))


def get_current_listings(
    pages: DataFrame, key: str, parents: DataFrame | None = None
) -> DataFrame:
    """Return the pages of each key's current listing, with `request_key` renamed to `key`.

    If `parents` is given, only its keys are kept and its columns are added. It is joined eagerly to the small
    table of listings, so that the pages themselves are shuffled at most once, and before they are exploded.
    """
    pages = pages.withColumnRenamed("request_key", key)
    listings = pages.groupBy(key).agg(F.max("fetched_at").alias("fetched_at"))
    if parents is not None:
        # Configured channels are unique, but playlist keys can be skewed: any number of channels may list one playlist.
        listings = materialize_join_side(
            parents.join(listings, key)
            if key == "channel_id"
            else lookup_join(parents, listings, [key])
        )
    return lookup_join(pages, listings, [key, "fetched_at"])


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per `item`, with the page's columns and a 1-based `item_position`."""
    page_cols = [name for name in pages.columns if name != "items"]
    items = pages.select(
        *page_cols, F.posexplode("items").alias("item_position", "item")
    )
    return items.withColumn("item_position", F.col("item_position") + 1)


def _place() -> Column:
    return F.shiftleft(F.col("page_no").cast("bigint"), 32) + F.col("item_position")


def _carried(key: str, parents: DataFrame | None) -> list[str]:
    return [key] if parents is None else parents.columns


def scan_channels(channel_pages: DataFrame) -> DataFrame:
    """Return the first item of the current listing for each requested ID or handle, or nulls if it is empty."""
    order_by = [F.desc("fetched_at"), item_count() == 0, "page_no"]
    channel = F.get("items", 0)
    return first_per_group(channel_pages, ["request_key"], order_by).select(
        "request_key",
        channel["id"].alias("channel_id"),
        channel["snippet"]["title"].alias("channel_name"),
        channel["contentDetails"]["relatedPlaylists"]["uploads"].alias(
            "uploads_playlist_id"
        ),
    )


def scan_playlists(
    playlist_pages: DataFrame, channels: DataFrame | None = None
) -> DataFrame:
    """Return the playlists of all channels, or of `channels` with their columns, keeping each one's first occurrence."""
    channel_cols = _carried("channel_id", channels)
    items = explode_page_items(
        get_current_listings(playlist_pages, "channel_id", channels)
    )
    return (
        items.filter(F.col("item.id").isNotNull())
        .groupBy(*channel_cols, F.col("item.id").alias("playlist_id"))
        .agg(
            F.min_by("item.snippet.title", _place()).alias("playlist_name"),
            F.min(_place()).alias("playlist_place"),
        )
    )


def get_playlist_entries(entry_pages: DataFrame, playlists: DataFrame) -> DataFrame:
    """Return the entries of `playlists` with the playlist's columns, for callers that group them by video.

    Duplicates do not affect such callers, so pages are not deduplicated, which saves a shuffle.
    """
    items = explode_page_items(
        get_current_listings(entry_pages, "playlist_id", playlists)
    )
    return items.filter(F.col("item.contentDetails.videoId").isNotNull()).select(
        *playlists.columns, _place().alias("entry_place"), *_entry_columns()
    )


def scan_playlist_items(entry_pages: DataFrame) -> DataFrame:
    """Return every entry of every playlist exactly once, with a 1-based `entry_position`.

    Positions come from a running sum of the per-page entry counts, so the entries are shuffled only once.
    """
    entries = F.filter(
        "items", lambda item: item["contentDetails"]["videoId"].isNotNull()
    )
    pages = entry_pages.select(*PAGE_KEY, entries.alias("items"))
    entry_counts = get_current_listings(
        pages.select(*PAGE_KEY, item_count().alias("entries")).distinct(), "request_key"
    )
    running_totals = with_distributed_window(
        entry_counts, ["request_key"], ["page_no"], through_page=running_sum("entries")
    )
    offsets = running_totals.select(
        *PAGE_KEY, (F.col("through_page") - F.col("entries")).alias("before_page")
    )
    items = explode_page_items(
        dedupe_pages(pages)
        .join(offsets, [*PAGE_KEY])
        .withColumnRenamed("request_key", "playlist_id")
    )
    position = F.col("before_page") + F.col("item_position")
    return items.select(
        "playlist_id", position.alias("entry_position"), *_entry_columns()
    )


def _entry_columns() -> list[Column]:
    return [
        F.col("item.contentDetails.videoId").alias("video_id"),
        parse_utc(F.col("item.contentDetails.videoPublishedAt")).alias(
            "video_published_at"
        ),
    ]


def scan_search_results(
    search_pages: DataFrame, channels: DataFrame | None = None
) -> DataFrame:
    """Return the distinct videos in the latest search results for all channels, or for `channels`."""
    channel_cols = _carried("channel_id", channels)
    listings = get_current_listings(search_pages, "channel_id", channels)
    hits = listings.select(
        *channel_cols, F.explode("items.id.videoId").alias("video_id")
    )
    return hits.filter(F.col("video_id").isNotNull()).distinct()


def abridged_key() -> Column:
    """Shorten a long `request_key` to its prefix plus its hash, leaving short keys unchanged. Idempotent."""
    key = F.col("request_key")
    hex_hash = F.lpad(F.hex(F.xxhash64(key)), _KEY_PREFIX_LENGTH, "0")
    return F.when(
        F.length(key) > 2 * _KEY_PREFIX_LENGTH,
        F.concat(key.substr(1, _KEY_PREFIX_LENGTH), hex_hash),
    ).otherwise(key)


def extract_payload_items(video_pages: DataFrame) -> DataFrame:
    """Explode video pages into the items that have a `video_id`, with a shortened `request_key`.

    The full key lists every video in the request, and would be several times larger than the payload itself.
    """
    items = explode_page_items(video_pages.withColumn("request_key", abridged_key()))
    return items.withColumn("video_id", F.col("item.id")).filter(
        F.col("video_id").isNotNull()
    )


def get_current_payloads(
    video_pages: DataFrame,
    requested_videos: DataFrame | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda items: items,
    *,
    exact: bool = True,
) -> DataFrame:
    """Return the most recently fetched payload of every video, or of each `video_id` in `requested_videos`.

    `transform` can project `item` to narrower columns before the shuffle. Callers that join the result to
    `requested_videos` anyway can save a shuffle with `exact=False`, which allows Bloom filter false positives.
    """
    items = extract_payload_items(video_pages)
    if requested_videos is None:
        return dedupe_payloads(transform(items), video_pages)
    video_ids = requested_videos.select("video_id")
    latest = dedupe_payloads(
        transform(prefilter_by_keys(items, video_ids)).withColumn(
            "_id", F.col("video_id")
        ),
        video_pages,
    )
    if not exact:
        return latest.drop("_id")
    # Spark would push a join on `video_id` below the ranking, which could then no longer prune a hot key's rows early.
    return latest.join(
        video_ids.toDF("_wanted"), F.col("_id") == F.col("_wanted"), "left_semi"
    ).drop("_id")


def dedupe_payloads(items: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Keep the most recently fetched item per `video_id`, breaking ties by request key, then listing order.

    Shortened keys sort like full keys unless their prefixes collide. Where keys with the same `fetched_at` share
    a prefix, the full keys are looked up in `video_pages`. Checking for these collisions triggers a Spark action.
    """
    candidates, key = items, F.col("request_key")
    key_exprs = {
        "request_key": abridged_key(),
        "_start": key.substr(1, _KEY_PREFIX_LENGTH),
        "_key": key,
    }
    keys = video_pages.select(*LISTING_KEY).withColumns(key_exprs)
    prefix_collisions = find_duplicate_keys(
        keys.drop("_key").distinct(), ["fetched_at", "_start"]
    )
    full_keys = (
        prefilter_by_keys(keys, prefix_collisions)
        .filter(key != F.col("_key"))
        .select("request_key", "_key")
        .distinct()
    )
    if len(key_pairs := full_keys.take(MOST_LISTED_KEYS + 1)) > MOST_LISTED_KEYS:
        candidates = lookup_join(
            items, materialize_join_side(full_keys), ["request_key"], "left"
        )
        key = F.coalesce("_key", key)
    elif key_pairs:
        key = F.coalesce(
            F.try_element_at(
                F.create_map(*(F.lit(value) for pair in key_pairs for value in pair)),
                key,
            ),
            key,
        )
    order_by = [F.desc("fetched_at"), key, "page_no", "item_position"]
    return first_per_group(candidates, ["video_id"], order_by).select(*items.columns)


def extract_video_occurrences(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return every occurrence of a `video_id` across all fetches, with the page's `request_key` and `fetched_at`."""
    occurrences = pages.select(
        *LISTING_KEY, F.explode(f"items.{endpoint.id_path}").alias("video_id")
    )
    return occurrences.filter(F.col("video_id").isNotNull())
