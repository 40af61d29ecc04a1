"""Synthetic test data: two channels and nine videos, each covering one boundary or edge case of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tests.support import (
    at,
    make_channel,
    make_playlist_item,
    make_df,
    make_search_result,
    page,
    payload,
    make_playlist,
    snapshot,
)
from vidmetrics.schemas import TEXT, build_struct_type
from vidmetrics.sources.pages import Pages

RUN_TIME = at("2024-01-30 12:00")

PUBLISH_TIMES = {
    "a1": "2023-12-01T00:00:00Z",  # Too old to refresh.
    "a2": "2024-01-02T12:00:00Z",  # Exactly 28 days old.
    "a3": "2024-01-20T00:00:00Z",  # The high-water mark.
    "a4": "2024-01-25T00:00:00Z",  # New, but older than a day.
    "a5": "2024-01-10T00:00:00Z",  # Late-arriving, published before the high-water mark.
    "a6": "2024-01-15T00:00:00Z",  # Removed from the service.
    "a7": "2024-01-26T00:00:00Z",  # Has a malformed view count.
    "b1": "2024-01-29T12:00:00Z",  # Exactly a day old, in a channel without stored rows.
    "b2": "2024-01-29T11:59:59Z",  # One second older than b1.
}
PAYLOADS = {
    "a1": payload("a1", PUBLISH_TIMES["a1"], "PT5M12S", "100"),
    "a2": payload("a2", PUBLISH_TIMES["a2"], "PT1H", "3000000000"),
    "a3": payload("a3", PUBLISH_TIMES["a3"], "P1DT2H3M4S", "300"),
    "a4": payload("a4", PUBLISH_TIMES["a4"], contentDetails=None, statistics=None),
    "a5": payload("a5", PUBLISH_TIMES["a5"], "P0D", "500"),
    "a7": payload("a7", PUBLISH_TIMES["a7"], views="n/a"),
    "b1": payload("b1", PUBLISH_TIMES["b1"], "PT59S", "600", "cB"),
    "b2": payload("b2", PUBLISH_TIMES["b2"], "PT90M", "700", "cB"),
}


def _make_dated_entries(*video_ids: str) -> list[dict]:
    return [
        make_playlist_item(video_id, PUBLISH_TIMES[video_id]) for video_id in video_ids
    ]


# API response items by endpoint and request key. The playlists are listed in reverse alphabetical order.
LISTINGS = {
    "channels": {
        "cA": [make_channel("cA", "Channel A", "uA")],
        "cB": [make_channel("cB", "Channel B", "uB")],
    },
    "playlists": {"cA": [make_playlist("pZ", "Zed"), make_playlist("pM", "Em")]},
    "playlistItems": {
        "pZ": [make_playlist_item("a4"), *_make_dated_entries("a5", "b1")],
        "pM": _make_dated_entries("a4", "a5"),
        "uA": _make_dated_entries("a7", "a4", "a3", "a6", "a5", "a2", "a1"),
        "uB": _make_dated_entries("b1", "b2"),
    },
    "search": {
        "cA": [
            make_search_result("a7"),
            make_search_result("a4"),
            make_search_result("a3"),
            make_search_result("a5"),
        ],
        "cB": [make_search_result("b1"), make_search_result("b2")],
    },
    "videos": {",".join(PUBLISH_TIMES): list(PAYLOADS.values())},
}

STORED_SNAPSHOTS = [
    snapshot(
        video_id,
        captured_at,
        playlist_id=playlist_id,
        view_count=views,
        published_at=at(PUBLISH_TIMES[video_id]),
    )
    for video_id, captured_at, playlist_id, views in [
        ("a1", "2024-01-05 01:00", None, 10),
        ("a2", "2024-01-28 01:00", "pOld", 20),
        ("a2", "2024-01-29 01:00", "pOld", 21),
        ("a2", "2024-01-29 09:00", None, 22),
        ("a3", "2024-01-30 01:00", "pOld", 30),
        ("a6", "2024-01-16 01:00", None, 60),
    ]
]


def channel_lists(
    spark: SparkSession, channel_ids: str = "cA, cB,cA,,unknown"
) -> DataFrame:
    return make_df(
        spark, [{"channel_ids": channel_ids}], build_struct_type(channel_ids=TEXT)
    )


def make_landed_pages(
    spark: SparkSession, fetched_at: str = "2024-01-30 11:00"
) -> Pages:
    def load_pages(endpoint):
        return make_df(
            spark,
            [
                page(request_key, items, fetched_at)
                for request_key, items in LISTINGS[endpoint.name].items()
            ],
            endpoint.page,
        )

    return Pages(load_pages)
