"""Test queries over landed API pages against hand-computed results."""

from __future__ import annotations

from tests import scenario
from tests.support import (
    at,
    make_channel,
    make_playlist_item,
    make_search_result,
    page,
    payload,
    make_playlist,
)
from tests.worked import assert_rows_equal, day, make_daily_snapshot, make_view_series
from vidmetrics.schemas import ENDPOINTS

FIRST = "2024-01-28 11:00"
SECOND = "2024-01-29 11:00"
LAST = "2024-01-30 11:00"


def make_playlist_items_page(playlist_id, video_ids, fetched_at=LAST, number=0):
    return page(
        playlist_id,
        [make_playlist_item(video_id) for video_id in video_ids],
        fetched_at,
        number,
    )


def make_playlists_page(channel_id, playlist_ids, fetched_at=LAST, number=0):
    return page(
        channel_id,
        [
            make_playlist(playlist_id, playlist_id and playlist_id.upper())
            for playlist_id in playlist_ids
        ],
        fetched_at,
        number,
    )


def test_uploads_preview(ask):
    result = ask(
        "uploads_preview",
        channel_config=[{"channel_ids": "cA,twin,untitled"}],
        channel_pages=[
            page("cA", [make_channel("cA", "A", "u")]),
            page("twin", [make_channel("twin", "T", "u")]),
            page("untitled", [make_channel("untitled", None, "other")]),
        ],
        playlist_item_pages=[
            make_playlist_items_page("u", ["gone", "b", "sixth"], number=1),
            *[make_playlist_items_page("u", ["a", None, "a", "invalid"])] * 2,
            make_playlist_items_page("u", ["sixth"], FIRST),
            make_playlist_items_page("other", ["a"]),
        ],
        video_pages=[
            page(
                "k",
                [
                    payload("a"),
                    payload("b", channel_id="cB"),
                    payload("invalid", views=""),
                    payload("sixth"),
                ],
            )
        ],
    )
    common_values = (at("2024-01-20"), 60, 0, 1, 0, day(30), scenario.RUN_TIME)
    assert_rows_equal(
        result,
        [
            (
                "a",
                "Title of a",
                "Payload name of cA",
                "u",
                "Uploads",
                "cA",
                *common_values,
            ),
            (
                "b",
                "Title of b",
                "Payload name of cB",
                "u",
                "Uploads",
                "cB",
                *common_values,
            ),
        ],
    )


def test_resolve_channel_handles(ask):
    handles = ["@a", "@a", "@A", " @a", None, "@closed"]
    pages = [
        page("@a", [make_channel("old", "Old", None)], FIRST),
        page("@a", None),
        *[
            page(
                "@a",
                [make_channel("cA", "A", None), make_channel("second", "S", None)],
                number=1,
            )
        ]
        * 2,
        page("@closed", [make_channel("cC", "C", None)], FIRST),
        page("@closed", []),
    ]
    lookups = [
        {"lookup_id": lookup_id, "handle": handle}
        for lookup_id, handle in enumerate(handles)
    ]
    assert_rows_equal(
        ask("resolve_channel_handles", handle_lookups=lookups, channel_pages=pages),
        [
            (0, "@a", "cA", "A"),
            (1, "@a", "cA", "A"),
            *((n, handles[n], None, None) for n in range(2, 6)),
        ],
    )


def test_new_videos_newest_first(ask):
    payloads = [
        payload("mark", "2024-01-20T01:00:00+01:00"),
        payload("before", "2024-01-19T23:59:59.999999Z"),
        payload("a", "2024-01-21T00:00:00Z", views="invalid"),
        payload("B", "2024-01-21T00:00:00Z"),
        payload("undated", "2024-01-21"),
        payload("day old", "2024-01-29T12:00:00Z", channel_id="cB"),
        payload("foreign", "2024-01-30T00:00:00Z", channel_id="cC"),
    ]
    result = ask(
        "new_videos_newest_first",
        channel_config=[{"channel_ids": "cA, cB"}],
        video_snapshots=[make_daily_snapshot(21, "mark")],
        video_pages=[
            page("k", payloads),
            page("k", [payload("undated", "2024-01-22T00:00:00Z")], FIRST),
        ],
    )
    assert_rows_equal(
        result,
        [
            ("B", "cA", "Title of B", at("2024-01-21"), 1, False),
            ("a", "cA", "Title of a", at("2024-01-21"), 2, False),
            ("mark", "cA", "Title of mark", at("2024-01-20"), 3, True),
            ("day old", "cB", "Title of day old", at("2024-01-29 12:00"), 1, True),
        ],
    )


def test_playlist_memberships(ask):
    result = ask(
        "playlist_memberships",
        playlist_pages=[
            make_playlists_page("cA", ["empty", None, "z"]),
            page(
                "cA", [make_playlist("z", "Again"), make_playlist("m", None)], number=1
            ),
            make_playlists_page("cA", ["m"], FIRST),
        ],
        playlist_item_pages=[
            *[
                page(
                    "z",
                    [
                        make_playlist_item("a", "2024-01-01T00:00:00Z"),
                        make_playlist_item(None),
                        make_playlist_item("b", "soon"),
                    ],
                )
            ]
            * 2,
            page("z", None, number=2),
            make_playlist_items_page("z", "a", number=10),
            make_playlist_items_page("m", "c"),
            make_playlist_items_page("m", "xyz", FIRST),
            make_playlist_items_page("unlisted", "a"),
        ],
    )
    assert_rows_equal(
        result,
        [
            ("cA", "z", 1, "Z", 2, "a", at("2024-01-01")),
            ("cA", "z", 2, "Z", 2, "b", None),
            ("cA", "z", 3, "Z", 2, "a", None),
            ("cA", "m", 1, None, 3, "c", None),
        ],
    )


def test_ingest_run_summary(ask):
    pages = {
        endpoint.table: [
            page(*listing) for listing in scenario.LISTINGS[endpoint.name].items()
        ]
        * 2
        for endpoint in ENDPOINTS
    }
    channel_config = [{"channel_ids": "cA,cB,cA,unknown"}]
    assert_rows_equal(
        ask(
            "ingest_run_summary",
            channel_config=channel_config,
            video_snapshots=scenario.STORED_SNAPSHOTS,
            **pages,
        ),
        [
            ("channel", "cA", 1, 2, 2, 4, 3, 2),
            ("channel", "cB", 1, 0, 0, 2, 1, 1),
            ("channel", "unknown", 0, 0, 0, 0, 0, 0),
            ("total", "ALL", 2, 2, 2, 6, 4, 3),
        ],
    )


def test_quarantine_bad_payloads(ask):
    untitled_payload = payload(
        "c",
        views="",
        snippet=payload("c")["snippet"] | {"title": None, "channelTitle": ""},
    )
    items = [
        payload("a", duration="", views=None),
        payload(None, duration="P1M"),
        untitled_payload,
    ]
    page_key = ("k", at(LAST), 0)
    assert_rows_equal(
        ask("quarantine_bad_payloads", video_pages=[page("k", items)] * 2),
        [
            (*page_key, 2, "video_id", None, "missing", None),
            (*page_key, 2, "video_duration_seconds", None, "malformed", "P1M"),
            (*page_key, 3, "video_title", "c", "missing", None),
            (*page_key, 3, "view_count", "c", "malformed", ""),
        ],
    )


def test_listing_completeness_audit(ask):
    search_pages = [
        *[
            page(
                "cA",
                [make_search_result("a"), make_search_result(None)],
                FIRST,
                token="t",
            )
        ]
        * 3,
        page("cA", None, FIRST, 1, ""),
        page("cA", [make_search_result("a")], SECOND, 0, "t"),
        page("cA", [], LAST, 1, "t"),
    ]
    assert_rows_equal(
        ask(
            "listing_completeness_audit",
            search_pages=search_pages,
            playlist_pages=[make_playlists_page("cA", "p", FIRST)],
        ),
        [
            ("search_pages", "cA", at(FIRST), 2, 2, 2, "complete", False),
            ("search_pages", "cA", at(SECOND), 1, 0, 1, "cut_short", False),
            ("search_pages", "cA", at(LAST), 1, 0, 0, "gap", True),
            ("playlist_pages", "cA", at(FIRST), 1, 0, 1, "complete", True),
        ],
    )


def test_vanished_videos(ask):
    pages = [
        page("gone,back", [payload("gone", views="invalid")], FIRST),
        page("gone", [], FIRST),
        *[page("gone,,never,never", None, SECOND)] * 2,
        page("gone,back", [payload("back")]),
    ]
    assert_rows_equal(
        ask(
            "vanished_videos",
            video_pages=pages,
            video_snapshots=make_view_series("gone", {1: 9, 2: 7}),
        ),
        [
            ("gone", at(FIRST), at(SECOND), 2, "cA", 7),
            ("never", None, at(SECOND), 1, None, None),
        ],
    )


def test_playlist_attribution_drift(ask):
    snapshots = [
        make_daily_snapshot(1, "a"),
        make_daily_snapshot(1, "b", playlist_id="m", playlist_name="M"),
        make_daily_snapshot(1, "c", playlist_id="m"),
        make_daily_snapshot(1, "d", playlist_id="m", playlist_name="M"),
        make_daily_snapshot(1, "e", playlist_id="m", playlist_name="M"),
        make_daily_snapshot(1, "f", playlist_id="m", channel_id="no listing"),
        make_daily_snapshot(1, "g"),
    ]
    item_pages = [
        make_playlist_items_page("z", "ab"),
        make_playlist_items_page("m", "bcd"),
        make_playlist_items_page("m", "e", FIRST),
    ]
    page_tables = {
        "playlist_pages": [make_playlists_page("cA", "zm")],
        "playlist_item_pages": item_pages,
    }
    assert_rows_equal(
        ask("playlist_attribution_drift", video_snapshots=snapshots, **page_tables),
        [
            ("a", "cA", None, None, "z", "Z", "added"),
            ("b", "cA", "m", "M", "z", "Z", "moved"),
            ("c", "cA", "m", None, "m", "M", "renamed"),
            ("e", "cA", "m", "M", None, None, "removed"),
        ],
    )


def test_playlist_membership_changes(ask):
    pages = [
        make_playlist_items_page("p", "aab", FIRST),
        make_playlist_items_page("p", ["c", None], SECOND),
        *[make_playlist_items_page("p", "a", SECOND, 1)] * 2,
        page("p", None),
        make_playlist_items_page("once", "a"),
    ]
    assert_rows_equal(
        ask("playlist_membership_changes", playlist_item_pages=pages),
        [
            ("p", at(SECOND), "b", at(FIRST), "removed"),
            ("p", at(SECOND), "c", at(FIRST), "added"),
            ("p", at(LAST), "a", at(SECOND), "removed"),
            ("p", at(LAST), "c", at(SECOND), "removed"),
        ],
    )


def test_playlist_reach(ask):
    result = ask(
        "playlist_reach",
        video_snapshots=[
            *make_view_series("a", {1: 99, 2: 5}),
            make_daily_snapshot(1, "b"),
            make_daily_snapshot(2, "b", 7, channel_id="cB"),
        ],
        playlist_pages=[
            make_playlists_page("cA", "pq"),
            make_playlists_page("cC", "p"),
        ],
        playlist_item_pages=[make_playlist_items_page("p", "aabx")],
    )
    assert_rows_equal(
        result,
        [
            ("cA", "p", "P", 3, 2, 1, 12, 120),
            ("cC", "p", "P", 3, 2, 2, 12, 120),
            ("cA", "q", "Q", 0, 0, 0, 0, 0),
        ],
    )


def test_playlist_overlap(ask):
    item_pages = [
        make_playlist_items_page("z", "aabc"),
        make_playlist_items_page("m", "bcde"),
        make_playlist_items_page("k", "e"),
        make_playlist_items_page("k", "a", FIRST),
    ]
    playlist_pages = [make_playlists_page("cA", "zmkz"), make_playlists_page("cB", "f")]
    assert_rows_equal(
        ask(
            "playlist_overlap",
            playlist_pages=playlist_pages,
            playlist_item_pages=[*item_pages, make_playlist_items_page("f", "a")],
        ),
        [("cA", "z", "m", 2, 3, 4, 0.4), ("cA", "m", "k", 1, 4, 1, 0.25)],
    )


def test_playlist_families(ask):
    item_pages = [
        make_playlist_items_page("p", "ab"),
        make_playlist_items_page("q", "bc"),
        make_playlist_items_page("Z", "cc"),
        make_playlist_items_page("r", "d"),
        make_playlist_items_page("uploads", "ad"),
    ]
    playlist_pages = [
        make_playlists_page("cA", "pqre"),
        make_playlists_page("cB", "Zp"),
    ]
    assert_rows_equal(
        ask(
            "playlist_families",
            playlist_pages=playlist_pages,
            playlist_item_pages=item_pages,
        ),
        [
            ("p", "Z", 3, 3),
            ("q", "Z", 3, 3),
            ("Z", "Z", 3, 3),
            ("r", "r", 1, 1),
            ("e", "e", 1, 0),
        ],
    )


def test_channel_feature_rank(ask):
    result = ask(
        "channel_feature_rank",
        video_snapshots=[
            make_daily_snapshot(1, "a"),
            *(make_daily_snapshot(1, video_id, channel_id="cB") for video_id in "bcd"),
            make_daily_snapshot(1, "e", channel_id="cC"),
        ],
        playlist_pages=[make_playlists_page("cA", "pq")],
        playlist_item_pages=[
            make_playlist_items_page("p", "abcdex"),
            make_playlist_items_page("q", "ee"),
        ],
    )
    # cA has no inbound edges, so its PageRank is the base rank s = 0.05 + 0.85 (1 - s) / 3. It splits 0.85 s 3:1 between cB and cC.
    base_rank = 1 / 3.85
    assert_rows_equal(
        result,
        [
            ("cA", 0, base_rank),
            ("cB", 1, base_rank * (1 + 0.85 * 0.75)),
            ("cC", 1, base_rank * (1 + 0.85 * 0.25)),
        ],
    )


def test_configured_channel_directory(ask):
    result = ask(
        "configured_channel_directory",
        channel_config=[
            {"channel_ids": ids}
            for ids in (None, "cA,\tcA ,,ca", "closed,untitled,cA\r\n")
        ],
        channel_pages=[
            page("cA", [make_channel("cA", "Before", "old")], FIRST),
            page(
                "cA",
                [
                    make_channel("cA", "A", "u"),
                    make_channel("cA", "Second item", "other"),
                ],
            ),
            page("closed", [make_channel("closed", "Was open", "c")], FIRST),
            page("closed", []),
            page("untitled", [make_channel("untitled", None, "n")]),
        ],
    )
    untracked_rows = [
        ("ca", 1, None, None, False),
        ("closed", 1, None, None, False),
        ("untitled", 1, None, "n", False),
    ]
    assert_rows_equal(result, [("cA", 3, "A", "u", True), *untracked_rows])


def test_first_playlist_map(ask):
    result = ask(
        "first_playlist_map",
        playlist_pages=[
            make_playlists_page("cA", ["a", "z"], number=1),
            make_playlists_page("cA", ["z", None]),
            make_playlists_page("cB", ["a"]),
        ],
        playlist_item_pages=[
            make_playlist_items_page("z", ["both"] * 2),
            make_playlist_items_page("z", ["left"], FIRST),
            make_playlist_items_page("a", ["both", "one"]),
        ],
    )
    channel_a_rows = [("cA", "both", "z", "Z", 2), ("cA", "one", "a", "A", 1)]
    assert_rows_equal(
        result,
        [*channel_a_rows, ("cB", "both", "a", "A", 1), ("cB", "one", "a", "A", 1)],
    )


def test_plan_backfill_requests_and_channel_upload_history(ask):
    video_ids = [f"v{n}" for n in range(60, 7, -1)]
    tables = {
        "channel_config": [{"channel_ids": "cA,complete"}],
        "channel_pages": [
            page(key, [make_channel(key, key.upper(), f"of {key}")])
            for key in ("cA", "complete", "other")
        ],
        "playlist_item_pages": [
            make_playlist_items_page("of cA", ["v60", *video_ids[30:]], number=1),
            make_playlist_items_page("of cA", [None, *video_ids[:30]]),
            make_playlist_items_page("of complete", ["v59"]),
            make_playlist_items_page("of other", ["x"]),
        ],
        "video_snapshots": [
            make_daily_snapshot(1, "v59", channel_id="cB"),
            make_daily_snapshot(1, "V58"),
        ],
    }
    missing_ids = [video_id for video_id in video_ids if video_id != "v59"]
    assert_rows_equal(
        ask("plan_backfill_requests", **tables),
        [("cA", 1, 50, ",".join(missing_ids[:50])), ("cA", 2, 2, "v9,v8")],
    )
    uploads = [("cA", "CA", video_id) for video_id in video_ids]
    assert_rows_equal(
        ask("channel_upload_history", **tables),
        [*uploads, ("complete", "COMPLETE", "v59")],
    )


def test_flatten_video_payloads_and_current_video_details(ask):
    edge_case_payload = payload(
        "a",
        "2024-01-20T05:30:00+05:30",
        "P1M",
        "",
        statistics={"viewCount": "", "likeCount": "007"},
    )
    pages = [
        *[page("k", [None, edge_case_payload])] * 2,
        page("k", [payload("a", duration="PT1.9S")], FIRST),
        page("empty", None),
    ]
    pages += [page("later key", [payload("a", "yesterday", "P1W", "3000000000")])]
    common_values = ("a", "Title of a", "cA", "Payload name of cA")
    current_row = (*common_values, at("2024-01-20"), None, 7, None, 0)
    assert_rows_equal(
        ask("flatten_video_payloads", video_pages=pages),
        [
            (at(LAST), 1, None, None, None, None, None, 0, 0, 0, 0),
            (at(LAST), 2, *current_row),
            (at(LAST), 1, *common_values, None, 604_800, 0, 3_000_000_000, 0),
            (at(FIRST), 1, *common_values, at("2024-01-20"), 1, 0, 1, 0),
        ],
    )
    assert_rows_equal(ask("current_video_details", video_pages=pages), [current_row])


def test_current_search_hits(ask):
    result = ask(
        "current_search_hits",
        search_pages=[
            page(
                "cA",
                [
                    make_search_result("a"),
                    make_search_result(None),
                    None,
                    make_search_result("a"),
                ],
            ),
            page("cA", [make_search_result("A")], number=2),
            page("cA", [make_search_result("earlier")], FIRST),
            page("emptied", [make_search_result("b")], SECOND),
            page("emptied", None),
        ],
    )
    assert_rows_equal(result, [("cA", "a"), ("cA", "A")])
