"""Test time series reports over daily video snapshots against hand-computed results."""

from __future__ import annotations

from tests.support import at
from tests.worked import assert_rows_equal, day, make_daily_snapshot, make_view_series

NEW_YEAR = at("2024-01-01 01:00")


def test_daily_video_gains(ask):
    snapshots = [
        *make_view_series("a", {1: 10, 2: 15}, like_count=4),
        make_daily_snapshot(5, "a", 12, comment_count=1, channel_id="cB"),
    ]
    assert_rows_equal(
        ask("daily_video_gains", video_snapshots=snapshots),
        [
            ("a", day(1), "cA", 10, None, None, None, None),
            ("a", day(2), "cA", 15, 1, 5, 0, 0),
            ("a", day(5), "cB", 12, 3, -3, -4, 1),
        ],
    )


def test_channel_daily_totals(ask):
    snapshots = [
        *make_view_series("a", {1: 10}, like_count=1),
        make_daily_snapshot(3, "a", 30, channel_id="cB"),
        make_daily_snapshot(4, "b", 2, channel_id="cB"),
    ]
    assert_rows_equal(
        ask("channel_daily_totals", video_snapshots=snapshots),
        [
            ("cA", day(1), 1, 1, 10, 1, 0),
            ("cA", day(2), 1, 0, 10, 1, 0),
            ("cA", day(3), 0, 0, 0, 0, 0),
            ("cA", day(4), 0, 0, 0, 0, 0),
            ("cB", day(3), 1, 1, 30, 0, 0),
            ("cB", day(4), 2, 1, 32, 0, 0),
        ],
    )


def test_channel_rolling_gains(ask):
    snapshots = make_view_series(
        "a", {1: 100, 2: 110, 8: 111, 9: 108, 16: 128, 29: 133, 30: 133}
    )
    assert_rows_equal(
        ask("channel_rolling_gains", video_snapshots=snapshots),
        [
            ("cA", day(1), 0, 0, 0, 0, None),
            ("cA", day(2), 10, 10, 10, 0, None),
            ("cA", day(8), 1, 11, 11, 0, None),
            ("cA", day(9), -3, -2, 8, 10, -0.2),
            ("cA", day(16), 20, 20, 28, -2, None),
            ("cA", day(29), 5, 5, 33, 20, 0.25),
            ("cA", day(30), 0, 5, 23, 0, None),
        ],
    )


def test_trending_videos(ask):
    tied_ids = [f"v{n:02}" for n in range(21)]
    snapshots = [
        row for video_id in tied_ids for row in make_view_series(video_id, {1: 0, 2: 5})
    ]
    snapshots += [
        make_daily_snapshot(3, "v20", 9),
        make_daily_snapshot(3, "v01", 6),
        make_daily_snapshot(3, "v02", 5),
        *make_view_series("skipped a day", {1: 0, 3: 99}),
    ]
    expected_rankings = [
        (2, rank, video_id, 5, None)
        for rank, video_id in enumerate(tied_ids[:20], start=1)
    ]
    expected_rankings += [(3, 1, "v20", 4, None), (3, 2, "v01", 1, 2)]
    assert_rows_equal(
        ask("trending_videos", video_snapshots=snapshots),
        [
            (day(day_of_month), rank, video_id, "cA", f"Title of {video_id}", *rest)
            for day_of_month, rank, video_id, *rest in expected_rankings
        ],
    )


def test_view_spikes(ask):
    snapshots = [
        *make_view_series("three times", {1: 0, 2: 10, 3: 50, 4: 110, 5: 190, 6: 340}),
        *make_view_series("one short", {1: 0, 2: 50, 3: 100, 4: 150, 5: 299}),
        *make_view_series(
            "a hundred", {1: 0, 2: 1, 3: 2, 4: 3, 8: 50, 9: 150, 10: 900}
        ),
        *make_view_series("two days", {1: 0, 2: 1, 3: 2, 4: 900}),
        *make_view_series("ninety-nine", {1: 0, 2: 1, 3: 2, 4: 3, 5: 102}),
    ]
    assert_rows_equal(
        ask("view_spikes", video_snapshots=snapshots),
        [
            ("three times", day(6), "cA", 150, 50.0, 4),
            ("a hundred", day(9), "cA", 100, 1.0, 3),
            ("a hundred", day(10), "cA", 750, 1.0, 3),
        ],
    )


def test_weekly_cohort_gains(ask):
    snapshots = [
        *make_view_series("a", {1: 0, 2: 4, 7: 10, 8: 7}, published_at=NEW_YEAR),
        *make_view_series(
            "b", {5: 0, 6: 50, 7: 55}, published_at=at("2024-01-07 23:59")
        ),
        make_daily_snapshot(3, "unobserved", published_at=NEW_YEAR),
        make_daily_snapshot(9, "next week", published_at=at("2024-01-08")),
    ]
    assert_rows_equal(
        ask("weekly_cohort_gains", video_snapshots=snapshots),
        [(day(1), 0, 3, 2, 15, 7.5), (day(1), 1, 3, 1, -3, -3.0)],
    )


def test_views_at_age(ask):
    snapshots = [
        *make_view_series("a", {2: 10, 7: 100, 11: 200}, published_at=NEW_YEAR),
        *make_view_series(
            "late start", {15: 0, 16: 48}, published_at=at("2024-01-01 01:30")
        ),
    ]
    assert_rows_equal(
        ask("views_at_age", video_snapshots=snapshots),
        [
            ("a", 1, "cA", 10.0, 0.0),
            ("a", 7, "cA", 125.0, 96.0),
            ("late start", 14, "cA", 1.0, 24.0),
        ],
    )


def test_time_to_view_milestones(ask):
    snapshots = [
        *make_view_series(
            "a", {1: 999, 3: 1000, 4: 5, 6: 100_000}, published_at=NEW_YEAR
        )
    ]
    snapshots += [make_daily_snapshot(19, "b", 9999), make_daily_snapshot(1, "c", 1)]
    assert_rows_equal(
        ask("time_to_view_milestones", video_snapshots=snapshots),
        [
            ("a", 1000, "cA", day(3), 2, day(1)),
            ("a", 10_000, "cA", day(6), 5, day(4)),
            ("a", 100_000, "cA", day(6), 5, day(4)),
            ("b", 1000, "cA", day(19), -1, None),
        ],
    )


def test_video_attribute_history(ask):
    snapshots = [
        *make_view_series("a", {1: 0, 4: 0}, video_title="T"),
        make_daily_snapshot(5, "a", video_title="t"),
        make_daily_snapshot(6, "a", video_title="T"),
        make_daily_snapshot(8, "a", video_title="T", playlist_name=""),
    ]
    assert_rows_equal(
        ask("video_attribute_history", video_snapshots=snapshots),
        [
            ("a", 1, "T", "Channel A", None, None, day(1), day(5), 2),
            ("a", 2, "t", "Channel A", None, None, day(5), day(6), 1),
            ("a", 3, "T", "Channel A", None, None, day(6), day(8), 1),
            ("a", 4, "T", "Channel A", None, "", day(8), None, 1),
        ],
    )


def test_title_change_effect(ask):
    snapshots = [
        *make_view_series("a", {1: 10, 4: 40, 7: 65, 9: 55}, video_title="T"),
        make_daily_snapshot(6, "a", 60, video_title="T "),
    ]
    assert_rows_equal(
        ask("title_change_effect", video_snapshots=snapshots),
        [("a", day(6), "T", "T ", 30, -5), ("a", day(7), "T ", "T", None, None)],
    )


def test_fit_view_growth(ask):
    quadratic_views = {1 + age: 3 * age**2 for age in (1, 2, 3, 10, 28)}
    snapshots = [
        *make_view_series(
            "a", quadratic_views | {1: 77, 6: 0, 30: 1}, published_at=NEW_YEAR
        ),
        *make_view_series(
            "four points", {2: 1, 3: 2, 4: 3, 5: 4}, published_at=NEW_YEAR
        ),
        *make_view_series(
            "flat", dict.fromkeys(quadratic_views, 8), published_at=NEW_YEAR
        ),
    ]
    assert_rows_equal(
        ask("fit_view_growth", video_snapshots=snapshots),
        [("a", 5, 2.0, 3.0, 24_300.0, 1.0)],
    )


def test_snapshot_table_audit(ask):
    snapshots = [
        make_daily_snapshot(1, "a"),
        make_daily_snapshot(1, "a"),
        make_daily_snapshot(3, "a"),
        make_daily_snapshot(3, "a", playlist_id="p"),
        make_daily_snapshot(3, "A", channel_id="cB"),
    ]
    assert_rows_equal(
        ask("snapshot_table_audit", video_snapshots=snapshots),
        [
            (day(1), 2, 1, 1, 1, 0, 1, 2),
            (day(2), 0, 0, 0, 0, 0, 0, 0),
            (day(3), 3, 2, 2, 1, 1, 1, 2),
        ],
    )


def test_snapshot_gaps(ask):
    snapshots = [
        *make_view_series("a", {2: 0, 3: 0, 6: 0, 27: 0, 30: 0}, published_at=NEW_YEAR),
        make_daily_snapshot(26, "young"),
        make_daily_snapshot(5, "old", published_at=at("2020-01-01")),
    ]
    assert_rows_equal(
        ask("snapshot_gaps", video_snapshots=snapshots),
        [
            ("a", day(4), day(5), "cA", 2, True),
            ("a", day(7), day(26), "cA", 20, True),
            ("a", day(28), day(28), "cA", 1, True),
            ("young", day(27), day(29), "cA", 3, False),
        ],
    )


def test_counter_regressions(ask):
    snapshots = [
        *make_view_series("a", {1: 10, 2: 10, 3: 7}, like_count=2),
        make_daily_snapshot(4, "a", 9, channel_id="cB"),
    ]
    assert_rows_equal(
        ask("counter_regressions", video_snapshots=snapshots),
        [
            ("a", day(3), "view_count", "cA", 7, 10, day(1), 3),
            ("a", day(4), "view_count", "cB", 9, 10, day(1), 1),
            ("a", day(4), "like_count", "cB", 0, 2, day(1), 2),
        ],
    )


def test_merge_change_report(ask):
    snapshots = [
        *make_view_series("same", {1: 5}),
        make_daily_snapshot(1, "stale", 5),
        make_daily_snapshot(1, "changed", 5, playlist_id="p"),
    ]
    staged_rows = [
        *make_view_series("same", {1: 5}),
        make_daily_snapshot(
            1, "stale", 3, data_capture_timestamp_utc=at("2024-01-01 00:59")
        ),
        make_daily_snapshot(1, "changed", 5, video_title="Other"),
        make_daily_snapshot(2, "changed"),
        make_daily_snapshot(1, "invalid", channel_id=None),
    ]
    assert_rows_equal(
        ask(
            "merge_change_report",
            video_snapshots=snapshots,
            snapshot_stage=[row | {"batch_no": 1} for row in staged_rows],
        ),
        [
            ("same", day(1), 3, "unchanged", "", 0),
            ("stale", day(1), 1, "stale", "view_count,data_capture_timestamp_utc", -2),
            ("changed", day(1), 1, "update", "video_title,playlist_id", 0),
            ("changed", day(2), 0, "insert", "", None),
        ],
    )
