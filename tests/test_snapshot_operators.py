from __future__ import annotations

from datetime import date
from itertools import permutations

from pyspark.sql import functions as F

from tests.support import at, collect_multiset, make_df, rows, snapshot
from vidmetrics.operators import snapshots
from vidmetrics.operators.channels import (
    compute_high_water_marks,
    filter_since_cutoff,
    with_cutoffs,
)
from vidmetrics.operators.series import get_daily_rows_with_age
from vidmetrics.schemas import SNAPSHOT_SCHEMA, TEXT, build_struct_type


def test_latest_per_video_applies_each_tie_breaker(spark):
    tie_break_cases = {
        "later": ({"captured": "2024-01-29 02:00"}, {"view_count": 9}),
        "views": ({"view_count": 2}, {"view_count": 1, "like_count": 9}),
        "likes": ({"like_count": 2}, {"like_count": 1, "comment_count": 9}),
        "comments": ({"comment_count": 1, "video_title": "z"}, {"video_title": "a"}),
        "code points": ({"video_title": "～"}, {"video_title": "\U0001f3ac"}),
        "nulls last": (
            {"playlist_id": "z"},
            {"playlist_id": None, "playlist_name": "a"},
        ),
        "last column": ({"video_duration_seconds": 1}, {"video_duration_seconds": 2}),
    }
    winners = [
        snapshot(video_id, **winner)
        for video_id, (winner, _) in tie_break_cases.items()
    ]
    losers = [
        snapshot(video_id, **loser) for video_id, (_, loser) in tie_break_cases.items()
    ]
    for input_rows in (winners + losers + winners, losers + winners):
        assert collect_multiset(
            snapshots.get_latest_per_video(make_df(spark, input_rows, SNAPSHOT_SCHEMA))
        ) == collect_multiset(winners)


def test_title_breaks_ties_across_capture_dates_when_selecting_publish_time(spark):
    def make_tied_rows(video_id, winning_day):
        return [
            snapshot(
                video_id,
                data_capture_date=date(2024, 1, day),
                video_title="a" if day == winning_day else "b",
                published_at=at(f"2024-01-{day - 10}"),
            )
            for day in (28, 29)
        ]

    daily_df = get_daily_rows_with_age(
        make_df(
            spark, make_tied_rows("x", 28) + make_tied_rows("y", 29), SNAPSHOT_SCHEMA
        )
    )

    assert sorted(collect_multiset(daily_df, "video_id", "age_days")) == [
        ("x", 10),
        ("x", 11),
        ("y", 9),
        ("y", 10),
    ]


def test_upsert_overwrites_all_matching_rows_even_with_nulls_and_older_timestamp(spark):
    existing_rows = [
        snapshot("a", "2024-01-29 09:00", playlist_id="p"),
        snapshot("a"),
        snapshot("b"),
        snapshot("b"),
    ]
    update = snapshot("a", "2024-01-29 00:00", view_count=5)
    insert = snapshot("A")
    batch_df = make_df(spark, [update, insert], SNAPSHOT_SCHEMA)

    upserted_df = snapshots.upsert(
        make_df(spark, existing_rows, SNAPSHOT_SCHEMA), batch_df
    )

    assert collect_multiset(upserted_df) == collect_multiset(
        [update, update, insert, snapshot("b"), snapshot("b")]
    )
    assert collect_multiset(
        snapshots.upsert(upserted_df, batch_df)
    ) == collect_multiset(upserted_df)


def test_upsert_newest_is_independent_of_batch_order(spark):
    early = snapshot("a", "2024-01-29 00:00")
    late = snapshot("a", "2024-01-29 09:00")
    for batches in permutations([early, late]):
        target_df = make_df(
            spark,
            [snapshot("a"), snapshot("a"), snapshot("b"), snapshot("b")],
            SNAPSHOT_SCHEMA,
        )
        for row in batches:
            target_df = snapshots.upsert_newest(
                target_df, make_df(spark, [row], SNAPSHOT_SCHEMA)
            )
        assert collect_multiset(target_df) == collect_multiset(
            [late, snapshot("b"), snapshot("b")]
        )


def test_reject_reason_lists_null_columns(spark):
    batch_df = make_df(
        spark,
        [snapshot("fine", video_title=""), snapshot(None, view_count=None)],
        SNAPSHOT_SCHEMA,
    )
    assert [row["reason"] for row in rows(snapshots.rejects(batch_df))] == [
        "missing or malformed: video_id, view_count"
    ]


def test_cutoff_is_high_water_mark_or_one_day_before_run_truncated_to_seconds(spark):
    channels_df = make_df(
        spark,
        [{"channel_id": "cA"}, {"channel_id": "new"}],
        build_struct_type(channel_id=TEXT),
    )
    high_water_marks_df = compute_high_water_marks(
        make_df(
            spark,
            [snapshot("a"), snapshot("b", published_at=at("2020-01-01"))],
            SNAPSHOT_SCHEMA,
        )
    )

    cutoffs_df = with_cutoffs(
        channels_df, high_water_marks_df, at("2024-01-30 12:00:00.9")
    )

    assert set(collect_multiset(cutoffs_df, "channel_id", "cutoff")) == {
        ("cA", at("2024-01-20")),
        ("new", at("2024-01-29 12:00")),
    }


def test_cutoff_filter_is_inclusive_by_default(spark):
    videos_df = make_df(
        spark,
        [snapshot("at the mark"), snapshot("undated", published_at=None)],
        SNAPSHOT_SCHEMA,
    )
    videos_df = videos_df.withColumn("cutoff", F.lit(at("2024-01-20")))
    assert (
        filter_since_cutoff(videos_df).count(),
        filter_since_cutoff(videos_df, inclusive=False).count(),
    ) == (1, 0)
