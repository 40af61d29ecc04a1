"""Compare sketch estimates with exact counts, using inputs large enough to trigger approximation."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, make_df, rows, snapshot, write_dataset
from vidmetrics.operators.snapshots import union_batches
from vidmetrics.reports import queries, sketches
from vidmetrics.schemas import SNAPSHOT_SCHEMA

FIRST_DAY = date(2024, 1, 28)
# Day offset from FIRST_DAY -> video IDs captured that day. Includes a gap of more than a week between runs.
VIDEO_RANGES_BY_DAY = {
    0: range(0, 40_000),
    1: range(20_000, 70_000),
    11: range(69_990, 70_010),
}


def channel_of(video: int) -> str:
    return "ALL" if video < 60_000 else str(video // 1000)


@pytest.fixture(scope="module")
def captures(spark):
    daily_dfs = [
        spark.range(videos.start, videos.stop).withColumn(
            "data_capture_date", F.lit(FIRST_DAY + timedelta(day))
        )
        for day, videos in VIDEO_RANGES_BY_DAY.items()
    ]
    return union_batches(*daily_dfs).selectExpr(
        "string(id) AS video_id",
        "if(id < 60000, 'ALL', string(id div 1000)) AS channel_id",
        "data_capture_date",
    )


def assert_estimate_close(estimate, values):
    assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=3)


def test_captured_video_estimates_at_all_rollup_levels(captures):
    videos_by_group = {}
    for day, videos in VIDEO_RANGES_BY_DAY.items():
        month = f"{FIRST_DAY + timedelta(day):%Y-%m}"
        for video in videos:
            for key in [
                ("channel_month", channel_of(video), month),
                ("channel", channel_of(video), "ALL"),
                ("total", "ALL", "ALL"),
            ]:
                videos_by_group.setdefault(key, []).append(video)

    result = rows(sketches.captured_videos(captures))

    assert len(result) == len(videos_by_group)
    for row in result:
        videos = videos_by_group[row["level"], row["channel_id"], row["capture_month"]]
        assert row["row_count"] == len(videos)
        assert_estimate_close(row["approx_videos"], videos)
    estimate_cols = ("level", "channel_id", "capture_month", "approx_videos")
    assert collect_multiset(
        sketches.captured_videos(captures.union(captures).repartition(5)),
        *estimate_cols,
    ) == collect_multiset(result, *estimate_cols)


def test_rolling_window_estimates_from_daily_summaries(captures):
    result = rows(
        sketches.estimate_rolling_activity(sketches.daily_summaries(captures))
    )

    assert len(result) == 12 * 2
    for row in result:
        end_day = (row["end_date"] - FIRST_DAY).days
        videos = [
            video
            for day in VIDEO_RANGES_BY_DAY
            if 0 <= end_day - day < row["window_days"]
            for video in VIDEO_RANGES_BY_DAY[day]
        ]
        assert row["row_count"] == len(videos)
        assert_estimate_close(row["approx_videos"], videos)
        assert_estimate_close(row["approx_channels"], map(channel_of, videos))


def test_view_percentiles_are_observed_values_within_rank_tolerance(spark):
    rng = Random(1)
    views_by_age = {
        0: [5_000_000_000],
        28: [int(rng.lognormvariate(5, 3)) for _ in range(20_000)],
        29: [1],
        -1: [1],
    }
    snapshot_rows = [
        snapshot(f"v{i}", str(date(2024, 1, 20) + timedelta(age)), view_count=count)
        for age, counts in views_by_age.items()
        for i, count in enumerate(counts)
    ]

    result = rows(
        sketches.estimate_view_percentiles(
            make_df(spark, snapshot_rows + snapshot_rows[:500], SNAPSHOT_SCHEMA)
        )
    )

    assert sorted(row["age_days"] for row in result) == [0, 28]
    for row in result:
        counts = views_by_age[row["age_days"]]
        assert row["videos"] == len(counts)
        for percentile in sketches.VIEW_PERCENTILES:
            estimate = row[f"p{percentile}_views"]
            assert estimate in counts
            assert (
                sum(count <= estimate for count in counts)
                >= (percentile / 100 - 0.005) * len(counts) - 1
            )
            assert (
                sum(count < estimate for count in counts)
                <= (percentile / 100 + 0.005) * len(counts) + 1
            )


@pytest.mark.parametrize(
    "most_tracked",
    [sketches.MOST_TRACKED_ITEMS, 5000],
    ids=["one sketch", "ten sketches"],
)
def test_finds_frequent_words_in_long_tail_distribution(
    spark, monkeypatch, most_tracked
):
    monkeypatch.setattr(sketches, "MOST_TRACKED_ITEMS", most_tracked)
    rng = Random(2)
    seeded_counts = {
        "everywhere": 10_000,
        "видео": 2_500,
        "borderline": 100,
        "open": 90,
        "rare": 79,
    }
    titles = [
        [word for word, count in seeded_counts.items() if i < count]
        + ["".join(rng.choices("abcdefghij", k=7)) for _ in range(8)]
        for i in range(10_000)
    ]
    snapshot_rows = [
        snapshot(f"v{i}", video_title=f"{' '.join(title)} 7{title[0].upper()}!")
        for i, title in enumerate(titles)
    ]
    exact_counts = Counter(word for title in titles for word in set(title))

    estimates = dict(
        collect_multiset(
            sketches.find_frequent_words(
                make_df(spark, snapshot_rows, SNAPSHOT_SCHEMA)
            ),
            "word",
            "approx_videos",
        ).elements()
    )

    assert set(estimates) - {"open"} == {"everywhere", "видео", "borderline"}
    assert all(
        abs(estimate - exact_counts[word]) <= 0.002 * len(titles)
        for word, estimate in estimates.items()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_videos_captured,
        queries.approx_rolling_active_videos,
        queries.approx_view_bands_by_age,
        queries.approx_frequent_title_words,
    ],
)
def test_empty_table_returns_no_estimates(spark, tmp_path, query):
    assert rows(query(spark, write_dataset(tmp_path, {}))) == []
