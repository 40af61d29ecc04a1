"""Test streaming jobs with late data and batch replay. The named query tests cover results on full datasets."""

from __future__ import annotations

import json
from functools import partial
from itertools import count

import pytest

from tests.support import (
    at,
    collect_multiset,
    list_data_files,
    make_playlist_item,
    make_df,
    make_search_result,
    page,
    payload,
    rows,
    measure_rows_scanned,
    snapshot,
)
from vidmetrics.operators.channels import compute_high_water_marks
from vidmetrics.plans.loads import merge_rows
from vidmetrics.schemas import (
    API_CALL_SCHEMA,
    PLAYLIST_ITEMS,
    SEARCH,
    SNAPSHOT_SCHEMA,
    VIDEOS,
)
from vidmetrics.sinks.runs import STORED_BATCHES_DIR, open_run
from vidmetrics.sinks.tables import SnapshotTable
from vidmetrics.sources.pages import get_endpoint_dir, land_pages
from vidmetrics.streaming import calls, snapshots, videos


class StreamingHarness:
    """Manage the landing, table and checkpoint directories of a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = folder / "landing"
        self.table = folder / "table"
        self.progress = folder / "progress"
        self.landing.mkdir()
        self._file_numbers = count()

    def land_pages(self, endpoint, *pages):
        land_pages(
            make_df(self.spark, list(pages), endpoint.page),
            get_endpoint_dir(str(self.landing), endpoint),
        )

    def land_rows(self, schema, *records):
        make_df(self.spark, list(records), schema).write.mode("append").parquet(
            str(self.landing)
        )

    def land_lines(self, *records):
        lines = [
            json.dumps(record, default=lambda value: value.isoformat())
            for record in records
        ]
        (self.landing / f"{next(self._file_numbers)}.jsonl").write_text(
            "\n".join(lines)
        )

    def run(self, job):
        return job(self.spark, str(self.landing), str(self.table), str(self.progress))

    def run_with_replay(self, job):
        """Run the job, delete the last checkpoint commit to simulate a crash, and rerun to replay that batch."""
        self.run(job)
        last_batch_id = max(
            int(commit.name) for commit in (self.progress / "commits").glob("[0-9]*")
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (self.progress / "commits" / name).unlink(missing_ok=True)
        return self.run(job)

    def quarantined(self):
        return rows(
            self.spark.read.parquet(*map(str, self.table.glob("**/_quarantine/*")))
        )


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def make_api_call(call_id, called_at, status=500, key="k"):
    return {
        "call_id": call_id,
        "endpoint": "search",
        "request_key": key,
        "called_at": at(called_at),
        "http_status": status,
    }


def test_late_page_does_not_overwrite_newer_snapshot(spark, site):
    SnapshotTable(spark, str(site.table)).append(
        make_df(spark, [snapshot("a", playlist_id="p")] * 2, SNAPSHOT_SCHEMA)
    )
    site.land_pages(VIDEOS, page("a", [payload("a", views="20")], "2024-01-29 10:00"))
    site.run(snapshots.upsert_video_pages)
    site.land_pages(
        VIDEOS,
        page(
            "a,b,c",
            [payload("a", views="99"), payload("b"), payload("c", views="?")],
            "2024-01-29 09:00",
        ),
    )

    result_df = site.run_with_replay(snapshots.upsert_video_pages)

    assert collect_multiset(result_df, "video_id", "playlist_id", "view_count") == {
        ("a", "p", 20): 1,
        ("b", None, 1): 1,
    }
    assert [row["video_id"] for row in site.quarantined()] == ["c"]


@pytest.mark.parametrize("restart", [False, True])
def test_preserves_playlist_written_by_another_job_between_batches(
    spark, site, monkeypatch, restart
):
    table = SnapshotTable(spark, str(site.table))
    run_stream = snapshots.run_stream
    site.land_pages(VIDEOS, page("other", [payload("other")]))

    def upsert_videos_and_land_later_pages():
        snapshot_rows = [
            snapshot("a", playlist_id="p1"),
            snapshot("old", "2023-01-01", playlist_id="p2"),
        ]
        table.upsert(make_df(spark, snapshot_rows, SNAPSHOT_SCHEMA))
        site.land_pages(VIDEOS, page("a,old", [payload("a"), payload("old")]))

    def run_two_batches_without_job_restart(*args):
        run_stream(*args)
        upsert_videos_and_land_later_pages()
        run_stream(*args)

    if restart:
        site.run(snapshots.upsert_video_pages)
        upsert_videos_and_land_later_pages()
    else:
        monkeypatch.setattr(
            snapshots, "run_stream", run_two_batches_without_job_restart
        )
    streamed_df = site.run(snapshots.upsert_video_pages).filter(
        "data_capture_date = '2024-01-30'"
    )

    assert set(collect_multiset(streamed_df, "video_id", "playlist_id")) == {
        ("other", None),
        ("a", "p1"),
        ("old", "p2"),
    }


def test_batch_with_new_video_avoids_full_table_scan(spark, site):
    history = [
        snapshot(f"v{i}", f"2023-12-{day:02}")
        for i in range(200)
        for day in range(1, 6)
    ]
    table = SnapshotTable(spark, str(site.table))
    table.append(make_df(spark, history, SNAPSHOT_SCHEMA))
    table.video_index()
    site.land_pages(VIDEOS, page("v1 new", [payload("v1 new")]))

    assert (
        measure_rows_scanned(spark, lambda: site.run(snapshots.upsert_video_pages)) < 5
    )
    assert table.row_count() == len(history) + 1


def test_batch_limits_partition_scans_and_preserves_unrelated_duplicates_and_null_ids(
    spark, site
):
    unrelated_rows = [snapshot(f"v{i}") for i in range(200)] + [
        snapshot("twice"),
        snapshot(None),
    ] * 2
    table = SnapshotTable(spark, str(site.table))
    table.append(make_df(spark, unrelated_rows + [snapshot("a")] * 2, SNAPSHOT_SCHEMA))
    table.video_index()
    site.land_pages(
        VIDEOS,
        page("a", [payload("a", views="20")] * 2 + [payload(None)], "2024-01-29 10:00"),
    )

    # Expect three scans: one to look up playlists, one to find the rows to merge, and one to copy the rest.
    assert measure_rows_scanned(
        spark, lambda: site.run(snapshots.upsert_video_pages)
    ) < 3.5 * len(unrelated_rows)
    assert collect_multiset(
        table.read().filter("video_id IS DISTINCT FROM 'a'")
    ) == collect_multiset(unrelated_rows)
    assert collect_multiset(table.read().filter("video_id = 'a'"), "view_count") == {
        (20,): 1
    }


def test_totals_of_unaffected_channels_are_not_rewritten(site):
    site.land_lines(
        snapshot("quiet", "2023-06-01", channel_id="cQ"),
        snapshot("a", "2024-01-10", view_count=5),
    )
    site.run(snapshots.track_channel_totals)
    files_before = list_data_files(site.table / "totals")
    site.land_lines(snapshot("a", channel_id="cB", view_count=8))

    assert set(
        collect_multiset(
            site.run(snapshots.track_channel_totals), "channel_id", "views"
        )
    ) == {("cQ", 0), ("cB", 8)}
    assert {
        name.split("/")[0]
        for name in files_before & list_data_files(site.table / "totals")
    } == {"period=2023-05-29"}


def test_totals_are_reassigned_when_video_changes_channel(site):
    assert rows(site.run(snapshots.track_channel_totals)) == []
    site.land_lines(
        snapshot("a", "2024-01-10", view_count=5),
        snapshot("b", "2024-01-02", view_count=1),
    )
    assert list(
        collect_multiset(
            site.run(snapshots.track_channel_totals), "channel_id", "views"
        )
    ) == [("cA", 6)]
    site.land_lines(
        snapshot("a", channel_id="cB", view_count=8),
        snapshot("b", "2024-01-01", view_count=70),
        "unsound",
    )

    totals_df = site.run_with_replay(snapshots.track_channel_totals)

    assert set(
        collect_multiset(totals_df, "channel_id", "videos", "views", "last_captured_at")
    ) == {
        ("cA", 1, 1, at("2024-01-02")),
        ("cB", 1, 8, at("2024-01-29 01:00")),
    }
    assert [row["raw_line"] for row in site.quarantined()] == ['"unsound"']


def test_high_water_marks_are_monotonic_and_replay_is_idempotent(site):
    site.land_rows(SNAPSHOT_SCHEMA, snapshot("a"), snapshot("a"))
    site.run(snapshots.track_high_water_marks)
    site.land_rows(
        SNAPSHOT_SCHEMA, snapshot("old", "2023-11-01", published_at=at("2020-01-01"))
    )

    high_water_marks_df = site.run_with_replay(snapshots.track_high_water_marks)

    assert list(
        collect_multiset(
            high_water_marks_df, "high_water_mark", "last_captured_at", "rows_seen"
        ).elements()
    ) == [(at("2024-01-20"), at("2024-01-29 01:00"), 3)]


def test_high_water_marks_track_only_merged_batches(spark, site, tmp_path):
    history = SnapshotTable(spark, str(tmp_path / "history"))
    site.landing = tmp_path / "history" / STORED_BATCHES_DIR
    with open_run(history, "never merged") as run:
        run.stage(
            make_df(
                spark,
                [snapshot("lost", published_at=at("2024-01-29"))],
                SNAPSHOT_SCHEMA,
            )
        )
    for published in ("2024-01-21", "2024-01-22"):
        merge_rows(
            history,
            make_df(
                spark,
                [snapshot(published, published_at=at(published))],
                SNAPSHOT_SCHEMA,
            ),
            published,
        )
        high_water_marks_df = site.run(snapshots.track_high_water_marks)
    assert rows(high_water_marks_df) == rows(compute_high_water_marks(history.read()))


def test_late_discovery_updates_first_seen_without_duplicating_queue_row(spark, site):
    job = partial(
        videos.discover_videos,
        snapshots=make_df(spark, [snapshot("stored")], SNAPSHOT_SCHEMA),
    )
    site.land_pages(
        SEARCH,
        page(
            "cA",
            [
                make_search_result("new"),
                make_search_result("stored"),
                make_search_result(None),
            ],
        ),
    )
    site.run(job)
    site.land_pages(
        PLAYLIST_ITEMS, page("p", [make_playlist_item("new")], "2024-01-01")
    )

    assert rows(site.run_with_replay(job)) == [
        {
            "video_id": "new",
            "first_seen_at": at("2024-01-01"),
            "first_seen_in": "p",
            "in_search": True,
            "in_playlist": True,
        }
    ]


def test_late_video_details_match_search_result_within_join_window_across_midnight(
    site,
):
    site.land_pages(
        SEARCH,
        page(
            "cA",
            [make_search_result("in time"), make_search_result("too late")],
            "2024-01-28 23:30",
        ),
    )
    assert set(collect_multiset(site.run(videos.match_searches), "wait_seconds")) == {
        (None,)
    }
    site.land_pages(
        VIDEOS,
        page("x", [payload("in time")], "2024-01-29 00:30"),
        page("y", [payload("too late")], "2024-01-29 00:30:00.000001"),
    )

    matches_df = site.run_with_replay(videos.match_searches)

    assert collect_multiset(matches_df, "video_id", "wait_seconds") == {
        ("in time", 3600.0): 1,
        ("too late", None): 1,
    }


def test_view_velocity_uses_late_observation_as_previous_value(site):
    site.land_pages(
        VIDEOS,
        page("a", [payload("a", views="100")]),
        page("a", [payload("a", views="1")], "2024-01-01"),
    )
    site.run(videos.track_view_velocity)
    site.land_pages(
        VIDEOS,
        page(
            "a",
            [payload("a", views="40"), payload("a", views="30")],
            "2024-01-30 09:30",
        ),
    )

    velocity_df = site.run_with_replay(videos.track_view_velocity)

    assert collect_multiset(
        velocity_df, "view_count", "previous_view_count", "views_per_hour"
    ) == {(100, 40, 40.0): 1}


def test_fetch_health_deduplicates_late_calls_and_rewrites_only_affected_partition(
    site,
):
    site.land_rows(
        API_CALL_SCHEMA,
        make_api_call(1, "2024-01-01 10:10"),
        make_api_call(2, "2024-01-30 10:00"),
    )
    site.run(calls.track_fetch_health)
    files_before = list_data_files(site.table)
    site.land_rows(
        API_CALL_SCHEMA,
        make_api_call(1, "2024-01-01 10:10"),
        make_api_call(3, "2024-01-01 10:50", status=None),
    )

    health_df = site.run_with_replay(calls.track_fetch_health)

    assert set(collect_multiset(health_df, "hour_start", "calls")) == {
        (at("2024-01-01 10:00"), 2),
        (at("2024-01-30 10:00"), 1),
    }
    assert {
        name.split("/")[0] for name in files_before & list_data_files(site.table)
    } == {"period=2024-01-30"}


def test_late_failure_merges_two_bursts_across_midnight(site):
    site.land_rows(
        API_CALL_SCHEMA,
        make_api_call(1, "2024-01-28 23:59:30"),
        make_api_call(2, "2024-01-29 00:01:30", key="other"),
        make_api_call(3, "2024-01-28 08:00"),
    )
    assert site.run(calls.track_failure_bursts).count() == 3
    site.land_rows(API_CALL_SCHEMA, make_api_call(4, "2024-01-29 00:00:30"))
    site.run(calls.track_failure_bursts)
    site.land_rows(
        API_CALL_SCHEMA,
        make_api_call(5, "2024-01-29 00:02:30"),
        make_api_call(6, "2024-01-29 00:03:30.000001"),
    )

    bursts_df = site.run_with_replay(calls.track_failure_bursts)

    assert sorted(
        collect_multiset(
            bursts_df, "started_at", "ended_at", "failed_calls", "request_keys"
        ).elements()
    ) == [
        (at("2024-01-28 08:00"), at("2024-01-28 08:00"), 1, 1),
        (at("2024-01-28 23:59:30"), at("2024-01-29 00:02:30"), 4, 2),
        (at("2024-01-29 00:03:30.000001"), at("2024-01-29 00:03:30.000001"), 1, 1),
    ]
