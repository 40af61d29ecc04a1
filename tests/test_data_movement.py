"""Tests for shuffle, checkpoint and write volume. Rows contain long strings so that unnecessary shuffles are measurable."""

from __future__ import annotations

import random

import pytest

from tests.support import (
    Stop,
    at,
    collect_multiset,
    measure_checkpoint_bytes,
    measure_shuffle_bytes,
    measure_output_bytes,
    make_channel,
    list_data_files,
    make_playlist_item,
    make_df,
    page,
    payload,
    snapshot,
    write_dataset,
)
from vidmetrics.catalog import NAMED_QUERIES
from vidmetrics.files import Location
from vidmetrics.operators import joins, listings
from vidmetrics.operators.listings import get_current_payloads
from vidmetrics.operators.snapshots import (
    dedupe_daily,
    dedupe_stored,
    get_latest_per_video,
    get_latest_stored,
    upsert_newest,
)
from vidmetrics.operators.videos import lookup_videos
from vidmetrics.plans.daily import catch_up
from vidmetrics.plans.harvest import Source, fetch_video_details
from vidmetrics.plans.recovery import recover_table
from vidmetrics.plans.refresh import refresh
from vidmetrics.schemas import (
    API_CALL_SCHEMA,
    PLAYLISTS,
    SNAPSHOT_SCHEMA,
    TABLE_SCHEMAS,
    VIDEOS,
)
from vidmetrics.sinks.exports import export_json
from vidmetrics.sinks.page_tables import PageTables
from vidmetrics.sinks.runs import open_run
from vidmetrics.sinks.tables import SnapshotTable, create_working_copy
from vidmetrics.sources import crawl
from vidmetrics.sources.dataset import DEFAULT_RUN_TIME, Dataset
from vidmetrics.sources.fetch import fetch_pages, build_initial_cursors, build_listings
from vidmetrics.sources.pages import Pages
from vidmetrics.sources.services import RunReplayService, ReplayService

TEXT_BYTES = 4000


def make_incompressible_text(seed) -> str:
    """Return a long, seeded random string that shuffle compression cannot shrink."""
    return random.Random(str(seed)).randbytes(TEXT_BYTES // 2).hex()


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session with size-based broadcast joins disabled, as if every table were too large to broadcast."""
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_playlist_call_log(spark, num_calls):
    base_call = {
        "endpoint": PLAYLISTS.name,
        "called_at": at("2024-01-30"),
        "http_status": 200,
    }
    bodies = [
        f'{{"items": [{{"id": "{make_incompressible_text(i)}"}}]}}'
        for i in range(num_calls)
    ]
    calls = [
        base_call | {"call_id": n, "request_key": f"c{n}", "response_body": body}
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, calls, API_CALL_SCHEMA)


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_prefilter_has_no_false_negatives_and_loses_no_rows_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(600).selectExpr("nullif(id % 300, 7) AS id")
    keys_df = spark.range(20).selectExpr("int(nullif(id, 7)) AS id")
    candidates = collect_multiset(joins.prefilter_by_keys(df, keys_df))
    excluded = collect_multiset(joins.prefilter_by_keys(df, keys_df, "left_anti"))
    assert candidates + excluded == collect_multiset(df) and not set(candidates) & set(
        excluded
    )
    assert (
        set(candidates) > set(collect_multiset(keys_df))
        if words == 1
        else set(candidates) == set(collect_multiset(keys_df))
    )


def test_replay_shuffles_only_matching_call_log_rows(cluster):
    calls_df = make_playlist_call_log(cluster, 200)
    cursors_df = build_initial_cursors(
        build_listings(calls_df.filter("call_id < 3"), PLAYLISTS, "request_key")
    )
    assert (
        measure_shuffle_bytes(
            cluster, lambda: ReplayService(calls_df).follow(cursors_df).collect()
        )
        < 50 * TEXT_BYTES
    )


def test_crawl_caps_pass_count_by_increasing_pass_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(crawl, "MOST_SHARES", 2)
    calls_df = make_playlist_call_log(spark, 12)
    crawler = crawl.Crawl(spark, f"{tmp_path}/progress", at("2024-01-30"))
    listings_df = build_listings(calls_df, PLAYLISTS, "request_key")
    assert crawler.run(
        ReplayService(calls_df),
        f"{tmp_path}/landing",
        listings_df,
        most_passes=2,
        listings_per_pass=1,
    )
    assert collect_multiset(crawler.outcomes(), "state") == {("end",): 12}


HISTORY = [
    snapshot(
        f"v{i}",
        f"2023-06-{day:02} 01:00",
        video_title=make_incompressible_text((i, day)),
        published_at=at("2023-05-01"),
    )
    for day in range(1, 31)
    for i in [*range(20), *[0] * (day % 3 == 0)]
]
HISTORY_BYTES = len(HISTORY) * TEXT_BYTES
SINGLE_UPLOAD_TABLES = {
    "video_snapshots": HISTORY,
    "snapshot_stage": [snapshot("v1", "2023-06-02 09:00", batch_no=1)],
    "channel_config": [{"config_id": 1, "channel_ids": "cA"}],
    "channel_pages": [page("cA", [make_channel("cA", "Channel A", "uploads")])],
    "playlist_item_pages": [page("uploads", [make_playlist_item("new")])],
    "video_pages": [page("new", [payload("new")])],
}


@pytest.fixture
def shuffled_by(cluster, tmp_path):
    """Return a function that measures a named query's shuffle bytes on `SINGLE_UPLOAD_TABLES`, with optional table overrides."""

    def measure(query_name, **table_overrides):
        dataset_dir = write_dataset(tmp_path, SINGLE_UPLOAD_TABLES | table_overrides)
        return measure_shuffle_bytes(
            cluster, lambda: NAMED_QUERIES[query_name](cluster, dataset_dir).collect()
        )

    return measure


def test_dashboard_updates_do_not_shuffle_history(shuffled_by):
    assert shuffled_by("dashboard_follows_jobs") < HISTORY_BYTES


def test_append_writes_one_file_per_date_when_dates_span_input_partitions(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path)).append(
        make_df(spark, HISTORY, SNAPSHOT_SCHEMA).repartition(20), from_files=True
    )
    assert len(list_data_files(tmp_path)) == 30


def test_late_pages_do_not_shuffle_other_rows_in_affected_partitions(shuffled_by):
    late_pages = [
        page("v1", [payload("v1")], f"2023-06-{day:02} 09:00") for day in range(1, 31)
    ]
    assert (
        shuffled_by("stream_video_pages_upsert", video_pages=late_pages)
        < HISTORY_BYTES / 2
    )


def test_upsert_keeps_duplicates_of_other_keys_despite_prefilter_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    stored_rows = [snapshot(f"v{i}") for i in range(80)]
    batch_rows = [row | {"view_count": 5} for row in stored_rows[:50]]
    table = create_working_copy(make_df(spark, stored_rows * 2, SNAPSHOT_SCHEMA))
    table.upsert(make_df(spark, batch_rows, SNAPSHOT_SCHEMA), combine=upsert_newest)
    assert collect_multiset(table.read()) == collect_multiset(
        batch_rows + stored_rows[50:] * 2
    )
    assert collect_multiset(
        table.latest_rows(make_df(spark, batch_rows, SNAPSHOT_SCHEMA))
    ) == collect_multiset(batch_rows)


LONG_KEY_PAGES = [
    page(make_incompressible_text(key), [payload(f"v{i}-{key}") for i in range(30)])
    for key in range(40)
]
EXPLODED_KEY_BYTES = 40 * 30 * TEXT_BYTES


def test_loading_pages_does_not_shuffle_request_key_per_payload(cluster, tmp_path):
    tables = PageTables(cluster, str(tmp_path))
    pages_df = make_df(cluster, LONG_KEY_PAGES, VIDEOS.page).coalesce(1)
    assert (
        measure_shuffle_bytes(cluster, lambda: tables.add(VIDEOS, pages_df))
        < EXPLODED_KEY_BYTES / 10
    )
    assert tables.current_pages().videos.count() == len(LONG_KEY_PAGES)


@pytest.mark.parametrize("listed", [1, joins.MOST_LISTED_KEYS])
def test_tie_break_picks_smallest_key_with_long_common_prefix_across_batches(
    spark, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(listings, "MOST_LISTED_KEYS", listed)
    tied_pages = [
        page(
            f"{make_incompressible_text(0)}{suffix}", [payload("v", views=str(suffix))]
        )
        for suffix in (7, 3, 5, 1, 8, 2, 6, 4)
    ]
    assert (
        get_current_payloads(make_df(spark, tied_pages, VIDEOS.page))
        .first()
        .item.statistics.viewCount
        == "1"
    )
    tables = PageTables(spark, str(tmp_path))
    for batch in (tied_pages[:3], tied_pages[3:4], tied_pages[4:]):
        tables.add(VIDEOS, make_df(spark, batch, VIDEOS.page))
    assert collect_multiset(
        tables.current_pages().videos, "request_key"
    ) == collect_multiset(tied_pages[3:4], "request_key")


def test_recovery_does_not_shuffle_surviving_history(cluster, tmp_path):
    dataset = Dataset(cluster, write_dataset(tmp_path, SINGLE_UPLOAD_TABLES))
    job_args = (
        create_working_copy(dataset.snapshots),
        dataset.channel_lists,
        dataset.pages,
        DEFAULT_RUN_TIME,
    )
    assert (
        measure_shuffle_bytes(cluster, lambda: recover_table(*job_args))
        < HISTORY_BYTES / 4
    )


def test_backfill_shuffles_only_duplicate_history_rows(shuffled_by):
    assert shuffled_by("backfill_missing_videos") < HISTORY_BYTES / 4


def test_returns_only_requested_payloads_when_prefilter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    requested_rows = [snapshot(f"v{i}-0") for i in range(30)]
    result_df = get_current_payloads(
        make_df(spark, LONG_KEY_PAGES, VIDEOS.page),
        make_df(spark, requested_rows * 2, SNAPSHOT_SCHEMA),
    )
    assert collect_multiset(result_df, "video_id") == collect_multiset(
        requested_rows, "video_id"
    )


LONG_PAYLOADS = [
    payload(f"v{i}", snippet={"title": make_incompressible_text(i)}) for i in range(300)
]
PAYLOAD_BYTES = len(LONG_PAYLOADS) * TEXT_BYTES


def make_recorded_details_service(spark):
    """Return a replay service that serves `LONG_PAYLOADS` and times out on every request for the first video."""
    video_rows = [
        item | {"timeouts": 5 * (item["id"] == "v0")} for item in LONG_PAYLOADS
    ]
    listing_service = ReplayService(make_playlist_call_log(spark, 1))
    return RunReplayService(
        listing_service,
        make_df(spark, video_rows, TABLE_SCHEMAS["service_videos"]),
        most_timeouts=5,
    )


def test_onboarding_does_not_shuffle_history_or_unrequested_payloads(
    cluster, shuffled_by
):
    cursors_df = build_initial_cursors(
        build_listings(
            make_df(cluster, [snapshot("v1")], SNAPSHOT_SCHEMA), VIDEOS, "video_id"
        )
    )
    assert (
        measure_shuffle_bytes(
            cluster, make_recorded_details_service(cluster).follow(cursors_df).collect
        )
        < PAYLOAD_BYTES / 10
    )
    assert shuffled_by("onboard_channels_by_handle") < HISTORY_BYTES / 4


def test_compaction_before_and_after_append_shuffles_only_duplicates(shuffled_by):
    assert shuffled_by("compact_after_append") < HISTORY_BYTES / 4


@pytest.mark.parametrize("buckets", [0, 2])
def test_compaction_shuffles_only_duplicates_and_deduplicates_null_ids(
    cluster, buckets
):
    stored_df = make_df(cluster, HISTORY + [snapshot(None)] * 2, SNAPSHOT_SCHEMA)
    table = create_working_copy(stored_df, buckets)
    assert measure_shuffle_bytes(cluster, table.compact) < HISTORY_BYTES / 8
    assert collect_multiset(table.read()) == collect_multiset(dedupe_daily(stored_df))


def test_backfill_does_not_shuffle_unrelated_payloads_when_missing_ids_exceed_broadcast_limit(
    shuffled_by,
):
    pages = [page("all", [payload("new"), *LONG_PAYLOADS])]
    assert shuffled_by("preview_backfill_batch", video_pages=pages) < PAYLOAD_BYTES / 10


def test_daily_run_from_service_does_not_shuffle_history(shuffled_by):
    assert shuffled_by("daily_run_from_service") < HISTORY_BYTES / 4


def test_export_with_short_channel_list_shuffles_only_duplicates(spark, ask):
    assert (
        measure_shuffle_bytes(
            spark, lambda: ask("export_snapshot_json", **SINGLE_UPLOAD_TABLES)
        )
        < HISTORY_BYTES / 8
    )


def test_gzip_and_plain_exports_have_same_rows_and_overwrite_each_other(
    spark, tmp_path
):
    stored_df = make_df(spark, HISTORY, SNAPSHOT_SCHEMA)
    gzip_rows = collect_multiset(
        export_json(dedupe_stored(stored_df), str(tmp_path), gzip=True)
    )
    assert {file.suffix for file in tmp_path.glob("part-*")} == {".gz"}
    assert (
        collect_multiset(export_json(dedupe_daily(stored_df), str(tmp_path)))
        == gzip_rows
    )
    assert {file.suffix for file in tmp_path.glob("part-*")} == {".json"}


def test_rebuild_does_not_shuffle_request_key_per_payload(shuffled_by):
    upload_pages = [
        page(
            "uploads",
            [
                make_playlist_item(item["id"])
                for video_page in LONG_KEY_PAGES
                for item in video_page["items"]
            ],
        )
    ]
    shuffle_bytes = shuffled_by(
        "rebuild_lost_table",
        playlist_item_pages=upload_pages,
        video_pages=LONG_KEY_PAGES,
    )
    assert shuffle_bytes < EXPLODED_KEY_BYTES / 5


def test_bisecting_failed_request_does_not_reshuffle_all_payloads(cluster, tmp_path):
    source = Source(make_recorded_details_service(cluster), str(tmp_path))
    videos_df = make_df(cluster, [snapshot(f"v{i}") for i in range(4)], SNAPSHOT_SCHEMA)
    assert (
        measure_shuffle_bytes(
            cluster, lambda: fetch_video_details(source, videos_df, DEFAULT_RUN_TIME)
        )
        < PAYLOAD_BYTES / 4
    )


def test_harvest_does_not_shuffle_history(shuffled_by):
    assert shuffled_by("harvest_live_service") < HISTORY_BYTES / 4


def test_publish_and_merge_do_not_shuffle_history(shuffled_by):
    assert shuffled_by("publish_dashboard_tables") < HISTORY_BYTES / 2


def test_catch_up_does_not_shuffle_payloads_of_videos_not_due_for_refresh(
    cluster, tmp_path
):
    tables = {
        "video_snapshots": [snapshot("new")],
        "video_pages": [page("all", [payload("new"), *LONG_PAYLOADS])],
    }
    dataset = Dataset(cluster, write_dataset(tmp_path, SINGLE_UPLOAD_TABLES | tables))
    run_date = DEFAULT_RUN_TIME.date()
    job_args = (
        create_working_copy(dataset.snapshots).root.uri,
        dataset.channel_lists,
        dataset.pages,
        run_date,
        run_date,
    )
    assert (
        measure_shuffle_bytes(cluster, lambda: catch_up(*job_args)) < PAYLOAD_BYTES / 10
    )


def test_recovery_writes_surviving_history_once(spark, tmp_path):
    history_rows = HISTORY + [row for row in HISTORY if row["video_id"] == "v1"]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, SINGLE_UPLOAD_TABLES | {"video_snapshots": history_rows}
        ),
    )
    table = SnapshotTable(spark, f"{tmp_path}/table")
    baseline_bytes = measure_output_bytes(
        spark, lambda: table.append(dataset.snapshots)
    )
    assert (
        measure_output_bytes(
            spark,
            lambda: recover_table(
                table, dataset.channel_lists, dataset.pages, DEFAULT_RUN_TIME
            ),
        )
        < 1.7 * baseline_bytes
    )


@pytest.mark.parametrize(("buckets", "moved"), [(0, 0), (0, 1), (0, 2), (2, 1)])
def test_crash_while_moving_rewritten_files_does_not_lose_or_duplicate_rows(
    spark, monkeypatch, buckets, moved
):
    expected_rows = [
        snapshot(f"v{i}", f"2024-01-{day} 01:00") for i in range(6) for day in (28, 29)
    ]
    table = create_working_copy(
        make_df(spark, expected_rows + expected_rows[:6], SNAPSHOT_SCHEMA), buckets
    )
    original_move_files = Location.move_files

    def move_partially_then_fail(source, paths, destination):
        assert len(paths) >= 2
        original_move_files(source, paths[:moved], destination)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "move_files", move_partially_then_fail)
        table.compact()

    reopened_table = SnapshotTable(spark, table.root.uri)
    assert collect_multiset(reopened_table.read()) == collect_multiset(expected_rows)
    assert collect_multiset(
        reopened_table.read([at("2024-01-28").date()])
    ) == collect_multiset(expected_rows[::2])
    assert reopened_table.compact() == set()
    assert collect_multiset(
        spark.read.parquet(table.root.uri).drop("bucket")
    ) == collect_multiset(expected_rows)


def test_appending_staged_files_between_compactions_does_not_checkpoint_rows(
    spark, ask
):
    staged_rows = [row | {"batch_no": 1} for row in HISTORY]
    assert (
        measure_checkpoint_bytes(
            spark, lambda: ask("compact_after_append", snapshot_stage=staged_rows)
        )
        < HISTORY_BYTES / 10
    )


def test_write_skips_shuffle_when_files_are_large_enough_regardless_of_file_count(
    spark, monkeypatch
):
    monkeypatch.setattr("vidmetrics.sinks.partitioned.MOST_FILES_FACTOR", 1)
    days_df = make_df(
        spark,
        [snapshot("v", f"2024-01-{day} 01:00") for day in (27, 28, 29)],
        SNAPSHOT_SCHEMA,
    ).drop("video_id")
    videos_df = spark.range(0, 36_000, 1, 3).selectExpr("md5(string(id)) AS video_id")
    history_df = videos_df.crossJoin(days_df.hint("broadcast"))
    assert (
        measure_shuffle_bytes(spark, lambda: create_working_copy(history_df))
        < history_df.count()
    )


def test_large_lookup_shuffles_required_fields_at_most_twice_and_prunes_others(cluster):
    items = [
        item
        | {
            "snippet": item["snippet"]
            | {"channelTitle": make_incompressible_text(item["id"])}
        }
        for item in LONG_PAYLOADS
    ]
    requested_df = make_df(
        cluster, [snapshot(item["id"]) for item in items], SNAPSHOT_SCHEMA
    ).select("video_id", "channel_name")
    result_df = lookup_videos(
        requested_df, make_df(cluster, [page("all", items)], VIDEOS.page)
    )
    assert measure_shuffle_bytes(cluster, result_df.collect) < 2.5 * PAYLOAD_BYTES
    assert collect_multiset(result_df, *requested_df.columns) == collect_multiset(
        requested_df, *requested_df.columns
    )


def test_details_replay_does_not_shuffle_request_key_per_video_id(cluster):
    request_key = ",".join(make_incompressible_text(i) for i in range(50))
    cursors_df = build_initial_cursors(
        build_listings(
            make_df(cluster, [snapshot(request_key)], SNAPSHOT_SCHEMA),
            VIDEOS,
            "video_id",
        )
    )
    responses_df = make_recorded_details_service(cluster).follow(cursors_df)
    assert measure_shuffle_bytes(cluster, responses_df.collect) < 5 * len(request_key)
    assert collect_multiset(responses_df, "request_key", "page_no", "state") == {
        (request_key, 0, "end"): 1
    }


def test_refresh_does_not_shuffle_older_snapshots_with_one_task_per_date(cluster):
    cluster.conf.set("spark.sql.files.minPartitionNum", "100")
    recent_video_rows = [
        row | {"playlist_name": row["video_title"], "published_at": at("2024-01-20")}
        for row in HISTORY
    ]
    job_args = (
        create_working_copy(make_df(cluster, recent_video_rows, SNAPSHOT_SCHEMA)),
        make_df(cluster, [], VIDEOS.page),
        DEFAULT_RUN_TIME,
    )
    assert (
        measure_shuffle_bytes(cluster, lambda: refresh(*job_args)) < HISTORY_BYTES / 4
    )


def test_staging_batch_shuffles_only_duplicates(cluster, tmp_path):
    batch_df = make_df(cluster, HISTORY, SNAPSHOT_SCHEMA)
    with open_run(SnapshotTable(cluster, str(tmp_path)), "rebuild") as run:
        assert (
            measure_shuffle_bytes(cluster, lambda: run.stage(batch_df))
            < HISTORY_BYTES / 8
        )
    assert collect_multiset(run.batch()) == collect_multiset(dedupe_daily(batch_df))
    assert run.report.batch_rows == 600


def test_replay_shuffles_payloads_once_by_video_and_once_by_request_and_ignores_duplicates(
    cluster,
):
    request_key = ",".join(item["id"] for item in LONG_PAYLOADS[1:])
    service = make_recorded_details_service(cluster)
    cursors_df = build_initial_cursors(
        build_listings(
            make_df(cluster, [snapshot(request_key)], SNAPSHOT_SCHEMA),
            VIDEOS,
            "video_id",
        )
    )
    assert (
        measure_shuffle_bytes(cluster, service.follow(cursors_df).collect)
        < 2.5 * PAYLOAD_BYTES
    )
    service_with_duplicates = RunReplayService(
        service.listings, service.videos.union(service.videos)
    )
    assert collect_multiset(
        service_with_duplicates.follow(cursors_df), "response_body"
    ) == collect_multiset(service.follow(cursors_df), "response_body")


def test_fetched_pages_are_written_compressed_and_round_trip(spark, tmp_path):
    calls_df = make_playlist_call_log(spark, 50)
    fetch_pages(
        build_listings(calls_df, PLAYLISTS, "request_key"),
        ReplayService(calls_df),
        str(tmp_path),
        DEFAULT_RUN_TIME,
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
        < 0.75 * 50 * TEXT_BYTES
    )
    landed_df = Pages.from_landing(spark, str(tmp_path)).playlists.selectExpr(
        "items[0].id AS id"
    )
    assert collect_multiset(landed_df) == {
        (make_incompressible_text(i),): 1 for i in range(50)
    }


def test_get_latest_stored_ranks_only_videos_with_tied_latest_timestamps(
    cluster, monkeypatch
):
    unique_rows = [
        snapshot(f"w{i}", video_title=make_incompressible_text(i)) for i in range(300)
    ]
    tied_rows = [
        snapshot(video_id, view_count=views)
        for video_id in ("tied", None)
        for views in (1, 3, 2)
    ]
    stored_df = make_df(
        cluster,
        HISTORY
        + unique_rows
        + tied_rows
        + [snapshot("undated", data_capture_timestamp_utc=None)],
        SNAPSHOT_SCHEMA,
    )
    assert (
        measure_shuffle_bytes(cluster, lambda: get_latest_stored(stored_df).collect())
        < len(unique_rows) * TEXT_BYTES / 4
    )
    assert collect_multiset(get_latest_stored(stored_df)) == collect_multiset(
        get_latest_per_video(stored_df)
    )
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    assert collect_multiset(get_latest_stored(stored_df)) == collect_multiset(
        get_latest_per_video(stored_df)
    )


def test_catch_up_does_not_checkpoint_pages_stored_in_columnar_format(spark, tmp_path):
    tables = {
        "video_snapshots": [snapshot("new")],
        "video_pages": [page("all", [payload("new"), *LONG_PAYLOADS])],
    }
    dataset = Dataset(spark, write_dataset(tmp_path, SINGLE_UPLOAD_TABLES | tables))
    run_date = DEFAULT_RUN_TIME.date()
    table = create_working_copy(dataset.snapshots)
    job_args = table.root.uri, dataset.channel_lists, dataset.pages, run_date, run_date
    assert (
        measure_checkpoint_bytes(spark, lambda: catch_up(*job_args))
        < PAYLOAD_BYTES / 10
    )
    assert collect_multiset(table.read([run_date]), "video_id") == {("new",): 1}
