"""Test incremental loading of landed API pages into typed tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from tests import scenario
from tests.support import (
    at,
    collect_multiset,
    make_df,
    page,
    payload,
    make_playlist,
    stop,
)
from vidmetrics.operators.channels import compute_high_water_marks
from vidmetrics.plans.backfill import build_backfill_rows
from vidmetrics.plans.ingest import build_ingest_rows
from vidmetrics.plans.refresh import due_videos, build_refresh_rows
from vidmetrics.schemas import ENDPOINTS, PLAYLISTS, SNAPSHOT_SCHEMA, VIDEOS
from vidmetrics.sinks.page_tables import PageTables
from vidmetrics.sinks.partitioned import KeyedTable
from vidmetrics.streaming.pages import load_pages


@pytest.fixture
def land(tmp_path):
    def write(filename, endpoint, *pages):
        file = tmp_path / "landing" / f"endpoint={endpoint.name}" / filename
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            "\n".join(
                json.dumps(record, default=lambda timestamp: timestamp.isoformat())
                for record in pages
            )
        )
        return file

    return write


@pytest.fixture
def load(spark, tmp_path):
    def run():
        items_df = load_pages(
            spark, str(tmp_path / "landing"), str(tmp_path / "tables")
        )
        return sorted(
            collect_multiset(
                items_df, "subject", "page_no", "item_position", "title"
            ).elements(),
            key=str,
        )

    return run


@pytest.fixture
def tables(spark, tmp_path):
    return PageTables(spark, str(tmp_path / "tables"))


def test_incremental_load_parses_only_new_files_and_tracks_current_pages(
    tmp_path, land, load, tables
):
    first_page = page("cA", [make_playlist("p", "First"), None], "2024-01-29")
    processed_file = land(
        "monday",
        PLAYLISTS,
        first_page,
        first_page,
        page("cB", [make_playlist("q", "Displaced")], "2024-01-27"),
    )
    land("monday", VIDEOS, page("a,b", [payload("a"), payload("b")], "2024-01-29"))
    video_rows = [("a", 0, 1, "Title of a"), ("b", 0, 2, "Title of b")]
    assert load() == [
        *video_rows,
        ("cA", 0, 1, "First"),
        ("cA", 0, 2, None),
        ("cB", 0, 1, "Displaced"),
    ]

    # Deliberately corrupt the processed file so that any run that rereads it fails.
    processed_file.write_text("{broken")
    late_page = page("cA", [make_playlist("r", "Late")], "2024-01-29", 1)
    stale_page = page("cA", [make_playlist("s", "Old")], "2024-01-27")
    os.utime(
        land("tuesday", PLAYLISTS, first_page, late_page, stale_page, page("cB", None)),
        (0, 86_400),
    )
    land(
        "tuesday",
        VIDEOS,
        page("b", [payload("b", snippet=None)]),
        page("a", [None, payload("a")], "2024-01-28"),
    )
    current_rows = [
        video_rows[0],
        ("b", 0, 1, None),
        ("cA", 0, 1, "First"),
        ("cA", 0, 2, None),
        ("cA", 1, 1, "Late"),
    ]
    assert load() == current_rows

    files = set(tmp_path.glob("tables/*/*/*=*/*.parquet"))
    assert (load(), set(tmp_path.glob("tables/*/*/*=*/*.parquet"))) == (
        current_rows,
        files,
    )
    assert (
        tables.all_pages().playlists.count(),
        tables.all_pages().as_of(at("2024-01-28")).videos.count(),
    ) == (5, 1)
    assert not [
        file
        for file in tables.current_pages().playlists.inputFiles()
        if "/pages/period=2024-01-27" in file
    ]


def test_retry_after_malformed_file_or_interruption_stores_each_page_once(
    land, load, tables, monkeypatch
):
    pages = [page(key, [make_playlist("p", "Title")]) for key in ("cA", "cB")]
    land("sound", PLAYLISTS, pages[0])
    # Simulate a truncated file.
    truncated_file = land("cut", PLAYLISTS, pages[1])
    truncated_file.write_text(truncated_file.read_text()[:-9])
    with pytest.raises(StreamingQueryException, match="MALFORMED_RECORD"):
        load()

    land("cut", PLAYLISTS, pages[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(KeyedTable, "merge", stop)
        load()

    assert load() == [("cA", 0, 1, "Title"), ("cB", 0, 1, "Title")]
    assert tables.all_pages().playlists.count() == 2


def test_jobs_produce_same_rows_from_typed_tables_and_raw_pages(
    spark, land, load, tables
):
    with pytest.raises(FileNotFoundError):
        tables.current_pages()
    for endpoint in ENDPOINTS:
        listings = scenario.LISTINGS[endpoint.name].items()
        land("today", endpoint, *(page(key, items) for key, items in listings))
        land(
            "earlier",
            endpoint,
            *(page(key, items[:1], "2024-01-20") for key, items in listings),
        )
    load()

    channel_lists = scenario.channel_lists(spark)
    snapshots_df = make_df(spark, scenario.STORED_SNAPSHOTS, SNAPSHOT_SCHEMA)
    run_time = scenario.RUN_TIME
    for build_rows in (
        lambda pages: build_ingest_rows(
            channel_lists, pages, compute_high_water_marks(snapshots_df), run_time
        ),
        lambda pages: build_refresh_rows(
            due_videos(snapshots_df, run_time), pages.videos, run_time
        ),
        lambda pages: build_backfill_rows(channel_lists, pages, snapshots_df, run_time),
    ):
        assert collect_multiset(build_rows(tables.current_pages())) == collect_multiset(
            build_rows(scenario.make_landed_pages(spark))
        )
