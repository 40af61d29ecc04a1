from __future__ import annotations

import pytest

from tests import scenario
from tests.support import (
    Stop,
    at,
    collect_multiset,
    list_data_files,
    make_df,
    measure_rows_scanned,
    snapshot,
    stop,
)
from vidmetrics.operators.snapshots import get_latest_per_video
from vidmetrics.plans.backfill import backfill
from vidmetrics.plans.daily import run_daily_jobs
from vidmetrics.plans.dashboard import (
    DashboardTables,
    channel_overview,
    create_uncached_session,
    unpublish,
)
from vidmetrics.plans.ingest import ingest
from vidmetrics.plans.refresh import refresh
from vidmetrics.schemas import SNAPSHOT_SCHEMA
from vidmetrics.sinks.partitioned import KeyedTable
from vidmetrics.sinks.tables import LatestTable, SnapshotTable

HISTORY = [
    snapshot("a", "2024-01-01", view_count=1),
    snapshot("a", "2024-01-29 09:00", view_count=9, channel_id="cB"),
]


def test_merges_are_visible_to_other_sessions_and_publish_is_idempotent(
    spark, tmp_path
):
    tables = DashboardTables(
        spark,
        "history",
        str(tmp_path / "it's history"),
        "current",
        str(tmp_path / "current"),
    )
    reader_session = spark.newSession()

    def collect_overview():
        return sorted(
            row[:5]
            for row in channel_overview(reader_session, "history", "current").collect()
        )

    tables.publish(make_df(spark, HISTORY, SNAPSHOT_SCHEMA))
    assert collect_overview() == [("cA", 1, 1, 0, 0), ("cB", 1, 1, 1, 9)]

    older_snapshot = snapshot("a", "2024-01-29 01:00", view_count=5)
    new_date_snapshot = snapshot("b", "2024-02-20", view_count=2)
    report = tables.merge(
        make_df(
            spark, [older_snapshot, new_date_snapshot, snapshot(None)], SNAPSHOT_SCHEMA
        ),
        "monday",
    )
    assert (report.rejected_rows, collect_overview()) == (1, [("cA", 3, 3, 2, 7)])

    tables.publish(make_df(spark, HISTORY, SNAPSHOT_SCHEMA))
    assert collect_overview() == [("cA", 3, 3, 2, 7)]
    assert all(
        "/current/" in file for file in reader_session.table("current").inputFiles()
    )


def test_register_adds_table_to_catalog_and_rejects_name_conflict(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path / "latest"))
    table.build(make_df(spark, HISTORY, SNAPSHOT_SCHEMA))
    table.register("latest")
    assert list(
        collect_multiset(spark.newSession().table("latest"), "video_id", "view_count")
    ) == [("a", 9)]
    with pytest.raises(ValueError, match="another table"):
        LatestTable(spark, str(tmp_path / "other")).register("latest")


@pytest.fixture
def dashboard(spark, tmp_path):
    yield DashboardTables(
        spark,
        "followed",
        str(tmp_path / "history"),
        "following",
        str(tmp_path / "current"),
    )
    for table_name in ("followed", "following"):
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def assert_up_to_date(reader_session, history_table):
    assert collect_multiset(
        reader_session.table("followed").select(*SNAPSHOT_SCHEMA.names)
    ) == collect_multiset(history_table.read())
    assert collect_multiset(
        reader_session.table("following").select(*SNAPSHOT_SCHEMA.names)
    ) == collect_multiset(get_latest_per_video(history_table.read()))


def test_job_writes_are_visible_to_other_sessions_without_republish_or_table_refresh(
    spark, dashboard
):
    channel_lists = scenario.channel_lists(spark)
    pages = scenario.make_landed_pages(spark)
    location = dashboard.history.root.uri
    reader_session = create_uncached_session(spark)

    def collect_view_counts():
        assert_up_to_date(reader_session, dashboard.history)
        return dict(
            collect_multiset(
                reader_session.table("following"), "video_id", "view_count"
            ).elements()
        )

    dashboard.history.use_buckets(2)
    dashboard.publish(make_df(spark, scenario.STORED_SNAPSHOTS, SNAPSHOT_SCHEMA))
    assert (after_publish := collect_view_counts()) == {
        "a1": 10,
        "a2": 22,
        "a3": 30,
        "a6": 60,
    }
    ingest(location, channel_lists, pages, scenario.RUN_TIME)
    assert (after_ingest := collect_view_counts()) == after_publish | {
        "a3": 300,
        "a4": 0,
        "b1": 600,
    }
    refresh(location, pages.videos, at("2024-02-05 12:00"), days=40)
    assert (after_refresh := collect_view_counts()) == after_ingest | {
        "a2": 3_000_000_000
    }
    backfill(location, channel_lists, pages, at("2024-02-12 12:00"))
    assert collect_view_counts() == after_refresh | {"a5": 500, "b2": 700}


def test_publish_scans_history_at_most_twice_with_ties_duplicates_and_nulls(
    spark, dashboard
):
    history_rows = [
        snapshot(f"v{i}", f"2023-12-{day:02}") for i in range(20) for day in range(1, 6)
    ]
    history_rows += [
        snapshot(video_id, view_count=views)
        for video_id in ("tied", None)
        for views in (1, 3, 3, 2)
    ]
    dashboard.history.append(make_df(spark, history_rows, SNAPSHOT_SCHEMA))

    assert measure_rows_scanned(spark, dashboard.publish) <= 2 * len(history_rows)
    assert_up_to_date(create_uncached_session(spark), dashboard.history)


def test_incremental_update_does_not_scan_old_history(spark, dashboard):
    history_rows = [
        snapshot(f"v{i}", f"2023-12-{day:02}") for i in range(20) for day in range(1, 6)
    ] * 30
    dashboard.publish(make_df(spark, history_rows, SNAPSHOT_SCHEMA))
    dashboard.history.video_index()
    batch_df = make_df(
        spark, [snapshot("v1", view_count=7), snapshot("new")], SNAPSHOT_SCHEMA
    )

    assert (
        measure_rows_scanned(
            spark,
            lambda: SnapshotTable(spark, dashboard.history.root.uri).upsert(batch_df),
        )
        < 100
    )
    assert_up_to_date(create_uncached_session(spark), dashboard.history)


def test_job_interrupted_before_dashboard_update_is_not_skipped_on_rerun(
    spark, dashboard, monkeypatch
):
    job_args = (
        dashboard.history.root.uri,
        scenario.channel_lists(spark),
        scenario.make_landed_pages(spark),
        scenario.RUN_TIME,
    )
    dashboard.publish()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(KeyedTable, "upsert", stop)
        run_daily_jobs(*job_args)
    spark.sql("DROP TABLE followed")

    assert [report.batch_rows for report in run_daily_jobs(*job_args)] == [1, 1]
    assert_up_to_date(create_uncached_session(spark), dashboard.history)


def test_deletes_propagate_to_dashboard_and_unpublish_stops_updates(spark, dashboard):
    history_table = dashboard.history
    dashboard.publish(
        make_df(spark, [*HISTORY, snapshot("gone", "2023-06-01")], SNAPSHOT_SCHEMA)
    )
    history_table.rewrite(
        history_table.dates(),
        lambda df: df.filter("video_id <> 'gone' AND view_count <> 9"),
    )
    assert_up_to_date(create_uncached_session(spark), history_table)

    unpublish(spark, history_table.root.uri)
    history_table.append(make_df(spark, [snapshot("later")], SNAPSHOT_SCHEMA))
    assert list(
        collect_multiset(
            create_uncached_session(spark).table("following"), "video_id", "view_count"
        )
    ) == [("a", 1)]


def test_small_batch_rewrites_only_affected_buckets_of_latest_table(
    spark, tmp_path, dashboard
):
    dashboard.history.use_buckets(4)
    history_rows = [
        snapshot(f"{day} {i}", day)
        for i in range(30)
        for day in ("2024-01-01", "2024-01-29")
    ]
    dashboard.publish(make_df(spark, history_rows, SNAPSHOT_SCHEMA))
    files_before = list_data_files(tmp_path / "current")

    dashboard.history.upsert(
        make_df(spark, [snapshot("2024-01-01 7", "2024-01-30")], SNAPSHOT_SCHEMA)
    )

    assert (
        len(files_before),
        len(files_before - list_data_files(tmp_path / "current")),
    ) == (8, 2)
    assert_up_to_date(create_uncached_session(spark), dashboard.history)
