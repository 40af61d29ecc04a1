"""Tests for the snapshot table metadata that lets jobs scale with batch size rather than table history."""

from __future__ import annotations

import random
import re
import shutil
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.awkward import VIDEO_IDS, EdgeCaseGenerator
from tests.support import (
    Stop,
    at,
    collect_multiset,
    list_data_files,
    make_df,
    page,
    payload,
    get_executed_plan,
    measure_rows_scanned,
    snapshot,
    stop,
)
from vidmetrics.operators import joins
from vidmetrics.operators.channels import compute_high_water_marks
from vidmetrics.operators.snapshots import (
    dedupe_daily,
    filter_recent,
    get_latest_per_video,
    missing_videos,
)
from vidmetrics.plans.loads import append_rows
from vidmetrics.plans.refresh import refresh
from vidmetrics.schemas import SNAPSHOT_SCHEMA, TABLE_SCHEMAS
from vidmetrics.sinks import video_index
from vidmetrics.sinks.backlog import Backlog
from vidmetrics.sinks.tables import SnapshotTable

VIDEOS_PER_DAY = 300
HISTORY = [
    snapshot(f"v{n}", f"2024-01-{day}")
    for n in range(VIDEOS_PER_DAY)
    for day in (26, 27, 28, 29)
]


def create_snapshot_table(spark, table_dir, stored_rows, buckets=0):
    table = SnapshotTable(spark, str(table_dir))
    if buckets:
        table.use_buckets(buckets)
    table.append(
        make_df(
            spark,
            random.Random(1).sample(stored_rows, len(stored_rows)),
            SNAPSHOT_SCHEMA,
        )
    )
    return table


def get_indexed_video_ids(table):
    return {
        video_id for (video_id,) in collect_multiset(table.video_index(), "video_id")
    }


def test_compaction_scans_only_appended_partitions(spark, tmp_path):
    table = create_snapshot_table(spark, tmp_path, HISTORY)
    assert measure_rows_scanned(spark, table.compact) == len(HISTORY)
    assert measure_rows_scanned(spark, table.compact) == 0

    table.upsert(
        make_df(
            spark,
            [snapshot("v1", "2024-01-26 09:00"), snapshot("v1", "2024-01-30")],
            SNAPSHOT_SCHEMA,
        )
    )
    assert measure_rows_scanned(spark, table.compact) == 0, "a merge repeats no key"

    table.append(make_df(spark, [snapshot("new", "2024-01-27")], SNAPSHOT_SCHEMA))
    assert (
        measure_rows_scanned(spark, SnapshotTable(spark, str(tmp_path)).compact)
        == VIDEOS_PER_DAY + 1
    )

    append_rows(
        table,
        make_df(spark, [snapshot("v2", "2024-01-28 09:00")], SNAPSHOT_SCHEMA),
        "import",
    )
    assert table.compact() == {date(2024, 1, 28)}


def test_find_missing_videos_avoids_history_scan_and_index_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = create_snapshot_table(session, tmp_path, HISTORY)
    table.video_index()
    table.upsert(make_df(session, [snapshot("merged", "2024-01-30")], SNAPSHOT_SCHEMA))
    uploads_df = make_df(
        session,
        [snapshot(video_id) for video_id in ("v1", "merged", "missing")],
        SNAPSHOT_SCHEMA,
    )

    assert measure_rows_scanned(spark, table.video_index) == 1
    missing_df = missing_videos(uploads_df, table.video_index())

    assert measure_rows_scanned(spark, missing_df.collect) <= VIDEOS_PER_DAY + 1
    assert list(collect_multiset(missing_df, "video_id")) == [("missing",)]
    plan = get_executed_plan(missing_videos(uploads_df, table.video_index()))
    assert (
        plan.count("FileScan"),
        plan.count("Bucketed: true"),
        plan.count("Exchange"),
    ) == (1, 1, 1)
    assert not re.search(
        r"Exchange.*(\n.*(Aggregate|Filter|Project).*)*\n.*FileScan", plan
    )


def test_latest_rows_scans_nothing_for_unknown_video_and_one_partition_for_known(
    spark, tmp_path
):
    table = create_snapshot_table(spark, tmp_path, HISTORY)
    table.video_index()

    def measure_lookup_scan(video_id):
        return measure_rows_scanned(
            spark,
            lambda: table.latest_rows(
                make_df(spark, [snapshot(video_id)], SNAPSHOT_SCHEMA)
            ).collect(),
        )

    assert measure_lookup_scan("v15 and a half") == 0
    assert VIDEOS_PER_DAY <= measure_lookup_scan("v15") < 2 * VIDEOS_PER_DAY


def test_files_keep_video_id_sort_order_and_bloom_filters_after_rewrite(
    spark, tmp_path
):
    table = create_snapshot_table(spark, tmp_path, HISTORY)
    table.upsert(
        make_df(
            spark,
            [snapshot("v10 and a half"), snapshot("v2", view_count=2)],
            SNAPSHOT_SCHEMA,
        )
    )

    for file in list_data_files(tmp_path):
        video_ids = pq.ParquetFile(tmp_path / file).read()["video_id"].to_pylist()
        bloom_filters = duckdb.sql(
            f"FROM parquet_metadata('{tmp_path / file}') WHERE bloom_filter_offset IS NOT NULL"
        )
        assert video_ids == sorted(video_ids) and bloom_filters.select(
            "path_in_schema"
        ).fetchall() == [("video_id",)]
    absent_ids_df = spark.range(12).selectExpr(
        "concat('v', id, ' and a third') AS video_id"
    )
    assert (
        measure_rows_scanned(
            spark,
            table.read().filter(joins.build_pushdown_filter(absent_ids_df)).collect,
        )
        == 0
    )


@pytest.mark.parametrize("buckets", [0, 3])
def test_latest_rows_stay_correct_after_upserting_late_and_misdated_snapshots(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(video_index, "MOST_ADDITIONS", 1)
    monkeypatch.setattr(joins, "MOST_LISTED_KEYS", 10)
    generator = EdgeCaseGenerator(buckets)

    def generate_rows(count):
        return [
            generator.snapshot(generator.choice(VIDEO_IDS), generator.randrange(4))
            for _ in range(count)
        ]

    table = create_snapshot_table(spark, tmp_path, generate_rows(60), buckets)
    for lookup_size in (3, 40, 8):
        lookup_df = make_df(spark, generate_rows(lookup_size), SNAPSHOT_SCHEMA)
        expected_df = get_latest_per_video(table.read()).join(
            lookup_df, "video_id", "left_semi"
        )
        assert collect_multiset(table.latest_rows(lookup_df)) == collect_multiset(
            expected_df
        )
        table.upsert(dedupe_daily(make_df(spark, generate_rows(30), SNAPSHOT_SCHEMA)))


def test_index_recovers_from_crash_and_detects_external_partition_changes(
    spark, tmp_path, monkeypatch
):
    table = create_snapshot_table(
        spark, tmp_path, [snapshot("expired", "2023-01-01"), snapshot("kept")]
    )
    assert get_indexed_video_ids(table) == {"expired", "kept"}

    table.append(make_df(spark, [snapshot("appended")], SNAPSHOT_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Backlog, "clear", stop)
        table.video_index()
    external_writer = make_df(
        spark, [snapshot("foreign", "2024-02-01")], SNAPSHOT_SCHEMA
    ).write.mode("append")
    external_writer.partitionBy("data_capture_date").parquet(str(tmp_path))
    assert get_indexed_video_ids(table) == {"expired", "kept", "appended", "foreign"}

    shutil.rmtree(tmp_path / "data_capture_date=2023-01-01")
    assert get_indexed_video_ids(table) == {"kept", "appended", "foreign"}


def test_high_water_marks_scan_only_recent_partitions_and_reflect_changes_to_old_ones(
    spark, tmp_path
):
    def make_row(capture_day, publish_day, capture_time="01:00"):
        return snapshot(
            "a",
            f"2024-01-{capture_day:02} {capture_time}",
            published_at=at(f"2023-12-{publish_day}"),
        )

    def get_verified_mark_day():
        marks_df = table.marks()
        assert collect_multiset(marks_df) == collect_multiset(
            compute_high_water_marks(table.read())
        )
        return marks_df.toArrow()["high_water_mark"][0].as_py().day

    table = create_snapshot_table(
        spark,
        tmp_path,
        [
            *[make_row(1, 10)] * 500,
            make_row(2, 15),
            make_row(2, 11, "09:00"),
            make_row(20, 12),
        ],
    )
    assert get_verified_mark_day() == 15
    table.upsert(make_df(spark, [make_row(30, 20)], SNAPSHOT_SCHEMA))
    assert measure_rows_scanned(spark, lambda: table.marks().collect()) < 10
    assert get_verified_mark_day() == 20

    table.upsert(make_df(spark, [make_row(30, 13)], SNAPSHOT_SCHEMA))
    assert get_verified_mark_day() == 15
    table.compact()
    assert get_verified_mark_day() == 13
    table.append(make_df(spark, [make_row(3, 25)], SNAPSHOT_SCHEMA))
    assert get_verified_mark_day() == 25


def test_refresh_and_row_count_skip_partitions_without_recent_videos(spark, tmp_path):
    old_rows = [
        snapshot(f"old{n}", "2023-06-01", published_at=at("2023-05-30"))
        for n in range(50)
    ]
    table = create_snapshot_table(spark, tmp_path, [*old_rows, snapshot("young")])
    assert measure_rows_scanned(spark, table.summary) == 51
    assert measure_rows_scanned(spark, table.summary) == 0

    # Deliberately corrupt the old partition's files so that any job that opens them fails.
    for file in (tmp_path / "data_capture_date=2023-06-01").glob("*.parquet"):
        file.write_bytes(b"not to be opened")
    pages_df = make_df(
        spark, [page("young", [payload("young")])], TABLE_SCHEMAS["video_pages"]
    )

    assert refresh(table, pages_df, at("2024-01-30 12:00")).batch_rows == 1
    assert measure_rows_scanned(spark, table.summary) == 1
    assert table.summarized_row_count() == 52
    assert refresh(table, pages_df, at("2024-06-01")).candidates == 0


@pytest.mark.parametrize("buckets", [0, 3])
def test_summary_stays_correct_after_every_type_of_table_change(
    spark, tmp_path, monkeypatch, buckets
):
    run_time = at("2024-01-30 12:00")
    cutoff = at("2024-01-02 12:00")
    before_cutoff = at("2024-01-02 11:59:59.999999")

    def make_early_snapshot(video_id, published_at):
        return snapshot(video_id, "2023-03-01", published_at=published_at)

    def get_recent_ids_and_row_count():
        recent_df = table.recent_rows(run_time)
        assert collect_multiset(recent_df) == collect_multiset(
            filter_recent(table.read(), run_time)
        )
        return {
            video_id for (video_id,) in collect_multiset(recent_df, "video_id")
        }, table.summarized_row_count()

    table = create_snapshot_table(
        spark,
        tmp_path,
        [
            make_early_snapshot("a", before_cutoff),
            snapshot("undated", published_at=None),
        ],
        buckets,
    )
    assert get_recent_ids_and_row_count() == (set(), 2)
    table.upsert(make_df(spark, [make_early_snapshot("a", cutoff)], SNAPSHOT_SCHEMA))
    assert get_recent_ids_and_row_count() == (
        {"a"},
        2,
    ), "a video can be captured long before it is published"

    table.append(
        make_df(spark, [make_early_snapshot("b", before_cutoff)] * 2, SNAPSHOT_SCHEMA)
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Backlog, "clear", stop)
        table.summary()
    assert get_recent_ids_and_row_count() == ({"a"}, 4)
    table.compact()
    assert get_recent_ids_and_row_count() == ({"a"}, 3)
    table.rewrite([date(2023, 3, 1)], lambda df: df.limit(0))
    assert get_recent_ids_and_row_count() == (set(), 1)
    shutil.rmtree(tmp_path / "data_capture_date=2024-01-29")
    assert get_recent_ids_and_row_count() == (set(), 0)


def test_small_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    stored_rows = HISTORY[3::4]
    table = create_snapshot_table(spark, tmp_path, stored_rows, buckets=16)
    batch = [snapshot("v0", view_count=5), snapshot("new")]
    files_before = list_data_files(tmp_path)

    assert (
        measure_rows_scanned(
            spark, lambda: table.upsert(make_df(spark, batch, SNAPSHOT_SCHEMA))
        )
        < VIDEOS_PER_DAY / 2
    )

    assert len(files_before) == 16 and len(
        files_before - list_data_files(tmp_path)
    ) <= len(batch)
    assert (
        collect_multiset(table.read())
        == collect_multiset(stored_rows[1:] + batch)
        == collect_multiset(spark.read.parquet(str(tmp_path)).drop("bucket"))
    )
    with pytest.raises(FileExistsError):
        table.use_buckets(8)


def test_crash_between_bucket_delete_and_replace_loses_no_data(
    spark, tmp_path, monkeypatch
):
    stored_rows = HISTORY[3:80:4]
    table = create_snapshot_table(spark, tmp_path, stored_rows, buckets=4)
    append_rows(table, make_df(spark, stored_rows[:1], SNAPSHOT_SCHEMA), "repeat")
    (bucket,) = table.scope_of(make_df(spark, stored_rows[:1], SNAPSHOT_SCHEMA)).buckets

    def delete_bucket_and_crash(*_):
        shutil.rmtree(tmp_path / "data_capture_date=2024-01-29" / f"bucket={bucket}")
        raise Stop

    monkeypatch.setattr(table, "_overwrite_partitions", delete_bucket_and_crash)
    with pytest.raises(Stop):
        table.compact()

    reopened_table = SnapshotTable(spark, str(tmp_path))
    assert collect_multiset(reopened_table.read()) == collect_multiset(stored_rows)
    assert reopened_table.compact() == set()
    assert collect_multiset(
        spark.read.parquet(str(tmp_path)).drop("bucket")
    ) == collect_multiset(stored_rows)

    reopened_table.rewrite(reopened_table.dates(), lambda df: df.limit(0), [bucket])
    assert (
        0
        < reopened_table.row_count()
        == spark.read.parquet(str(tmp_path)).filter(f"bucket <> {bucket}").count()
    )
