from __future__ import annotations

import json
import shutil

import pytest

from tests import scenario
from tests.support import Stop, collect_multiset, make_df, snapshot, stop, write_dataset
from vidmetrics import cli
from vidmetrics.catalog import NAMED_QUERIES
from vidmetrics.operators.channels import compute_high_water_marks
from vidmetrics.schemas import ENDPOINTS, SNAPSHOT_SCHEMA
from vidmetrics.sinks.tables import HighWaterMarkTable, SnapshotTable
from vidmetrics.sources.pages import get_endpoint_dir, land_pages
from vidmetrics.sources.paging import RetryPolicy
from vidmetrics.sources.services import LiveService


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with `~` expanded to `tmp_path`, assert its exit code, and return the JSON reports it prints."""

    def run_command(command: str, status: int = 0) -> list[dict]:
        assert cli.main(command.replace("~", str(tmp_path)).split(), spark) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_end_to_end_import_daily_run_and_transfer_to_second_warehouse(
    spark, tmp_path, run
):
    write_dataset(tmp_path, {"video_snapshots": scenario.STORED_SNAPSHOTS})
    for endpoint in ENDPOINTS:
        land_pages(
            scenario.make_landed_pages(spark).load(endpoint),
            get_endpoint_dir(f"{tmp_path}/landing", endpoint),
        )

    import_reports = run(
        "append --table ~/table --rows ~/video_snapshots.parquet --name import"
    )
    daily_reports = run(
        "daily --table ~/table --landing ~/landing --channels cA,cB --run-time 2024-01-30T13:00:00+01:00"
    )
    compact_reports = run("compact --table ~/table")
    run("export --table ~/table --channels cA,cB --to ~/export")
    run("load --landing ~/export --stage ~/stage --quarantine ~/quarantine")
    merge_reports = run("merge --table ~/second --rows ~/stage --name transfer")

    assert [
        report["batch_rows"]
        for report in import_reports + daily_reports + merge_reports
    ] == [6, 3, 4, 8]
    assert compact_reports == [{"rewritten_dates": ["2024-01-29"]}]
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/second")
    ) == collect_multiset(spark.read.parquet(f"{tmp_path}/table"))


def test_latest_table_is_built_then_updated_incrementally(spark, tmp_path, run):
    SnapshotTable(spark, f"{tmp_path}/table").append(
        make_df(spark, scenario.STORED_SNAPSHOTS[:2], SNAPSHOT_SCHEMA)
    )
    write_dataset(tmp_path, {"video_snapshots": scenario.STORED_SNAPSHOTS[2:]})

    run("build-latest --table ~/table --latest ~/latest")
    run(
        "update-latest --latest ~/latest --rows ~/video_snapshots.parquet --name monday"
    )

    latest_df = spark.read.parquet(f"{tmp_path}/latest")
    assert sorted(collect_multiset(latest_df, "video_id", "view_count").elements()) == [
        ("a1", 10),
        ("a2", 22),
        ("a3", 30),
        ("a6", 60),
    ]


def test_harvest_during_outage_exits_incomplete_and_writes_call_log(
    spark, tmp_path, run, monkeypatch
):
    # The API key and the error response are fake.
    (tmp_path / "key").write_text("made-up-key")
    failing_service = LiveService(
        lambda _: (403, "no quota"), 1, RetryPolicy(first_wait=0)
    )
    monkeypatch.setattr(cli, "LiveService", lambda *_: failing_service)
    service_args = (
        "--service-url https://video.invalid --api-key-file ~/key --call-log ~/calls"
    )

    (report,) = run(
        f"harvest --table ~/table --landing ~/landing --channels cA {service_args}",
        cli.EXIT_INCOMPLETE,
    )
    run("stream fetch-health --landing ~/calls --table ~/health --progress ~/progress")

    assert (report["endpoint"], report["unfinished_listings"], report["attempts"]) == (
        "channels",
        1,
        5,
    )
    assert (
        sum(
            row.http_errors
            for row in spark.read.parquet(f"{tmp_path}/health").collect()
        )
        == 5
    )


def test_high_water_marks_survive_interrupted_overwrite_and_missing_marks_come_from_table(
    spark, tmp_path, run, monkeypatch
):
    SnapshotTable(spark, f"{tmp_path}/table").append(
        make_df(spark, scenario.STORED_SNAPSHOTS, SNAPSHOT_SCHEMA)
    )
    for endpoint in ENDPOINTS:
        land_pages(
            scenario.make_landed_pages(spark).load(endpoint),
            get_endpoint_dir(f"{tmp_path}/landing", endpoint),
        )
    marks_table = HighWaterMarkTable(spark, f"{tmp_path}/marks")
    channel_b_marks_df = compute_high_water_marks(
        make_df(spark, [snapshot("b0", channel_id="cB")], SNAPSHOT_SCHEMA)
    )
    marks_table.upsert(channel_b_marks_df)
    monkeypatch.setattr(marks_table, "_overwrite_partitions", stop)
    with pytest.raises(Stop):
        marks_table.upsert(channel_b_marks_df)
    shutil.rmtree(tmp_path / "marks" / "period=2024-01-29")

    run(
        "ingest --table ~/table --landing ~/landing --channels cA,cB --marks ~/marks --run-time 2024-01-30T12:00:00Z"
    )

    today_df = spark.read.parquet(f"{tmp_path}/table").filter(
        "data_capture_date = '2024-01-30'"
    )
    assert sorted(row.video_id for row in today_df.collect()) == [
        "a3",
        "a4",
        "b1",
        "b2",
    ]


def test_run_and_onboard_exit_incomplete_during_outage(
    spark, tmp_path, run, monkeypatch
):
    # The API key and the error response are fake.
    (tmp_path / "key").write_text("made-up-key")
    monkeypatch.setattr(
        cli,
        "LiveService",
        lambda *_: LiveService(lambda _: (503, ""), 1, RetryPolicy(first_wait=0)),
    )
    write_dataset(tmp_path, {"handle_lookups": [{"lookup_id": 1, "handle": "@a"}]})
    common_args = "--table ~/table --landing ~/landing --service-url https://video.invalid --api-key-file ~/key"

    assert [
        report["batch_rows"]
        for report in run(f"run --channels cA {common_args}", cli.EXIT_INCOMPLETE)
    ] == [0, 0]
    run(
        f"onboard --handles ~/handle_lookups.parquet --to ~/lookups {common_args}",
        cli.EXIT_INCOMPLETE,
    )
    run(
        "publish --table ~/table --history-name empty_history --latest ~/latest --current-name empty_metrics"
    )

    assert spark.read.parquet(f"{tmp_path}/lookups").first().status == "failed"
    assert (
        spark.table("empty_history").count()
        == spark.table("empty_metrics").count()
        == 0
    )


def test_locked_table_returns_busy_exit_code(spark, tmp_path, run):
    with SnapshotTable(spark, str(tmp_path)).writer():
        run("compact --table ~", status=cli.EXIT_BUSY)


def test_named_query_runs_as_of_given_run_time(spark, tmp_path, run):
    write_dataset(tmp_path, {"video_snapshots": scenario.STORED_SNAPSHOTS})
    run(
        "query recent_video_performance --data ~ --run-time 2024-02-17T00:00:00Z --output ~/recent"
    )
    assert list(
        collect_multiset(spark.read.parquet(f"{tmp_path}/recent"), "video_id")
    ) == [("a3",)]


@pytest.mark.parametrize(
    "line",
    [
        "ingest --table ~ --landing ~",
        "refresh --table ~ --landing ~ --run-time 2024-01-30T12:00:00",
        "stream discovery --landing ~ --table ~ --progress ~",
        "query channel_scorecard --data ~ --run-time 2024-01-30T12:00:00Z",
    ],
)
def test_rejects_incomplete_or_conflicting_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(NAMED_QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_jobs_run_from_page_tables_into_bucketed_table(spark, tmp_path, run):
    for endpoint in ENDPOINTS:
        land_pages(
            scenario.make_landed_pages(spark).load(endpoint),
            get_endpoint_dir(f"{tmp_path}/landing", endpoint),
        )

    run("create --table ~/table --buckets 2")
    run("load-pages --landing ~/landing --page-tables ~/pages")
    (report,) = run(
        "recover --table ~/table --page-tables ~/pages --channels cB --run-time 2024-01-30T12:00:00Z"
    )
    run("reindex --table ~/table")
    run("unpublish --table ~/table")

    assert report == {
        "damaged_files": [],
        "surviving_rows": 0,
        "added_rows": 2,
        "rejected_rows": 0,
        "final_rows": 2,
    }
    assert "bucket" in spark.read.parquet(f"{tmp_path}/table").columns


def test_crawl_resumes_and_fetch_details_isolates_failing_video(
    spark, tmp_path, run, monkeypatch
):
    # The API key and the service responses are fake.
    def send(request):
        next_token = (
            "more" if request.endpoint == "search" and not request.page_token else None
        )
        return 500 if "bad" in request.request_key else 200, json.dumps(
            {"nextPageToken": next_token}
        )

    (tmp_path / "key").write_text("made-up-key")
    monkeypatch.setattr(
        cli,
        "LiveService",
        lambda *_: LiveService(send, 1, RetryPolicy(first_wait=0), 1),
    )
    spark.sql("SELECT 'search' AS endpoint, 'cA' AS request_key").write.parquet(
        f"{tmp_path}/listings"
    )
    spark.sql("SELECT explode(array('bad', 'good')) AS video_id").write.parquet(
        f"{tmp_path}/videos"
    )
    service_args = (
        "--landing ~/landing --service-url https://video.invalid --api-key-file ~/key"
    )
    crawl_command = f"crawl --progress ~/progress --call-log ~/calls {service_args}"

    assert not run(
        f"{crawl_command} --listings ~/listings --most-passes 1", cli.EXIT_INCOMPLETE
    )[0]["finished"]
    assert run(crawl_command) == [{"finished": True, "unfinished_listings": 0}]
    assert spark.read.parquet(f"{tmp_path}/calls").count() == 2
    assert run(
        f"fetch-details --videos ~/videos {service_args}", cli.EXIT_INCOMPLETE
    ) == [{"absent": 1, "failed": 1}]
