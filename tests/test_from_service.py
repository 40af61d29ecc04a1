"""End-to-end tests from fetch to merge. The service and its failures are simulated; no test opens a connection."""

from __future__ import annotations

import json

import pytest

from tests import scenario
from tests.support import Stop, at, collect_multiset, make_channel, make_df, rows, stop
from vidmetrics.operators.channels import compute_high_water_marks
from vidmetrics.plans.from_service import fetch_and_run_daily_jobs, onboard_channels
from vidmetrics.plans.harvest import Source
from vidmetrics.schemas import SNAPSHOT_SCHEMA, TABLE_SCHEMAS
from vidmetrics.sinks.lease import TableBusyError
from vidmetrics.sinks.runs import RunDirectory
from vidmetrics.sinks.tables import SnapshotTable
from vidmetrics.sources.pages import Pages
from vidmetrics.sources.paging import RetryPolicy
from vidmetrics.sources.services import LiveService

CHANNELS_BY_HANDLE = {
    "@a": [make_channel("cA", "Channel A", "uA")],
    "@b": [make_channel("cB", "Channel B", "uB")],
    "@closed": [make_channel("cC", None, None)],
}


@pytest.fixture
def table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    table.append(make_df(spark, scenario.STORED_SNAPSHOTS, SNAPSHOT_SCHEMA))
    return table


@pytest.fixture
def source(tmp_path):
    """Return a factory for a stub source that serves the scenario data, two items per page.

    Requests matching the factory's `should_fail` predicate get an HTTP 503.
    """
    listings = scenario.LISTINGS | {
        "channels": scenario.LISTINGS["channels"] | CHANNELS_BY_HANDLE
    }
    payloads = scenario.PAYLOADS

    def make_source(should_fail=lambda request: False):
        def send(request):
            if should_fail(request):
                return 503, ""
            if request.endpoint == "videos":
                videos = [
                    payloads[key]
                    for key in request.request_key.split(",")
                    if key in payloads
                ]
                return 200, json.dumps({"items": videos})
            items = listings[request.endpoint].get(request.request_key, [])
            offset = int(request.page_token or 0)
            next_token = str(offset + 2) if items[offset + 2 :] else None
            return 200, json.dumps(
                {"items": items[offset : offset + 2], "nextPageToken": next_token}
            )

        return Source(
            LiveService(send, 2, RetryPolicy(first_wait=0)), str(tmp_path / "landing")
        )

    return make_source


def marks(table):
    return dict(
        collect_multiset(
            compute_high_water_marks(table.read()), "channel_id", "high_water_mark"
        ).elements()
    )


def test_failed_search_page_defers_channel_until_next_run(spark, table, source):
    channel_lists_df = scenario.channel_lists(spark)
    flaky_source = source(lambda request: request[:3] == ("search", "cA", "2"))

    result = fetch_and_run_daily_jobs(
        flaky_source, channel_lists_df, table.root.uri, scenario.RUN_TIME
    )

    assert rows(result.held_back) == [
        {
            "channel_id": "cA",
            "endpoint": "search",
            "request_key": "cA",
            "state": "failed",
        }
    ]
    assert marks(table) == {"cA": at("2024-01-20"), "cB": at("2024-01-29 12:00")}
    assert [report.batch_rows for report in result.reports] == [
        1,
        3,
    ], "the held channel's videos are still refreshed"

    assert fetch_and_run_daily_jobs(
        source(), channel_lists_df, table.root.uri, at("2024-01-31 12:00")
    ).held_back.isEmpty()
    assert marks(table)["cA"] == at("2024-01-25")


def test_failed_video_details_still_defer_channels_in_resumed_run(
    spark, table, source, monkeypatch
):
    channel_lists_df = scenario.channel_lists(spark)
    no_details_source = source(lambda request: request.endpoint == "videos")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RunDirectory, "merge", stop)
        fetch_and_run_daily_jobs(
            no_details_source, channel_lists_df, table.root.uri, scenario.RUN_TIME
        )

    details_only_source = source(lambda request: request.endpoint != "videos")
    result = fetch_and_run_daily_jobs(
        details_only_source, channel_lists_df, table.root.uri, scenario.RUN_TIME
    )

    assert set(collect_multiset(result.held_back, "channel_id", "endpoint")) == {
        ("cA", "videos"),
        ("cB", "videos"),
    }
    assert [(report.outcome, report.batch_rows) for report in result.reports] == [
        ("succeeded", 0),
        ("succeeded", 2),
    ]


def test_concurrent_run_is_rejected_before_fetching(spark, table, source, tmp_path):
    with table.writer(), pytest.raises(TableBusyError):
        fetch_and_run_daily_jobs(
            source(), scenario.channel_lists(spark), table.root.uri, scenario.RUN_TIME
        )
    assert not (tmp_path / "landing").exists()


def test_onboarding_reports_every_lookup_and_adds_no_duplicate_videos(
    spark, table, source
):
    handles = [None, "", "@a", "@a", "@A", "@b", "@closed", "@down"]
    handles_df = make_df(
        spark,
        [{"lookup_id": n, "handle": handle} for n, handle in enumerate(handles)],
        TABLE_SCHEMAS["handle_lookups"],
    )

    def run_onboarding(source_config):
        lookups_df = onboard_channels(
            source_config, handles_df, table.root.uri, scenario.RUN_TIME
        ).lookups
        return [tuple(row)[2:] for row in lookups_df.orderBy("lookup_id").collect()]

    assert run_onboarding(
        source(lambda request: request.request_key in ("@down", "uB"))
    ) == [
        *[(None, "blank", None, None)] * 2,
        *[("cA", "loaded", 2, 7)] * 2,
        (None, "unknown", None, None),
        ("cB", "held_back", 0, 0),
        ("cC", "untracked", 0, 0),
        (None, "failed", None, None),
    ]
    assert run_onboarding(source())[3:6:2] == [
        ("cA", "loaded", 0, 7),
        ("cB", "loaded", 2, 2),
    ]
    landed_keys = collect_multiset(
        Pages.from_landing(spark, source().landing).channels, "request_key"
    )
    assert sorted(key for (key,) in landed_keys.elements()) == [
        "@A",
        "@a",
        "@b",
        "@closed",
        "@down",
        "cA",
        "cB",
        "cC",
    ]
