"""Tests for API fetching. Services, responses and the API key are fake; no test opens a connection."""

from __future__ import annotations

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests import scenario
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    make_df,
    payload,
    rows,
    run_sql,
    write_dataset,
)
from vidmetrics.definitions import load_definition
from vidmetrics.operators.channels import compute_high_water_marks
from vidmetrics.plans.backfill import build_backfill_rows
from vidmetrics.plans.harvest import Source, fetch_job_inputs
from vidmetrics.plans.ingest import build_ingest_rows
from vidmetrics.plans.queries import harvest_live_service
from vidmetrics.plans.refresh import due_videos, build_refresh_rows
from vidmetrics.schemas import PLAYLISTS, SNAPSHOT_SCHEMA, TEXT, build_struct_type
from vidmetrics.sinks.tables import create_working_copy
from vidmetrics.sources import paging, transport
from vidmetrics.sources.dataset import Dataset
from vidmetrics.sources.fetch import (
    fetch_pages,
    build_listing_report,
    build_listings,
    build_call_log,
)
from vidmetrics.sources.pages import Pages
from vidmetrics.sources.paging import (
    LiveClient,
    PageRequest,
    RetryPolicy,
    retry_until_success,
)
from vidmetrics.sources.services import LiveService, ReplayService

NO_BACKOFF_POLICY = RetryPolicy(first_wait=0)
CURSOR = {"endpoint": "playlists", "request_key": "cA", "published_after": None}


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(paging, "sleep", sleep_durations.append)
    return sleep_durations


def fetch_with_stub_responses(*responses):
    response_iter = iter(responses)

    def send(_):
        response = next(response_iter)
        if isinstance(response, Exception):
            raise response
        return response

    return LiveClient(send, CURSOR).replies(None)


def test_retries_all_failure_types_with_exponential_backoff(waits):
    responses = fetch_with_stub_responses(
        TimeoutError(),
        (503, "{}"),
        (200, '{"items": ['),
        (200, "[]"),
        (200, '{"nextPageToken": "t"}'),
    )
    *failures, success = retry_until_success(responses, RetryPolicy())
    assert [failure.http_status for failure in failures] == [None, 503, 200, 200]
    assert (success.ok, success.next_page_token, waits) == (True, "t", [2, 4, 8, 10])


def test_retries_stop_after_five_attempts_without_final_sleep(waits):
    attempts = retry_until_success(
        fetch_with_stub_responses(*[(500, "")] * 5, (200, "{}")), RetryPolicy()
    )
    assert ([attempt.ok for attempt in attempts], len(waits)) == ([False] * 5, 4)


def test_unexpected_transport_exception_propagates():
    with pytest.raises(KeyError):
        next(fetch_with_stub_responses(KeyError("bug")))


def test_request_url_includes_api_key_cutoff_and_page_token():
    http = transport.HttpTransport("https://video.invalid/v3/", "made-up-key")
    search_url = urlsplit(
        http.url(PageRequest("search", "c&A", "t1", "2024-01-20T00:00:00Z"))
    )
    handle_params = dict(
        parse_qsl(
            urlsplit(http.url(PageRequest("channels", "@name", None, None))).query
        )
    )

    assert search_url.path == "/v3/search"
    expected_params = {
        "channelId": "c&A",
        "pageToken": "t1",
        "publishedAfter": "2024-01-20T00:00:00Z",
        "key": "made-up-key",
    }
    assert expected_params.items() <= set(parse_qsl(search_url.query))
    assert set(handle_params) == {"part", "forHandle", "key"}
    assert "made-up-key" not in repr(http)


def test_http_error_is_returned_as_status_and_body(monkeypatch):
    def raise_forbidden(url, timeout):
        raise HTTPError(url, 403, "Forbidden", None, io.BytesIO(b"no quota"))

    monkeypatch.setattr(transport.urllib.request, "urlopen", raise_forbidden)
    http = transport.HttpTransport("https://video.invalid", "made-up-key")
    assert http(PageRequest("videos", "a,b", None, None)) == (403, "no quota")


@pytest.mark.parametrize("pages_per_pass", [2, 100])
def test_complete_failed_and_looping_listings_land_idempotently_and_replay(
    spark, tmp_path, pages_per_pass
):
    token_chains = {"long": "abc", "broken": "a!", "looping": "abca"}
    call_counter = spark.sparkContext.accumulator(0)

    def send(request):
        call_counter.add(1)
        if request.page_token == "!":
            return 500, ""
        tokens = token_chains[request.request_key]
        next_index = tokens.index(request.page_token) + 1 if request.page_token else 0
        return 200, json.dumps(
            {
                "items": [{"id": request.page_token}],
                "nextPageToken": tokens[next_index : next_index + 1],
            }
        )

    listings_df = build_listings(
        make_df(
            spark,
            [{"key": key} for key in [*token_chains, "long", None]],
            build_struct_type(key=TEXT),
        ),
        PLAYLISTS,
        "key",
    )
    service = LiveService(send, 2, NO_BACKOFF_POLICY, pages_per_pass)
    for _ in range(2):
        requests_df = fetch_pages(
            listings_df, service, str(tmp_path), scenario.RUN_TIME
        )
    calls_after_fetch = call_counter.value

    states = {
        "long": ["more"] * 3 + ["end"],
        "broken": ["more", "more", "failed"],
        "looping": ["more"] * 3 + ["loop"],
    }
    expected = [
        (key, page_no, state)
        for key in sorted(states)
        for page_no, state in enumerate(states[key])
    ]
    assert (
        sorted(
            collect_multiset(requests_df, "request_key", "page_no", "state").elements()
        )
        == expected
    )
    landed_pages = collect_multiset(
        Pages.from_landing(spark, str(tmp_path)).playlists, "request_key", "page_no"
    )
    assert sorted(landed_pages.elements()) == [
        (key, page_no) for key, page_no, state in expected if state != "failed"
    ]

    replayed_df = fetch_pages(
        listings_df,
        ReplayService(build_call_log(requests_df)),
        str(tmp_path),
        scenario.RUN_TIME,
    )
    outcome_cols = ("request_key", "page_no", "attempts", "response_body", "state")
    assert collect_multiset(replayed_df, *outcome_cols) == collect_multiset(
        requests_df, *outcome_cols
    )
    assert (
        call_counter.value == calls_after_fetch
    ), "reading the result makes no further calls"


def test_replay_with_few_pages_per_pass_matches_reference_sql(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, {"api_calls": generate_edge_case_tables(seed=2)["api_calls"]}
    )
    calls_df = Dataset(spark, data_dir).calls.filter(
        "endpoint IN ('playlists', 'playlistItems', 'search')"
    )
    listings_df = calls_df.selectExpr(
        "endpoint", "request_key", "string(null) AS published_after"
    )

    requests_df = fetch_pages(
        listings_df,
        ReplayService(calls_df, pages_per_pass=2),
        str(tmp_path / "landing"),
        scenario.RUN_TIME,
    )

    assert_tables_equal(
        build_listing_report(requests_df).toArrow(),
        run_sql(load_definition("fetch_listing_pages"), data_dir),
    )


def test_fetch_lands_all_inputs_for_ingest_refresh_and_backfill(spark, tmp_path):
    listings = scenario.LISTINGS
    payloads = scenario.PAYLOADS
    publish_times = scenario.PUBLISH_TIMES
    run_time = scenario.RUN_TIME

    def send(request):
        if request.endpoint == "videos":
            return 200, json.dumps(
                {
                    "items": [
                        payloads[key]
                        for key in request.request_key.split(",")
                        if key in payloads
                    ]
                }
            )
        items = listings[request.endpoint].get(request.request_key, [])
        if request.endpoint == "search":
            items = [
                item
                for item in items
                if publish_times[item["id"]["videoId"]] >= request.published_after
            ]
        offset = int(request.page_token or 0)
        return 200, json.dumps(
            {
                "items": items[offset : offset + 2],
                "nextPageToken": str(offset + 2) if items[offset + 2 :] else None,
            }
        )

    channel_lists_df = scenario.channel_lists(spark)
    stored_df = make_df(spark, scenario.STORED_SNAPSHOTS, SNAPSHOT_SCHEMA)
    source = Source(LiveService(send, 2, NO_BACKOFF_POLICY), str(tmp_path / "landing"))
    stats_df = fetch_job_inputs(
        source,
        channel_lists_df,
        create_working_copy(stored_df),
        run_time,
        for_backfill=True,
    ).figures()

    assert {
        row["endpoint"]: (row["listings"], row["pages"], row["items"])
        for row in rows(stats_df)
    } == {
        "channels": (3, 3, 2),
        "playlists": (2, 2, 2),
        "search": (2, 3, 4),
        "playlistItems": (4, 8, 14),
        "videos": (1, 1, 7),
    }
    fetched_pages = Pages.from_landing(spark, str(tmp_path / "landing"))
    all_pages = scenario.make_landed_pages(spark)
    for build_rows in (
        lambda pages: build_ingest_rows(
            channel_lists_df, pages, compute_high_water_marks(stored_df), run_time
        ),
        lambda pages: build_refresh_rows(
            due_videos(stored_df, run_time), pages.videos, run_time
        ),
        lambda pages: build_backfill_rows(channel_lists_df, pages, stored_df, run_time),
    ):
        assert collect_multiset(build_rows(fetched_pages)) == collect_multiset(
            build_rows(all_pages)
        )


def test_replayed_fetch_returns_only_recorded_responses(spark, tmp_path):
    recorded_tables = {
        "channel_config": [{"channel_ids": "cA"}],
        "video_snapshots": scenario.STORED_SNAPSHOTS,
        "service_videos": [
            payload("a2", timeouts=2),
            payload("a2", timeouts=2),
            payload("a3"),
            payload("unasked"),
        ],
    }
    assert sorted(
        map(
            tuple,
            harvest_live_service(
                spark, write_dataset(tmp_path, recorded_tables)
            ).collect(),
        )
    ) == [
        ("channels", "cA", "failed", 0, 0, 0),
        ("videos", "a2", "returned", None, None, 1),
        ("videos", "a3", "returned", None, None, 1),
        ("videos", "a6", "absent", None, None, 0),
    ]
