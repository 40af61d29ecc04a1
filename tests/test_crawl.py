"""Tests for resuming interrupted and failed fetches, using a fake service with no network access."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace

import pytest

from tests import scenario
from tests.support import Stop, at, collect_multiset, make_df, payload, rows, stop
from vidmetrics.plans.harvest import FetchSession, Source, fetch_video_details
from vidmetrics.schemas import PLAYLISTS, TEXT, build_struct_type
from vidmetrics.sources import crawl as crawling
from vidmetrics.sources.bisection import BisectingService
from vidmetrics.sources.crawl import Crawl, compare_runs
from vidmetrics.sources.fetch import build_listings
from vidmetrics.sources.pages import Pages
from vidmetrics.sources.paging import RetryPolicy
from vidmetrics.sources.services import LiveService

# Page tokens for each listing, one character per page after the first.
PAGE_CHAINS = {
    "short": "",
    "long": "abc",
    "flaky": "axb",
    "looping": "axa",
    "down": "y",
}


class CrawlHarness:
    """Provides landing and progress directories and a fake service that logs every request to a file."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = str(folder / "landing")
        self.progress = str(folder / "progress")
        self._calls = folder / "calls"

    def service(self, failing=(), pages_per_pass=100):
        log_path = str(self._calls)
        chains = PAGE_CHAINS
        template = payload(None)

        def send(request):
            ids = request.request_key.split(",")
            should_fail = any(value in failing for value in (request.page_token, *ids))
            with open(log_path, "a") as log_file:
                print(
                    json.dumps(
                        [request.request_key, request.page_token, not should_fail]
                    ),
                    file=log_file,
                )
            if should_fail:
                return 500, "made-up refusal"
            if request.endpoint == "videos":
                return 200, json.dumps(
                    {
                        "items": [
                            template | {"id": video_id}
                            for video_id in ids
                            if video_id != "gone"
                        ]
                    }
                )
            chain = chains[request.request_key]
            next_index = (
                chain.index(request.page_token) + 1 if request.page_token else 0
            )
            return 200, json.dumps(
                {
                    "items": [None, {"id": "p"}],
                    "nextPageToken": chain[next_index : next_index + 1],
                }
            )

        return LiveService(send, 2, RetryPolicy(first_wait=0), pages_per_pass)

    def calls(self, answered):
        log_entries = map(json.loads, self._calls.read_text().splitlines())
        return Counter((key, token) for key, token, ok in log_entries if ok == answered)

    def restart(self):
        """Reopen the crawl in a new Spark session with a later run time."""
        return Crawl(self.spark.newSession(), self.progress, at("2024-03-01"))

    def listings(self, *keys):
        return build_listings(
            make_df(
                self.spark, [{"key": key} for key in keys], build_struct_type(key=TEXT)
            ),
            PLAYLISTS,
            "key",
        )

    def landed(self):
        pages_df = (
            Pages.from_landing(self.spark, self.landing)
            .as_of(scenario.RUN_TIME)
            .playlists
        )
        return collect_multiset(pages_df, "request_key", "page_no")


@pytest.fixture
def site(spark, tmp_path):
    return CrawlHarness(spark, tmp_path)


def videos(spark, video_ids):
    records = [
        {"video_id": video_id, "channel_id": f"channel of {video_id}"}
        for video_id in video_ids
    ]
    return make_df(spark, records, build_struct_type(video_id=TEXT, channel_id=TEXT))


def test_interrupted_run_resumes_and_next_run_retries_failed_listings(spark, site):
    crawl = Crawl(spark, site.progress, scenario.RUN_TIME)
    failing_service = site.service(("x", "y"), pages_per_pass=2)
    assert not crawl.run(
        failing_service,
        site.landing,
        site.listings(*PAGE_CHAINS, "long", None),
        most_passes=1,
        listings_per_pass=3,
    )
    assert 0 < len(site.landed()) == len(site.calls(answered=True)) < 8

    assert site.restart().run(failing_service, site.landing)
    assert set(collect_multiset(crawl.unfinished(), "request_key", "page_no")) == {
        ("flaky", 2),
        ("looping", 2),
        ("down", 1),
    }
    assert site.restart().run(site.service(("y",)), site.landing)

    assert sorted(row[1:] for row in compare_runs(crawl, site.landing).collect()) == [
        ("down", "failed", "failed", 6, 5, 1, 0, 2),
        ("flaky", "failed", "end", 7, 2, 2, 2, 8),
        ("long", "end", "end", 4, 0, 4, 0, 8),
        ("looping", "failed", "loop", 7, 1, 2, 1, 6),
        ("short", "end", "end", 1, 0, 1, 0, 2),
    ]
    assert set(site.calls(answered=True).values()) == set(site.landed().values()) == {1}
    assert collect_multiset(
        spark.read.parquet(f"{site.progress}/unfinished"), "run", "state"
    ) == {(1, "failed"): 3, (2, "failed"): 1, (2, "loop"): 1}


@pytest.mark.parametrize("step", ["replace_output", "land_answers"])
def test_crash_after_write_does_not_duplicate_requests_or_pages(
    spark, site, monkeypatch, step
):
    original_write = getattr(crawling, step)
    service = site.service(pages_per_pass=2)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(crawling, step, lambda *args: stop(original_write(*args)))
        Crawl(spark, site.progress, scenario.RUN_TIME).run(
            service, site.landing, site.listings("long")
        )

    site.restart().run(service, site.landing)

    assert site.calls(answered=True) == {
        ("long", token): 1 for token in (None, "a", "b", "c")
    }
    assert site.landed() == {("long", page_no): 1 for page_no in range(4)}


def test_detects_pagination_loop_longer_than_token_history(spark, site, monkeypatch):
    monkeypatch.setattr(crawling, "REMEMBERED_TOKENS", 1)
    crawl = Crawl(spark, site.progress, scenario.RUN_TIME)
    crawl.run(
        site.service(pages_per_pass=1),
        site.landing,
        site.listings("looping"),
        most_passes=1,
    )
    monkeypatch.setitem(PAGE_CHAINS, "looping", "abca")
    crawl.run(site.service(pages_per_pass=2), site.landing)
    assert list(collect_multiset(crawl.unfinished(), "state", "page_no")) == [
        ("loop", 3)
    ]
    assert site.landed() == {("looping", page_no): 1 for page_no in range(4)}


def test_isolates_failing_ids_and_writes_other_videos_once(spark, site):
    valid_ids = [f"v{i:02}" for i in range(60)]
    source = Source(site.service(failing=("v07 bad", "v55 bad")), site.landing)

    outcomes_df = fetch_video_details(
        source,
        videos(spark, [*valid_ids * 2, "v07 bad", "v55 bad", "gone", None]),
        scenario.RUN_TIME,
    )

    assert collect_multiset(outcomes_df, "outcome", "view_count") == {
        ("returned", 1): 60,
        ("failed", None): 2,
        ("absent", None): 1,
    }
    landed_df = Pages.from_landing(spark, site.landing).videos.selectExpr(
        "explode(items.id) AS id"
    )
    assert collect_multiset(landed_df, "id") == {
        (video_id,): 1 for video_id in valid_ids
    }
    failed_df = spark.read.parquet(f"{site.landing}/_failed_videos/*")
    assert sorted(map(tuple, failed_df.collect())) == [
        (video_id, 5, "HTTP 500: made-up refusal")
        for video_id in ("v07 bad", "v55 bad")
    ]
    failed_calls = site.calls(answered=False)
    assert (
        set(failed_calls.values()) == {5}
        and len(failed_calls) + len(site.calls(answered=True)) <= 2 + 12 + 8
    )


def test_failing_id_blocks_only_its_channel_and_refetch_requests_only_pending_ids(
    spark, site
):
    source = Source(
        BisectingService(site.service(failing=("b",))),
        site.landing,
        progress=site.progress,
    )
    first_session = FetchSession(spark, source, scenario.RUN_TIME)
    first_session.details(videos(spark, "abc"))
    assert [row["channel_id"] for row in rows(first_session.holdups())] == [
        "channel of b"
    ]

    second_session = FetchSession(
        spark,
        replace(source, service=BisectingService(site.service())),
        scenario.RUN_TIME,
    )
    second_session.details(videos(spark, "Aabc"))

    assert second_session.holdups().isEmpty() and collect_multiset(
        second_session.video_outcomes(), "outcome"
    ) == {("returned",): 4}
    assert site.calls(answered=True) == {(video_id, None): 1 for video_id in "Aabc"}
