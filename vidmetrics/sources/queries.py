"""Named queries that read, parse and fetch data from a dataset directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.operators.listings import (
    dedupe_pages,
    explode_page_items,
    scan_search_results,
)
from vidmetrics.operators.snapshots import union_batches
from vidmetrics.operators.videos import get_current_videos, flatten_payloads
from vidmetrics.schemas import (
    ENDPOINTS,
    PLAYLIST_ITEMS,
    PLAYLISTS,
    SEARCH,
    VIDEOS,
    Endpoint,
)
from vidmetrics.scratch import new_scratch_path
from vidmetrics.session import clone_session
from vidmetrics.sources.calls import parse_calls
from vidmetrics.sources.crawl import Crawl, compare_runs
from vidmetrics.sources.dataset import DEFAULT_RUN_TIME, Dataset
from vidmetrics.sources.fetch import (
    fetch_pages,
    build_listing_report,
    build_listings,
    build_video_batch_report,
)
from vidmetrics.sources.pages import land_pages, read_pages
from vidmetrics.sources.services import ReplayService

PAGED_ENDPOINTS = (PLAYLISTS, PLAYLIST_ITEMS, SEARCH)


def flatten_video_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write video pages as JSON Lines, read them back and flatten each payload into a typed row."""
    landing_dir = new_scratch_path(spark, "video-pages")
    land_pages(Dataset(spark, data_dir).pages.videos, landing_dir)
    pages = dedupe_pages(read_pages(spark.read, landing_dir, VIDEOS))
    return flatten_payloads(explode_page_items(pages), "fetched_at", "item_position")


def current_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest details of each video as a typed row, with null for malformed fields."""
    return get_current_videos(Dataset(spark, data_dir).pages.videos)


def current_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos found by each channel's most recent search."""
    return scan_search_results(Dataset(spark, data_dir).pages.search)


def parse_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged call's outcome and content, distinguishing malformed bodies and errors from empty pages."""
    return parse_calls(Dataset(spark, data_dir).calls)


def fetch_video_batches(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Replay the logged video detail requests and report attempts and missing videos."""
    calls = Dataset(spark, data_dir).calls.filter(
        (F.col("endpoint") == VIDEOS.name) & F.col("page_token").isNull()
    )
    listings = build_listings(calls, VIDEOS, "request_key")
    return build_video_batch_report(
        fetch_pages(
            listings, ReplayService(calls), new_scratch_path(spark, "landing"), run_time
        )
    )


def fetch_listing_pages(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Replay the logged listings by following their page tokens, and return one row per page."""
    calls = Dataset(spark, data_dir).calls.filter(
        F.col("endpoint").isin([endpoint.name for endpoint in PAGED_ENDPOINTS])
    )
    listings = _get_logged_listings(calls, PAGED_ENDPOINTS)
    return build_listing_report(
        fetch_pages(
            listings, ReplayService(calls), new_scratch_path(spark, "landing"), run_time
        )
    )


def resume_unfinished_listings(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each recorded listing after an initial run and after a second run that retries the failed ones.

    The initial run is interrupted after one pass over the first pages. Each restart uses a new session and recovers
    its state only from the checkpoint directory.
    """
    landing_dir = new_scratch_path(spark, "landing")
    checkpoint_dir = new_scratch_path(spark, "progress")
    calls = Dataset(spark, data_dir).table("service_calls")
    single_page_service = ReplayService(calls, pages_per_pass=1)
    finished = Crawl(spark, checkpoint_dir, run_time).run(
        single_page_service, landing_dir, _get_logged_listings(calls), most_passes=1
    )
    for _ in range(1 if finished else 2):
        session = clone_session(spark)
        Crawl(session, checkpoint_dir, run_time).run(
            Dataset(session, data_dir).service.listings, landing_dir
        )
    return compare_runs(Crawl(spark, checkpoint_dir, run_time), landing_dir)


def _get_logged_listings(
    calls: DataFrame, endpoints: Sequence[Endpoint] = ENDPOINTS
) -> DataFrame:
    return union_batches(
        *(
            build_listings(
                calls.filter(F.col("endpoint") == endpoint.name),
                endpoint,
                "request_key",
            )
            for endpoint in endpoints
        )
    )
