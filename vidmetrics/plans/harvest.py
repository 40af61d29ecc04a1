"""Fetch all pages that the daily jobs need from the video service."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.functions import format_utc, requested_ids
from vidmetrics.functions.times import format_path_timestamp
from vidmetrics.operators.channels import (
    parse_configured_channels,
    get_tracked_channels,
    with_cutoffs,
)
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.listings import scan_playlists, scan_search_results
from vidmetrics.operators.requests import batch_video_ids
from vidmetrics.operators.snapshots import (
    REFRESH_DAYS,
    get_known_video_ids,
    union_batches,
)
from vidmetrics.operators.videos import get_current_videos
from vidmetrics.plans.backfill import find_missing_uploads
from vidmetrics.schemas import (
    CHANNELS,
    PLAYLIST_ITEMS,
    PLAYLISTS,
    SEARCH,
    TEXT,
    VIDEOS,
    Endpoint,
    empty_table,
    build_struct_type,
)
from vidmetrics.scratch import materialize
from vidmetrics.sinks.exports import replace_output
from vidmetrics.sinks.lease import MAX_JOB_SECONDS
from vidmetrics.sinks.tables import SnapshotTable, TableOrLocation
from vidmetrics.sources.bisection import BisectingService, get_failed_videos
from vidmetrics.sources.crawl import Crawl
from vidmetrics.sources.fetch import (
    UNFINISHED_STATES,
    fetch_pages,
    build_listings,
    build_call_log,
    count_page_items,
)
from vidmetrics.sources.pages import Pages
from vidmetrics.sources.services import LISTING_COLUMNS, Service

# An unfinished listing that blocks a channel. Its `state` is `failed` or `loop`.
BLOCKED_LISTING_SCHEMA = build_struct_type(
    channel_id=TEXT, endpoint=TEXT, request_key=TEXT, state=TEXT
)


@dataclass(frozen=True)
class Source:
    """The service, the landing directory for its pages, and an optional call log that records every attempt.

    If a `progress` directory is set, repeating a fetch with the same fetch time only sends the outstanding requests.
    """

    service: Service
    landing: str
    call_log: str | None = None
    progress: str | None = None


class FetchSession:
    """Runs the steps of a single fetch. Each step requests only what earlier steps found and may be called once."""

    def __init__(self, spark: SparkSession, source: Source, fetched_at: datetime):
        self.spark = spark
        self.source = source
        self.fetched_at = fetched_at
        self._requests: list[DataFrame] = []
        self._holdups = empty_table(spark, BLOCKED_LISTING_SCHEMA)
        self._videos = empty_table(spark, build_struct_type(video_id=TEXT))

    @property
    def pages(self) -> Pages:
        """The pages this session has written to the landing directory so far."""
        return Pages.from_landing(self.spark, self.source.landing, self.fetched_at)

    @property
    def requests(self) -> DataFrame:
        """One row per request made so far."""
        return union_batches(*self._requests)

    def fetch(self, *listings: DataFrame) -> DataFrame:
        """Fetch the listings into the landing directory and return the last request of each unfinished listing."""
        if crawl := self._next_crawl():
            crawl.run(
                self.source.service, self.source.landing, union_batches(*listings)
            )
            requests = crawl.outcomes()
        else:
            requests = fetch_pages(
                union_batches(*listings),
                self.source.service,
                self.source.landing,
                self.fetched_at,
            )
        self._requests.append(requests)
        if self.source.call_log is not None:
            build_call_log(requests).write.mode("append").parquet(self.source.call_log)
        return requests.filter(F.col("state").isin(*UNFINISHED_STATES)).select(
            "endpoint", "request_key", "state"
        )

    def channels(self, channel_lists: DataFrame) -> DataFrame:
        """Fetch the configured channels and return the tracked ones."""
        unfinished = self.fetch(
            build_listings(
                parse_configured_channels(channel_lists), CHANNELS, "channel_id"
            )
        )
        self._hold_up(unfinished.withColumn("channel_id", F.col("request_key")))
        return materialize(get_tracked_channels(channel_lists, self.pages.channels))

    def listings(
        self,
        channels: DataFrame,
        *,
        marks: DataFrame | None = None,
        uploads: bool = False,
    ) -> None:
        """Fetch the channels' playlists and entries, plus optional search results since `marks` and `uploads`."""
        channel_listings = [build_listings(channels, PLAYLISTS, "channel_id")]
        if marks is not None:
            cutoffs = with_cutoffs(channels, marks, self.fetched_at)
            channel_listings.append(
                build_listings(
                    cutoffs, SEARCH, "channel_id", published_after=format_utc("cutoff")
                )
            )
        self._hold_up(
            self.fetch(*channel_listings).withColumn("channel_id", F.col("request_key"))
        )

        playlists = scan_playlists(self.pages.playlists).select(
            "channel_id", F.col("playlist_id").alias("request_key")
        )
        if uploads:
            playlists = playlists.union(
                channels.select("channel_id", "uploads_playlist_id")
            )
        self._hold_up(
            lookup_join(
                playlists, self._fetch_keys(playlists, PLAYLIST_ITEMS), ["request_key"]
            )
        )

    def details(self, videos: DataFrame) -> None:
        """Fetch the details of each distinct `video_id`. A failed request blocks the channels of its videos."""
        self._videos = pending_ids = get_known_video_ids(videos)
        if crawl := self._next_crawl():
            submitted_ids = crawl.listings().select(
                F.explode(requested_ids("request_key")).alias("video_id")
            )
            pending_ids = pending_ids.join(submitted_ids, "video_id", "left_anti")
        unfinished = self._fetch_keys(batch_video_ids(pending_ids), VIDEOS)
        failed_videos = unfinished.withColumn(
            "video_id", F.explode(requested_ids("request_key"))
        )
        self._hold_up(
            lookup_join(
                videos.select("channel_id", "video_id"), failed_videos, ["video_id"]
            )
        )

    def holdups(self) -> DataFrame:
        """Return one `BLOCKED_LISTING_SCHEMA` row per channel and unfinished listing so far."""
        self._holdups = materialize(self._holdups.distinct())
        return self._holdups

    def unhindered(self, channels: DataFrame) -> DataFrame:
        """Return the channels that have no unfinished listings so far."""
        return channels.join(
            self.holdups().select("channel_id").distinct(), "channel_id", "left_anti"
        )

    def listing_outcomes(self) -> DataFrame:
        """Return each listing's `state` and `attempts`, and the `page_count` and `item_count` of its landed pages."""
        requests_with_counts = self.requests.join(
            count_page_items(self.pages), [*LISTING_COLUMNS, "page_no"], "left"
        )
        return requests_with_counts.groupBy(*LISTING_COLUMNS).agg(
            F.max_by("state", "page_no").alias("state"),
            F.sum("attempts").alias("attempts"),
            F.count("item_count").alias("page_count"),
            F.coalesce(F.sum("item_count"), F.lit(0)).alias("item_count"),
        )

    def video_outcomes(self) -> DataFrame:
        """Return each requested video's `outcome` (`returned`, `absent` or `failed`) and its payload fields."""
        payloads = get_current_videos(self.pages.videos)
        failed = (
            get_failed_videos(self.requests)
            .select("video_id", F.lit("failed").alias("given_up"))
            .distinct()
        )
        returned = payloads.withColumn("came_back", F.lit("returned"))
        outcome = F.coalesce("came_back", "given_up", F.lit("absent")).alias("outcome")
        requested_videos = self._videos.join(returned, "video_id", "left").join(
            failed, "video_id", "left"
        )
        return requested_videos.select(
            "video_id", outcome, *payloads.drop("video_id").columns
        )

    def outcomes(self) -> DataFrame:
        """Return `listing_outcomes` with the batched video requests replaced by one row per video."""
        videos = self.video_outcomes().select(
            F.lit(VIDEOS.name).alias("endpoint"),
            F.col("video_id").alias("request_key"),
            F.col("outcome").alias("state"),
            (F.col("outcome") == "returned").cast("long").alias("item_count"),
        )
        listings = self.listing_outcomes().filter(F.col("endpoint") != VIDEOS.name)
        return listings.unionByName(videos, allowMissingColumns=True)

    def figures(self) -> DataFrame:
        """Return per-endpoint counts of listings, unfinished listings, attempts, pages and items so far."""
        by_endpoint = self.listing_outcomes().groupBy("endpoint")
        return by_endpoint.agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("state").isin(*UNFINISHED_STATES)).alias(
                "unfinished_listings"
            ),
            F.sum("attempts").alias("attempts"),
            F.sum("page_count").alias("pages"),
            F.sum("item_count").alias("items"),
        )

    def _next_crawl(self) -> Crawl | None:
        """Return the `Crawl` that checkpoints the next step, or None if the source has no progress directory."""
        if self.source.progress is None:
            return None
        folder = f"{self.source.progress}/{format_path_timestamp(self.fetched_at)}/step-{len(self._requests)}"
        return Crawl(self.spark, folder, self.fetched_at)

    def _fetch_keys(self, request_keys: DataFrame, endpoint: Endpoint) -> DataFrame:
        return self.fetch(build_listings(request_keys, endpoint, "request_key"))

    def _hold_up(self, blocked_listings: DataFrame) -> None:
        self._holdups = self._holdups.union(
            blocked_listings.select(*BLOCKED_LISTING_SCHEMA.names)
        )


def fetch_job_inputs(
    source: Source,
    channel_lists: DataFrame,
    location: TableOrLocation,
    run_time: datetime,
    *,
    days: int = REFRESH_DAYS,
    for_backfill: bool = False,
) -> FetchSession:
    """Fetch the pages to ingest and refresh the table at `location`, plus full upload histories if `for_backfill`.

    Fetches channels first, then their playlists and new videos, then playlist entries, and finally the details of
    videos that are new, due for refresh or missing. A video needed by several jobs is requested once. The table is
    locked only while reading its high-water marks, due videos and index.
    """
    table = SnapshotTable.at(channel_lists.sparkSession, location)
    fetch_session = FetchSession(table.spark, source, run_time)
    channels = fetch_session.channels(channel_lists)
    with table.writer(wait_seconds=MAX_JOB_SECONDS):
        marks = materialize(table.marks())
    fetch_session.listings(channels, marks=marks, uploads=for_backfill)
    videos_to_fetch = [scan_search_results(fetch_session.pages.search)]
    with table.writer(wait_seconds=MAX_JOB_SECONDS):
        if for_backfill:
            videos_to_fetch.append(
                materialize(
                    find_missing_uploads(
                        channels, fetch_session.pages, table.video_index()
                    )
                )
            )
        videos_to_fetch.append(
            materialize(
                table.recent_rows(run_time, days)
                .select("channel_id", "video_id")
                .distinct()
            )
        )
    fetch_session.details(
        union_batches(*(df.select("channel_id", "video_id") for df in videos_to_fetch))
    )
    return fetch_session


def fetch_video_details(
    source: Source, videos: DataFrame, fetched_at: datetime
) -> DataFrame:
    """Fetch the payload of each `video_id` in `videos`, bisecting failed requests to isolate bad ids.

    An id is marked as failed only after a request for that id alone fails. Failed ids and their errors are written to
    `<landing>/_failed_videos/<timestamp>`. Returns `FetchSession.video_outcomes`.
    """
    fetch_session = FetchSession(
        videos.sparkSession,
        replace(source, service=BisectingService(source.service)),
        fetched_at,
    )
    fetch_session.details(
        videos.select("video_id", F.lit(None).cast(TEXT).alias("channel_id")).dropna(
            subset="video_id"
        )
    )
    replace_output(
        get_failed_videos(fetch_session.requests),
        f"{source.landing}/_failed_videos/{format_path_timestamp(fetched_at)}",
    )
    return fetch_session.video_outcomes()
