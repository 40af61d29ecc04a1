"""Spark adapters for the video service that map a DataFrame of cursors to a DataFrame of pages."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from vidmetrics.operators.joins import prefilter_by_keys
from vidmetrics.operators.windows import (
    group_size,
    row_position,
    with_distributed_window,
    top_per_group,
)
from vidmetrics.schemas import (
    BIGINT,
    BOOLEAN,
    TIMESTAMP,
    INT,
    TEXT,
    VIDEOS,
    empty_table,
    build_struct_type,
)
from vidmetrics.scratch import materialize, materialize_with_metrics
from vidmetrics.sources.calls import call_outcome, next_page_token
from vidmetrics.sources.paging import (
    LiveClient,
    Paginator,
    ReplayClient,
    RetryPolicy,
    Transport,
)

LISTING_COLUMNS = ("endpoint", "request_key")
REQUEST_COLUMNS = (*LISTING_COLUMNS, "page_token")

# A cursor marks where a listing starts or resumes. When resuming, it may also include `asked_tokens` (tokens already
# requested) and `spent_attempts` (attempts that earlier runs made for its request).
CURSOR_SCHEMA = build_struct_type(
    endpoint=TEXT, request_key=TEXT, published_after=TEXT, page_no=INT, page_token=TEXT
)
FETCHED_PAGE_SCHEMA = build_struct_type(
    CURSOR_SCHEMA,
    attempts=INT,
    live_calls=ArrayType(
        build_struct_type(called_at=TIMESTAMP, http_status=INT, failed_body=TEXT)
    ),
    answer_call_id=BIGINT,
    response_body=TEXT,
    next_page_token=TEXT,
    state=TEXT,
    paused=BOOLEAN,
)


class Service(Protocol):
    def follow(self, cursors: DataFrame) -> DataFrame:
        """Map `CURSOR_SCHEMA` rows to one `FETCHED_PAGE_SCHEMA` row per request. Calls are made on evaluation."""


@dataclass(frozen=True)
class LiveService:
    """Calls the live API from at most `connections` concurrent tasks to limit its load."""

    transport: Transport
    connections: int = 16
    policy: RetryPolicy = RetryPolicy()
    pages_per_pass: int = 500

    def follow(self, cursors: DataFrame) -> DataFrame:
        client_factory = partial(LiveClient, self.transport)
        paginator = Paginator(
            client_factory,
            self.policy,
            self.pages_per_pass,
            to_arrow_schema(FETCHED_PAGE_SCHEMA),
        )
        return cursors.repartition(self.connections, *LISTING_COLUMNS).mapInArrow(
            paginator, FETCHED_PAGE_SCHEMA
        )


@dataclass(frozen=True)
class ReplayService:
    """Replays a call log: the nth attempt at a request returns the nth call logged for it.

    The log stays distributed. Each cursor is joined to a chunk (`stretch`) of at most `pages_per_pass` recorded
    requests from its listing. Response bodies are excluded and joined back after pagination. Calls for other
    listings are filtered out at read time, so each pass shuffles only the relevant part of the log.
    """

    calls: DataFrame
    policy: RetryPolicy = RetryPolicy(first_wait=0)
    pages_per_pass: int = 10_000
    _by_depth: dict[int, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def follow(self, cursors: DataFrame) -> DataFrame:
        prior_attempts = (
            cursors.agg(F.max("spent_attempts")).first()[0]
            if "spent_attempts" in cursors.columns
            else 0
        )
        max_attempts = (prior_attempts or 0) + self.policy.attempts
        if max_attempts not in self._by_depth:
            self._by_depth[max_attempts] = materialize(
                self._recorded_requests(max_attempts)
            )
        listings = cursors.select(*LISTING_COLUMNS)
        requests = prefilter_by_keys(self._by_depth[max_attempts], listings)
        chunks = requests.groupBy(*LISTING_COLUMNS, "stretch", "more_elsewhere").agg(
            F.collect_list(F.struct("page_token", "calls")).alias("recordings")
        )
        chunk_lookup = requests.select(request_id().alias("request"), "stretch")
        cursors_with_chunk = cursors.join(
            chunk_lookup, request_id() == F.col("request"), "left"
        ).drop("request")
        cursors_with_recordings = cursors_with_chunk.join(
            chunks, [*LISTING_COLUMNS, "stretch"], "left"
        )
        paginator = Paginator(
            ReplayClient,
            self.policy,
            self.pages_per_pass,
            to_arrow_schema(FETCHED_PAGE_SCHEMA),
        )
        return self._with_bodies(
            cursors_with_recordings.mapInArrow(paginator, FETCHED_PAGE_SCHEMA), listings
        )

    def _recorded_requests(self, max_attempts: int) -> DataFrame:
        """Return each request with its first `max_attempts` calls and its chronological chunk index (`stretch`)."""
        order_by = ["called_at", "call_id"]
        attempts = self.calls.select(
            *REQUEST_COLUMNS,
            *order_by,
            (call_outcome() == "ok").alias("ok"),
            next_page_token().alias("next_page_token"),
        ).distinct()
        requests = (
            top_per_group(attempts, REQUEST_COLUMNS, order_by, max_attempts, "attempt")
            .groupBy(*REQUEST_COLUMNS)
            .agg(
                F.min(F.struct(*order_by)).alias("first_call"),
                F.sort_array(
                    F.collect_list(
                        F.struct("attempt", "call_id", "ok", "next_page_token")
                    )
                ).alias("calls"),
            )
        )
        numbered = with_distributed_window(
            requests,
            LISTING_COLUMNS,
            ["first_call"],
            position=row_position(),
            requests=group_size(),
        )
        return numbered.select(
            *REQUEST_COLUMNS,
            "calls",
            F.floor((F.col("position") - 1) / self.pages_per_pass).alias("stretch"),
            (F.col("requests") > self.pages_per_pass).alias("more_elsewhere"),
        )

    def _with_bodies(self, pages: DataFrame, listings: DataFrame) -> DataFrame:
        # Include the listing in the join key to avoid skew from failed requests, whose call ID is null.
        join_keys = [*LISTING_COLUMNS, "answer_call_id"]
        bodies = prefilter_by_keys(self.calls, listings).select(
            *LISTING_COLUMNS, F.col("call_id").alias("answer_call_id"), "response_body"
        )
        pages_with_bodies = pages.drop("response_body").join(
            bodies.dropDuplicates(join_keys), join_keys, "left"
        )
        return pages_with_bodies.select(*FETCHED_PAGE_SCHEMA.names)


@dataclass(frozen=True)
class RunReplayService:
    """Replays a full run: `listings` from a call log, and video details from per-video recorded payloads.

    Each run batches its own detail requests, so they cannot be looked up in a log. Instead, `videos` holds each
    video's payload and the number of `timeouts` that preceded it. A request's timeout count is the maximum across
    its videos, capped at `most_timeouts`. The request fails if the timeouts exhaust its attempts.
    """

    listings: ReplayService
    videos: DataFrame
    most_timeouts: int = RetryPolicy.attempts - 1

    def follow(self, cursors: DataFrame) -> DataFrame:
        is_detail_request = F.col("endpoint") == VIDEOS.name
        cursors_with_id = cursors.withColumn(
            "_request", F.monotonically_increasing_id()
        )
        cursors, metrics = materialize_with_metrics(
            cursors_with_id, listings=F.count_if(~is_detail_request)
        )
        detail_pages = self._details(cursors.where(is_detail_request))
        if not metrics["listings"]:
            return detail_pages
        return detail_pages.unionByName(
            self.listings.follow(cursors.where(~is_detail_request).drop("_request"))
        )

    def _details(self, cursors: DataFrame) -> DataFrame:
        # A cursor lists every ID in its request, so keep it only on the first exploded row. The rest use `_request`.
        exploded = cursors.select(
            "*",
            F.posexplode(F.array_distinct(F.split("request_key", ","))).alias(
                "place", "id"
            ),
        )
        requested_ids = exploded.select(
            "_request",
            "id",
            F.when(F.col("place") == 0, F.struct(*CURSOR_SCHEMA.names)).alias("cursor"),
        )
        # Deduplicate with a groupBy so the join can reuse its shuffle. Each ID appears in only a few requests per run.
        recording = F.struct("timeouts", F.struct(*VIDEOS.item.names).alias("item"))
        recordings = (
            prefilter_by_keys(self.videos, requested_ids.select("id"))
            .groupBy("id")
            .agg(F.collect_set(recording).alias("recordings"))
        )
        payloads = recordings.select("id", F.inline("recordings"))
        timeouts = F.least(
            F.greatest(F.max("timeouts"), F.lit(0)), F.lit(self.most_timeouts)
        )
        succeeded = timeouts < self.listings.policy.attempts
        body = F.to_json(F.struct(F.sort_array(F.collect_list("item")).alias("items")))
        requests = requested_ids.join(payloads, "id", "left").groupBy("_request")
        responses = requests.agg(
            F.first("cursor", ignorenulls=True).alias("cursor"),
            F.least(timeouts + 1, F.lit(self.listings.policy.attempts)).alias(
                "attempts"
            ),
            F.when(succeeded, body).alias("response_body"),
            F.when(succeeded, "end").otherwise("failed").alias("state"),
            F.lit(False).alias("paused"),
        )
        pages = responses.select(
            "cursor.*", "attempts", "response_body", "state", "paused"
        )
        return empty_table(cursors.sparkSession, FETCHED_PAGE_SCHEMA).unionByName(
            pages, allowMissingColumns=True
        )


def request_id(token_column: str = "page_token") -> Column:
    """Build a composite request key. Struct fields compare null-safely, so a first page's null token still matches."""
    return F.struct(*LISTING_COLUMNS, F.col(token_column).alias("page_token"))
