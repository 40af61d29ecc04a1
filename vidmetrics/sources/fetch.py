"""Fetch listings in parallel and write their pages to the landing directory.

API calls are side effects that a lazy plan would repeat on every action. Each pass is therefore checkpointed
eagerly, and downstream steps read the checkpoint or the landed files.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import instant, parse_response, requested_ids
from vidmetrics.functions.times import format_path_timestamp
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.listings import item_count
from vidmetrics.operators.snapshots import union_batches
from vidmetrics.schemas import ENDPOINTS, Endpoint
from vidmetrics.scratch import materialize, materialize_with_metrics
from vidmetrics.sources.calls import with_parsed_response
from vidmetrics.sources.pages import FETCH_COLUMN, Pages, serialize_page
from vidmetrics.sources.services import (
    CURSOR_SCHEMA,
    LISTING_COLUMNS,
    REQUEST_COLUMNS,
    Service,
    request_id,
)

log = logging.getLogger(__name__)

UNFINISHED_STATES = ("failed", "loop")


def build_listings(
    df: DataFrame,
    endpoint: Endpoint,
    key_col: str,
    published_after: Column | None = None,
) -> DataFrame:
    """Build the input for `fetch_pages`: a request to `endpoint` for each value in `key_col`."""
    cutoff = F.lit(None).cast("string") if published_after is None else published_after
    return df.select(
        F.lit(endpoint.name).alias("endpoint"),
        F.col(key_col).alias("request_key"),
        cutoff.alias("published_after"),
    )


def fetch_pages(
    listings: DataFrame, service: Service, landing: str, fetched_at: datetime
) -> DataFrame:
    """Paginate through each distinct listing, land the successful pages, and return one row per request.

    A request's `state` is `more`, `end`, `failed` (retries exhausted) or `loop` (its next page token was already
    requested). The last two stop only that listing and are logged. Fetching an endpoint again with the same
    `fetched_at` overwrites the pages of that fetch; use a `Crawl` to resume a fetch instead.
    """
    requests, paused_count = _checkpoint_pass(
        service.follow(build_initial_cursors(listings))
    )
    latest_pass = requests
    while paused_count:
        next_pass = materialize(service.follow(build_next_cursors(latest_pass)))
        latest_pass, paused_count = _checkpoint_pass(
            truncate_pagination_loops(next_pass, requests)
        )
        requests = requests.unionByName(latest_pass)
    land_answers(requests, landing, fetched_at)
    return requests.drop("paused")


def _checkpoint_pass(requests: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint one pass and count the paused listings to resume in the next."""
    checkpointed, metrics = materialize_with_metrics(
        requests,
        paused=F.count_if("paused"),
        unfinished=F.count_if(F.col("state").isin(*UNFINISHED_STATES)),
    )
    if metrics["unfinished"]:
        log.warning(
            "%d listings could not be fetched to their end.", metrics["unfinished"]
        )
    return checkpointed, metrics["paused"]


def build_initial_cursors(listings: DataFrame) -> DataFrame:
    """Build a first-page cursor for each distinct listing with a non-null key."""
    valid_listings = listings.filter(F.col("request_key").isNotNull()).distinct()
    return valid_listings.withColumns(
        {"page_no": F.lit(0), "page_token": F.lit(None).cast("string")}
    )


def build_next_cursors(requests: DataFrame) -> DataFrame:
    """Build a next-page cursor for each paused listing."""
    next_page_columns = {
        "page_no": F.col("page_no") + 1,
        "page_token": F.col("next_page_token"),
    }
    return (
        requests.filter("paused")
        .withColumns(next_page_columns)
        .select(*CURSOR_SCHEMA.names)
    )


def truncate_pagination_loops(
    requests: DataFrame, previous_requests: DataFrame
) -> DataFrame:
    """Truncate each listing at the first token requested in an earlier pass, a loop its task could not detect."""
    seen_ids = previous_requests.select(request_id().alias("asked"))
    looping_requests = requests.filter(F.col("state") == "more").join(
        seen_ids, request_id("next_page_token") == F.col("asked"), "left_semi"
    )
    last_pages = looping_requests.groupBy(*LISTING_COLUMNS).agg(
        F.min("page_no").alias("last_page")
    )
    is_last = F.col("page_no").eqNullSafe(F.col("last_page"))
    return (
        lookup_join(requests, last_pages, LISTING_COLUMNS, "left")
        .filter(F.col("last_page").isNull() | (F.col("page_no") <= F.col("last_page")))
        .withColumns(
            {
                "state": F.when(is_last, "loop").otherwise(F.col("state")),
                "paused": F.col("paused") & ~is_last,
            }
        )
        .drop("last_page")
    )


def land_answers(
    requests: DataFrame, landing: str, fetched_at: datetime, part: int | None = None
) -> None:
    """Write successful pages as gzipped JSON Lines, overwriting earlier output of this fetch or this `part` of it."""
    fetch_id = format_path_timestamp(fetched_at) + ("" if part is None else f"-{part}")
    successful = requests.filter(has_successful_response()).withColumn(
        "fetched_at", instant(fetched_at)
    )
    line = F.coalesce(*map(_page_line_for_endpoint, ENDPOINTS))
    lines = successful.select(
        line.alias("line"), "endpoint", F.lit(fetch_id).alias(FETCH_COLUMN)
    )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("endpoint", FETCH_COLUMN).text(landing, compression="gzip")


def _page_line_for_endpoint(endpoint: Endpoint) -> Column:
    items = parse_response(F.col("response_body"), endpoint)["items"]
    return F.when(F.col("endpoint") == endpoint.name, serialize_page(items))


def has_successful_response() -> Column:
    return ~F.col("state").isin("failed", "split")


def count_page_items(pages: Pages) -> DataFrame:
    """Return the `item_count` of each landed page across all endpoints."""

    def count_endpoint_items(endpoint: Endpoint) -> DataFrame:
        endpoint_pages = pages.load(endpoint).withColumn(
            "endpoint", F.lit(endpoint.name)
        )
        return endpoint_pages.select(
            *LISTING_COLUMNS, "page_no", item_count().alias("item_count")
        )

    return union_batches(*map(count_endpoint_items, ENDPOINTS))


def build_call_log(requests: DataFrame) -> DataFrame:
    """Convert the live calls made by `fetch_pages` into call log rows for monitoring and replay."""
    calls = requests.select(
        "*", F.posexplode("live_calls").alias("earlier_attempts", "call")
    )
    final_body = F.when(
        F.col("earlier_attempts") + 1 == F.col("attempts"), F.col("response_body")
    )
    return calls.select(
        F.xxhash64(*REQUEST_COLUMNS, "earlier_attempts", "call.called_at").alias(
            "call_id"
        ),
        *REQUEST_COLUMNS,
        "call.called_at",
        "call.http_status",
        F.coalesce("call.failed_body", final_body).alias("response_body"),
    )


def build_listing_report(requests: DataFrame) -> DataFrame:
    """Report the attempts, successful call ID, item count and state of each request made by `fetch_pages`."""
    num_items = F.when(has_successful_response(), F.col("item_count")).alias(
        "item_count"
    )
    return with_parsed_response(requests).select(
        *LISTING_COLUMNS, "page_no", "attempts", "answer_call_id", num_items, "state"
    )


def build_video_batch_report(requests: DataFrame) -> DataFrame:
    """Report how many IDs each video detail request returned and which were missing."""
    video_ids = requested_ids("request_key")
    with_missing_ids = with_parsed_response(
        requests.filter(F.col("page_no") == 0)
    ).withColumn(
        "absent",
        F.when(
            has_successful_response(),
            F.sort_array(F.array_except(video_ids, "item_ids")),
        ),
    )
    return with_missing_ids.select(
        "request_key",
        "attempts",
        F.array_size(video_ids).alias("requested_videos"),
        "answer_call_id",
        (F.array_size(video_ids) - F.array_size("absent")).alias("returned_videos"),
        F.array_join("absent", ",").alias("absent_ids"),
    )
