"""A resumable fetch that checkpoints its progress so that a new session can continue it.

The progress directory holds the requested `listings`, one `requests` directory per pass with the responses and their
next page tokens, and the listings left `unfinished` after each run. Each listing resumes from its last saved request,
so an interruption loses at most one pass of requests.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidmetrics.files import Location
from vidmetrics.functions.times import as_utc
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.windows import first_per_group
from vidmetrics.schemas import INT, TEXT, empty_table, build_struct_type
from vidmetrics.scratch import materialize, materialize_with_metrics
from vidmetrics.sinks.exports import publish_table, replace_output
from vidmetrics.sinks.lease import hold_lease
from vidmetrics.sources.fetch import (
    UNFINISHED_STATES,
    truncate_pagination_loops,
    build_initial_cursors,
    has_successful_response,
    land_answers,
    build_next_cursors,
    count_page_items,
)
from vidmetrics.sources.pages import Pages
from vidmetrics.sources.services import (
    CURSOR_SCHEMA,
    FETCHED_PAGE_SCHEMA,
    LISTING_COLUMNS,
    Service,
)

log = logging.getLogger(__name__)

LISTINGS_PER_PASS = 10_000
# Every pass scans all pending listings, so the shard count is capped. Beyond the cap, each pass gets larger instead.
MOST_SHARES = 16
# Number of previous page tokens sent with each cursor for loop detection. Longer loops are truncated after the fetch.
REMEMBERED_TOKENS = 100_000

LISTING_REQUEST_SCHEMA = build_struct_type(
    endpoint=TEXT, request_key=TEXT, published_after=TEXT
)
_SAVED_REQUEST_SCHEMA = build_struct_type(FETCHED_PAGE_SCHEMA, run=INT)


@dataclass(frozen=True)
class _CrawlProgress:
    """Counts of completed runs, saved passes and passes written to the landing directory."""

    fetched_at: str
    runs: int = 0
    saved: int = 0
    landed: int = 0


class Crawl:
    """A crawl checkpointed in `progress`. It reuses its initial `fetched_at`, so resuming never splits a listing."""

    def __init__(self, spark: SparkSession, progress: str, fetched_at: datetime):
        self.spark = spark
        self.folder = Location(spark, progress)
        self._record = self.folder / "place.json"
        self._start = _CrawlProgress(as_utc(fetched_at).isoformat())

    @property
    def fetched_at(self) -> datetime:
        return datetime.fromisoformat(self._place.fetched_at)

    def run(
        self,
        service: Service,
        landing: str,
        listings: DataFrame | None = None,
        *,
        most_passes: int | None = None,
        listings_per_pass: int = LISTINGS_PER_PASS,
    ) -> bool:
        """Fetch `listings` and any registered earlier, land the pages, and return whether the run completed.

        A run that was interrupted or reached `most_passes` resumes on the next call. A call after a completed run
        starts a new one, which retries each failed listing from its failed request and does not refetch the others.
        """
        with hold_lease(self.folder / "_leases"):
            self._note()
            Location(self.spark, landing).make_folder()
            if listings is not None:
                added = build_initial_cursors(listings).join(
                    self.listings(), [*LISTING_COLUMNS], "left_anti"
                )
                added.select(*LISTING_REQUEST_SCHEMA.names).write.mode(
                    "append"
                ).parquet((self.folder / "listings").uri)
            if (self._pass_folder(self._place.saved) / "_SUCCESS").exists():
                self._note(saved=self._place.saved + 1)
            self._land(landing)
            for pass_no, (cursors, max_page_no) in enumerate(
                self._passes(listings_per_pass)
            ):
                if pass_no == most_passes:
                    return False
                responses = service.follow(cursors)
                if max_page_no > REMEMBERED_TOKENS:
                    responses = truncate_pagination_loops(
                        materialize(responses), self.requests()
                    )
                self._save(responses)
                self._land(landing)
            self._finish_run()
        return True

    def listings(self) -> DataFrame:
        """Return the listings registered with this crawl."""
        folder = self.folder / "listings"
        return self._read(LISTING_REQUEST_SCHEMA, [folder] if folder.exists() else [])

    def requests(self) -> DataFrame:
        """Return all saved requests with their `run` number. A failed request has one row per run that tried it."""
        return self._read(
            _SAVED_REQUEST_SCHEMA, [*map(self._pass_folder, range(self._place.saved))]
        )

    def outcomes(self) -> DataFrame:
        """Return the latest result of each request, with the same schema as the output of `fetch_pages`."""
        return first_per_group(
            self.requests(), [*LISTING_COLUMNS, "page_no"], [F.desc("run")]
        ).drop("run", "paused")

    def unfinished(self) -> DataFrame:
        """Return the listings that failed or hit a pagination loop, with their `state` and last `page_no`."""
        return (
            self._last_requests()
            .filter(F.col("state").isin(*UNFINISHED_STATES))
            .select(*LISTING_COLUMNS, "state", "page_no")
        )

    def _passes(self, listings_per_pass: int) -> Iterator[tuple[DataFrame, int]]:
        """Yield each pass's cursors and an upper bound on their `page_no`. Save each pass before taking the next."""
        while True:
            frontier, metrics = materialize_with_metrics(
                self._frontier(), due=F.count("*"), furthest=F.max("page_no")
            )
            if not metrics["due"]:
                return
            num_shards = min(math.ceil(metrics["due"] / listings_per_pass), MOST_SHARES)
            for shard in range(num_shards):
                yield frontier.filter(
                    F.pmod(F.xxhash64(*LISTING_COLUMNS), F.lit(num_shards)) == shard
                ), metrics["furthest"]

    def _frontier(self) -> DataFrame:
        """Return a cursor for each listing that this run still needs to start, resume or retry."""
        latest = self._last_requests()
        unstarted = build_initial_cursors(
            self.listings()
            .dropDuplicates([*LISTING_COLUMNS])
            .join(latest, [*LISTING_COLUMNS], "left_anti")
        )
        retryable = latest.filter(
            (F.col("state") == "failed") & (F.col("run") <= self._place.runs)
        )
        resumed = build_next_cursors(latest).unionByName(
            retryable.select(*CURSOR_SCHEMA.names)
        )
        history = self.requests().select(
            *LISTING_COLUMNS,
            F.struct("page_no", "page_token", "attempts").alias("earlier"),
        )
        page_offset = F.col("page_no") - F.col("earlier.page_no")
        recent_history = lookup_join(history, resumed, LISTING_COLUMNS).filter(
            page_offset <= REMEMBERED_TOKENS
        )
        with_history = recent_history.groupBy(*CURSOR_SCHEMA.names).agg(
            F.collect_set("earlier.page_token").alias("asked_tokens"),
            F.sum(F.when(page_offset == 0, F.col("earlier.attempts"))).alias(
                "spent_attempts"
            ),
        )
        return with_history.unionByName(unstarted, allowMissingColumns=True)

    def _last_requests(self) -> DataFrame:
        requests = self.requests().select(
            *CURSOR_SCHEMA.names, "next_page_token", "state", "paused", "run"
        )
        return first_per_group(
            requests, LISTING_COLUMNS, [F.desc("page_no"), F.desc("run")]
        )

    def _save(self, responses: DataFrame) -> None:
        progress = self._place
        replace_output(
            responses.withColumn("run", F.lit(progress.runs + 1)),
            self._pass_folder(progress.saved).uri,
        )
        self._note(saved=progress.saved + 1)

    def _land(self, landing: str) -> None:
        """Write pending passes to `landing`. Each pass has its own directory, so retries do not duplicate pages."""
        for pass_no in range(self._place.landed, self._place.saved):
            land_answers(
                self._read(_SAVED_REQUEST_SCHEMA, [self._pass_folder(pass_no)]),
                landing,
                self.fetched_at,
                pass_no,
            )
            self._note(landed=pass_no + 1)

    def _finish_run(self) -> None:
        run = self._place.runs + 1
        report_dir = self.folder / "unfinished" / f"run={run}"
        if count := publish_table(self.unfinished(), report_dir.uri).count():
            log.warning(
                "%d listings are unfinished after run %d; %s names them.",
                count,
                run,
                report_dir.uri,
            )
        self._note(runs=run)

    @property
    def _place(self) -> _CrawlProgress:
        saved_progress = self._record.read_json()
        return _CrawlProgress(**saved_progress) if saved_progress else self._start

    def _note(self, **changes: int) -> None:
        self._record.write_json(asdict(replace(self._place, **changes)))

    def _pass_folder(self, number: int) -> Location:
        return self.folder / "requests" / f"pass-{number}"

    def _read(self, schema: StructType, folders: list[Location]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(folder.uri for folder in folders)
        )


def compare_runs(crawl: Crawl, landing: str) -> DataFrame:
    """Compare each listing's state, attempts and landed pages between the first and later runs, and count its items."""
    item_counts = count_page_items(
        Pages.from_landing(crawl.spark, landing, crawl.fetched_at)
    )
    requests = crawl.requests().join(item_counts, [*LISTING_COLUMNS, "page_no"], "left")
    is_first_run = F.col("run") == 1
    is_landed = has_successful_response() & F.col("item_count").isNotNull()
    return requests.groupBy(*LISTING_COLUMNS).agg(
        F.max_by("state", F.when(is_first_run, F.col("page_no"))).alias("first_state"),
        F.max_by("state", F.struct("page_no", "run")).alias("final_state"),
        F.sum(F.when(is_first_run, F.col("attempts")).otherwise(0)).alias(
            "first_attempts"
        ),
        F.sum(F.when(~is_first_run, F.col("attempts")).otherwise(0)).alias(
            "later_attempts"
        ),
        F.count_if(is_first_run & is_landed).alias("first_pages"),
        F.count_if(~is_first_run & is_landed).alias("later_pages"),
        F.sum(F.when(is_landed, F.col("item_count")).otherwise(0)).alias("item_count"),
    )
