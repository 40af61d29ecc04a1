"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, time, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.catalog import NAMED_QUERIES, describe_query
from vidmetrics.functions.times import as_utc
from vidmetrics.operators.channels import filter_configured_channels
from vidmetrics.operators.snapshots import REFRESH_DAYS, dedupe_daily
from vidmetrics.plans import (
    backfill,
    daily,
    dashboard,
    from_service,
    harvest,
    ingest,
    loads,
    recovery,
    refresh,
)
from vidmetrics.schemas import SNAPSHOT_SCHEMA, TABLE_SCHEMAS
from vidmetrics.session import build_session
from vidmetrics.sinks.exports import export_json, replace_output
from vidmetrics.sinks.lease import TableBusyError
from vidmetrics.sinks.page_tables import PageTables
from vidmetrics.sinks.runs import RunReport
from vidmetrics.sinks.tables import (
    LatestTable,
    HighWaterMarkTable,
    SnapshotTable,
    stored_videos,
)
from vidmetrics.sources.batches import Batches
from vidmetrics.sources.bisection import BisectingService
from vidmetrics.sources.crawl import LISTING_REQUEST_SCHEMA, Crawl
from vidmetrics.sources.fetch import build_call_log
from vidmetrics.sources.pages import Pages
from vidmetrics.sources.services import LiveService
from vidmetrics.sources.transport import HttpTransport
from vidmetrics.streaming import calls, pages, snapshots, videos
from vidmetrics.streaming.runner import Pace

log = logging.getLogger(__name__)

# Exit codes from sysexits.h: EX_UNAVAILABLE (service unavailable) and EX_TEMPFAIL (retry later).
EXIT_INCOMPLETE = 69
EXIT_BUSY = 75

STREAMS = {
    "video-pages": snapshots.upsert_video_pages,
    "channel-totals": snapshots.track_channel_totals,
    "high-water-marks": snapshots.track_high_water_marks,
    "discovery": videos.discover_videos,
    "search-matches": videos.match_searches,
    "view-velocity": videos.track_view_velocity,
    "fetch-health": calls.track_fetch_health,
    "failure-bursts": calls.track_failure_bursts,
}


def iso_instant(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


OPTIONS = {
    "--table": {"required": True, "help": "location of the table"},
    "--landing": {"required": True, "help": "folder of the landed files"},
    "--page-tables": {
        "required": True,
        "help": "location of the typed tables that load-pages keeps",
    },
    "--harvested-at": {
        "type": iso_instant,
        "help": "read only the pages of the harvest with this run time",
    },
    "--channels": {"help": "comma-separated channel ids"},
    "--channel-lists": {
        "help": "Parquet table with such lists in its column channel_ids"
    },
    "--run-time": {
        "type": iso_instant,
        "help": "ISO 8601 instant with offset; jobs default to now",
    },
    "--days": {
        "type": int,
        "default": REFRESH_DAYS,
        "help": "for how many days a video is refreshed",
    },
    "--marks": {
        "help": "table kept by the high-water-marks stream, read in place of the history"
    },
    "--first-day": {"required": True, "type": date.fromisoformat},
    "--last-day": {"required": True, "type": date.fromisoformat},
    "--at": {
        "type": time.fromisoformat,
        "default": daily.DAILY_RUN_AT,
        "help": "UTC time of the daily run",
    },
    "--service-url": {"required": True, "help": "base URL of the video service"},
    "--api-key-file": {
        "required": True,
        "type": Path,
        "help": "local file that holds the API key",
    },
    "--connections": {
        "type": int,
        "default": 16,
        "help": "how many requests run at a time",
    },
    "--call-log": {"help": "Parquet folder to which every attempt is appended"},
    "--fetch-progress": {
        "help": "folder for saved page tokens, so that a repeated run asks only what is unanswered"
    },
    "--isolate-failures": {
        "action": "store_true",
        "help": "halve failed detail requests until an id fails alone",
    },
    "--listings": {
        "help": "Parquet table with an endpoint and a request_key per listing; not needed to carry on"
    },
    "--most-passes": {
        "type": int,
        "help": "stop after this many passes, for instance to stay within a quota",
    },
    "--videos": {
        "required": True,
        "help": "Parquet table with a video_id column, such as the snapshot table",
    },
    "--buckets": {
        "required": True,
        "type": int,
        "help": "into how many parts each date is divided by video",
    },
    "--aside": {
        "help": "folder for unreadable files; by default the table's location followed by -damaged"
    },
    "--for-backfill": {
        "action": "store_true",
        "help": "also fetch the full upload histories",
    },
    "--rows": {"required": True, "help": "Parquet table of snapshot rows"},
    "--name": {
        "required": True,
        "help": "name of this delivery; one that has succeeded is not applied again",
    },
    "--latest": {"required": True, "help": "location of the table of current metrics"},
    "--stage": {"required": True, "help": "folder to replace with the loaded rows"},
    "--quarantine": {"required": True, "help": "folder to replace with the bad lines"},
    "--to": {"required": True, "help": "folder to replace with the result"},
    "stream": {"choices": STREAMS},
    "--progress": {"required": True, "help": "folder for the stream's saved progress"},
    "--files-per-batch": {"type": int, "default": Pace.files_per_batch},
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'"
    },
    "--snapshots": {
        "help": "snapshot or current-metrics table in which discovery looks videos up"
    },
    "--handles": {
        "required": True,
        "help": "Parquet table with a lookup_id and a handle per row",
    },
    "--history-name": {"required": True, "help": "name of the history in the catalog"},
    "--current-name": {
        "required": True,
        "help": "name of the current metrics in the catalog",
    },
    "query": {
        "choices": NAMED_QUERIES,
        "metavar": "QUERY",
        "help": "a name that `list` prints",
    },
    "--data": {"required": True, "help": "dataset folder"},
    "--output": {
        "help": "folder to replace with the result as Parquet; without it the first rows are shown"
    },
}
PAGE_OPTIONS = ("--landing", "--page-tables")
JOB_OPTIONS = ("--table", PAGE_OPTIONS, "--harvested-at", "--run-time")
SERVICE_OPTIONS = ("--service-url", "--api-key-file", "--connections", "--call-log")
FETCH_OPTIONS = (*SERVICE_OPTIONS, "--fetch-progress", "--isolate-failures")
PACE_OPTIONS = ("--files-per-batch", "--interval")
CHANNEL_OPTIONS = ("--channels", "--channel-lists")

# Handlers return a non-zero exit code, or None on success.
Handler = Callable[[SparkSession, Namespace], int | None]
COMMANDS: dict[str, tuple[Handler, tuple]] = {}


def command(name: str, *options: str | tuple[str, ...]) -> Callable[[Handler], Handler]:
    """Register a subcommand and its options. A tuple of options is a required, mutually exclusive group."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command(
    "harvest",
    "--table",
    "--landing",
    "--run-time",
    CHANNEL_OPTIONS,
    "--days",
    "--for-backfill",
    *FETCH_OPTIONS,
)
def run_harvest(spark: SparkSession, args: Namespace) -> int | None:
    """Fetch the jobs' input pages from the video service."""
    fetch_options = {"days": args.days, "for_backfill": args.for_backfill}
    result = harvest.fetch_job_inputs(
        _build_source(args),
        _load_channel_lists(spark, args),
        args.table,
        _resolve_run_time(args),
        **fetch_options,
    )
    endpoint_stats = [row.asDict() for row in result.figures().collect()]
    for stats in endpoint_stats:
        print(json.dumps(stats))
    return (
        EXIT_INCOMPLETE
        if any(stats["unfinished_listings"] for stats in endpoint_stats)
        else None
    )


@command(
    "run",
    "--table",
    "--landing",
    "--run-time",
    CHANNEL_OPTIONS,
    "--marks",
    *FETCH_OPTIONS,
)
def run_from_service(spark: SparkSession, args: Namespace) -> int | None:
    """Fetch, ingest and refresh in one run, deferring channels with incomplete listings."""
    channel_lists_df = _load_channel_lists(spark, args)
    high_water_marks_df = _marks(spark, args)
    result = from_service.fetch_and_run_daily_jobs(
        _build_source(args),
        channel_lists_df,
        args.table,
        _resolve_run_time(args),
        marks=high_water_marks_df,
    )
    _print_reports(*result.reports)
    return None if result.held_back.isEmpty() else EXIT_INCOMPLETE


@command(
    "onboard", "--table", "--landing", "--run-time", "--handles", "--to", *FETCH_OPTIONS
)
def run_onboard(spark: SparkSession, args: Namespace) -> int | None:
    """Resolve channel handles, backfill their channels, and write the status of each handle."""
    handles_df = spark.read.schema(TABLE_SCHEMAS["handle_lookups"]).parquet(
        args.handles
    )
    result = from_service.onboard_channels(
        _build_source(args), handles_df, args.table, _resolve_run_time(args)
    )
    replace_output(result.lookups, args.to)
    _print_reports(result.report)
    return (
        None
        if result.lookups.filter(F.col("status").isin("failed", "held_back")).isEmpty()
        else EXIT_INCOMPLETE
    )


@command(
    "crawl",
    "--landing",
    "--progress",
    "--listings",
    "--run-time",
    "--most-passes",
    *SERVICE_OPTIONS,
)
def run_crawl(spark: SparkSession, args: Namespace) -> int | None:
    """Fetch listings with checkpointing. A rerun resumes an interrupted crawl, or otherwise retries failed listings."""
    crawl = Crawl(spark, args.progress, _resolve_run_time(args))
    listings_df = (
        spark.read.schema(LISTING_REQUEST_SCHEMA).parquet(args.listings)
        if args.listings
        else None
    )
    previous_calls_df = build_call_log(crawl.requests())
    finished = crawl.run(
        _build_service(args), args.landing, listings_df, most_passes=args.most_passes
    )
    if args.call_log:
        build_call_log(crawl.requests()).join(
            previous_calls_df, "call_id", "left_anti"
        ).write.mode("append").parquet(args.call_log)
    unfinished_count = crawl.unfinished().count()
    print(json.dumps({"finished": finished, "unfinished_listings": unfinished_count}))
    return None if finished and not unfinished_count else EXIT_INCOMPLETE


@command(
    "fetch-details",
    "--landing",
    "--videos",
    "--run-time",
    "--fetch-progress",
    *SERVICE_OPTIONS,
)
def run_fetch_details(spark: SparkSession, args: Namespace) -> int | None:
    """Fetch video details into the landing directory, isolating the ids that cause request failures."""
    source = harvest.Source(
        _build_service(args), args.landing, args.call_log, args.fetch_progress
    )
    outcomes_df = harvest.fetch_video_details(
        source, spark.read.parquet(args.videos), _resolve_run_time(args)
    )
    outcome_counts = dict(outcomes_df.groupBy("outcome").count().collect())
    print(json.dumps(outcome_counts))
    return EXIT_INCOMPLETE if "failed" in outcome_counts else None


@command("load-pages", "--landing", "--page-tables", *PACE_OPTIONS)
def run_load_pages(spark: SparkSession, args: Namespace) -> None:
    """Load newly landed pages into typed tables that jobs can read instead of the raw JSON."""
    pages.load_pages(
        spark,
        args.landing,
        args.page_tables,
        pace=Pace(args.files_per_batch, args.interval),
    )


@command("ingest", *JOB_OPTIONS, CHANNEL_OPTIONS, "--marks")
def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the videos published since each channel's high-water mark."""
    channel_lists_df = _load_channel_lists(spark, args)
    high_water_marks_df = _marks(spark, args)
    _print_reports(
        ingest.ingest(
            args.table,
            channel_lists_df,
            _load_pages(spark, args),
            _resolve_run_time(args),
            high_water_marks_df,
        )
    )


@command("refresh", *JOB_OPTIONS, "--days")
def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the stored videos that are still within the refresh window."""
    _print_reports(
        refresh.refresh(
            args.table,
            _load_pages(spark, args).videos,
            _resolve_run_time(args),
            args.days,
        )
    )


@command("daily", *JOB_OPTIONS, CHANNEL_OPTIONS)
def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Run the ingest job, then the refresh job."""
    _print_reports(
        *daily.run_daily_jobs(
            args.table,
            _load_channel_lists(spark, args),
            _load_pages(spark, args),
            _resolve_run_time(args),
        )
    )


@command(
    "catch-up",
    "--table",
    PAGE_OPTIONS,
    CHANNEL_OPTIONS,
    "--first-day",
    "--last-day",
    "--at",
)
def run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Replay missed daily runs from the landed pages."""
    schedule = (args.first_day, args.last_day, args.at)
    historical_pages = (
        Pages.from_landing(spark, args.landing)
        if args.landing
        else PageTables(spark, args.page_tables).all_pages()
    )
    _print_reports(
        *daily.catch_up(
            args.table, _load_channel_lists(spark, args), historical_pages, *schedule
        )
    )


@command("backfill", *JOB_OPTIONS, CHANNEL_OPTIONS)
def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill uploads missing from the table, creating the table if needed."""
    _print_reports(
        backfill.backfill(
            args.table,
            _load_channel_lists(spark, args),
            _load_pages(spark, args),
            _resolve_run_time(args),
        )
    )


@command("recover", *JOB_OPTIONS, CHANNEL_OPTIONS, "--aside")
def run_recover(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the table's unreadable files and backfill the videos lost with them."""
    _print_reports(
        recovery.recover_table(
            args.table,
            _load_channel_lists(spark, args),
            _load_pages(spark, args),
            _resolve_run_time(args),
            args.aside,
        )
    )


@command("create", "--table", "--buckets")
def run_create(spark: SparkSession, args: Namespace) -> None:
    """Create a table with bucketed date partitions, so that small batches rewrite less data."""
    SnapshotTable(spark, args.table).use_buckets(args.buckets)


@command("reindex", "--table")
def run_reindex(spark: SparkSession, args: Namespace) -> None:
    """Force a full rescan of the table after an external writer has modified it."""
    SnapshotTable(spark, args.table).reindex()


@command("compact", "--table")
def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the table to one row per video and capture date."""
    print(
        json.dumps(
            {
                "rewritten_dates": sorted(
                    map(str, SnapshotTable(spark, args.table).compact())
                )
            }
        )
    )


@command("load", "--landing", "--stage", "--quarantine")
def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load JSON Lines files of snapshot rows into a staging directory."""
    loads.load_json(spark, args.landing, args.stage, args.quarantine)


@command("merge", "--table", "--rows", "--name")
def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert snapshot rows, batch by batch if they have a batch_no."""
    _print_reports(
        *loads.merge_batches(
            SnapshotTable(spark, args.table), _load_batches(spark, args), args.name
        )
    )


@command("append", "--table", "--rows", "--name")
def run_append(spark: SparkSession, args: Namespace) -> None:
    """Append snapshot rows without checking for duplicate keys, e.g. to import an existing history."""
    snapshots_df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(args.rows)
    _print_reports(
        loads.append_rows(
            SnapshotTable(spark, args.table), snapshots_df, args.name
        ).report
    )


@command("build-latest", "--table", "--latest")
def run_build_latest(spark: SparkSession, args: Namespace) -> None:
    """Build the dashboard's current-metrics table from the snapshot history."""
    LatestTable(spark, args.latest).build(SnapshotTable(spark, args.table).read())


@command("update-latest", "--latest", "--rows", "--name")
def run_update_latest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the current-metrics table from new rows, such as a run's staged output."""
    loads.update_latest_table(
        LatestTable(spark, args.latest), _load_batches(spark, args), args.name
    )


@command("publish", "--table", "--history-name", "--latest", "--current-name")
def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Register the history and current-metrics tables in the session catalog; later jobs keep them up to date."""
    dashboard.DashboardTables(
        spark, args.history_name, args.table, args.current_name, args.latest
    ).publish()


@command("unpublish", "--table")
def run_unpublish(spark: SparkSession, args: Namespace) -> None:
    """Stop updating the published tables."""
    dashboard.unpublish(spark, args.table)


@command("export", "--table", CHANNEL_OPTIONS, "--to")
def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the channels' daily snapshots as JSON Lines."""
    daily_snapshots_df = dedupe_daily(SnapshotTable(spark, args.table).read())
    export_json(
        filter_configured_channels(
            daily_snapshots_df, _load_channel_lists(spark, args)
        ),
        args.to,
    )


@command(
    "stream",
    "stream",
    "--landing",
    "--table",
    "--progress",
    *PACE_OPTIONS,
    "--snapshots",
)
def run_streaming_job(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as new files land."""
    stored_videos_df = stored_videos(spark, args.snapshots) if args.snapshots else None
    paths = (args.landing, args.table, args.progress)
    batch_config = Pace(args.files_per_batch, args.interval)
    _invoke_job(
        STREAMS[args.stream], spark, *paths, batch_config, snapshots=stored_videos_df
    )


@command("query", "query", "--data", "--run-time", "--output")
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a dataset directory."""
    result_df = _invoke_job(
        NAMED_QUERIES[args.query], spark, args.data, run_time=args.run_time
    )
    if args.output:
        replace_output(result_df, args.output)
    else:
        result_df.show()


def _invoke_job(
    job: Callable[..., DataFrame], *args: object, **kwargs: object
) -> DataFrame:
    """Call `job`, omitting keyword arguments that are None. Exit if the arguments do not match its signature."""
    provided_kwargs = {
        name: value for name, value in kwargs.items() if value is not None
    }
    try:
        inspect.signature(job).bind(*args, **provided_kwargs)
    except TypeError as exc:
        raise SystemExit(f"Wrong options for {job.__name__}: {exc}") from None
    return job(*args, **provided_kwargs)


def _load_channel_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.channel_lists:
        return spark.read.schema(TABLE_SCHEMAS["channel_config"]).parquet(
            args.channel_lists
        )
    return spark.range(1).select(F.lit(args.channels).alias("channel_ids"))


def _load_batches(spark: SparkSession, args: Namespace) -> Batches:
    """Load staged rows, batched by `batch_no`. If that column is missing, all rows form a single batch."""
    return Batches(
        spark.read.schema(TABLE_SCHEMAS["snapshot_stage"]).parquet(args.rows)
    )


def _load_pages(spark: SparkSession, args: Namespace) -> Pages:
    if args.landing:
        return Pages.from_landing(spark, args.landing, args.harvested_at).parsed_once()
    if args.harvested_at:
        raise SystemExit("--harvested-at picks a harvest of --landing.")
    return PageTables(spark, args.page_tables).current_pages()


def _marks(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return HighWaterMarkTable(spark, args.marks).read() if args.marks else None


def _build_service(args: Namespace) -> LiveService:
    return LiveService(
        HttpTransport(args.service_url, args.api_key_file.read_text().strip()),
        args.connections,
    )


def _build_source(args: Namespace) -> harvest.Source:
    service = (
        BisectingService(_build_service(args))
        if args.isolate_failures
        else _build_service(args)
    )
    return harvest.Source(service, args.landing, args.call_log, args.fetch_progress)


def _resolve_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now(timezone.utc)


def _print_reports(*reports: RunReport | recovery.RecoveryReport) -> None:
    for report in reports:
        print(json.dumps(asdict(report)))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="vidmetrics",
        description="Keep and analyse daily snapshots of video metrics.",
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with that many threads"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **OPTIONS[option])
            else:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for flag in option:
                    exclusive_group.add_argument(
                        flag, **OPTIONS[flag] | {"required": False}
                    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code, reusing the `spark` session if provided."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name in NAMED_QUERIES:
            print(f"{name}: {describe_query(name)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vidmetrics").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        return handler(spark or build_session(args.local_cores), args) or 0
    except TableBusyError as exc:
        log.error("%s", exc)
        return EXIT_BUSY
