"""Streaming jobs that maintain the snapshot table and its per-channel aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.functions import utc_week
from vidmetrics.operators.channels import compute_high_water_marks
from vidmetrics.operators.joins import materialize_join_side, lookup_join
from vidmetrics.operators.listings import explode_page_items
from vidmetrics.operators.snapshots import (
    get_known_video_ids,
    get_latest_per_video,
    with_capture_time,
    upsert_newest,
)
from vidmetrics.operators.videos import flatten_payloads
from vidmetrics.reports.measures import totals
from vidmetrics.schemas import (
    CAPTURED_AT,
    PLAYLIST_COLUMNS,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_COLUMNS,
    TEXT,
    VIDEOS,
    empty_table,
)
from vidmetrics.scratch import materialize, materialize_with_metrics
from vidmetrics.sinks.exports import publish_table
from vidmetrics.sinks.lease import MAX_JOB_SECONDS
from vidmetrics.sinks.partitioned import KeyedTable
from vidmetrics.sinks.runs import get_quarantine_dir, validate_batch
from vidmetrics.sinks.tables import LatestTable, HighWaterMarkTable, SnapshotTable
from vidmetrics.sources.lines import (
    parse_lines,
    read_lines,
    get_valid_rows,
    get_invalid_lines,
)
from vidmetrics.streaming.runner import (
    Pace,
    build_batch_label,
    run_stream,
    stream_pages,
    stream_parquet,
)


def upsert_video_pages(
    spark: SparkSession, landing: str, location: str, progress: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert landed video payloads into the snapshot table at `location`, and return the table.

    Rows use their page's fetch time rather than processing time, so a replay produces the same keys. The latest
    capture per key is kept, so a late page never overwrites a newer one. Each batch reads playlist columns from its
    videos' latest rows while holding the table's write lease, which preserves values just written by ingest. Those
    rows are located through the table's index, so a new video does not trigger a scan of the history.
    """
    table = SnapshotTable(spark, location)
    null_playlist_columns = {name: F.lit(None).cast(TEXT) for name in PLAYLIST_COLUMNS}

    def process_batch(videos: DataFrame, batch_id: int) -> None:
        snapshots = with_capture_time(
            videos.withColumns(null_playlist_columns), F.col("fetched_at")
        )
        validated = validate_batch(
            snapshots, get_quarantine_dir(table, build_batch_label(progress, batch_id))
        )
        if not validated.dates:
            return
        with table.writer(wait_seconds=MAX_JOB_SECONDS):
            playlists = materialize(
                table.latest_rows(validated.valid, *PLAYLIST_COLUMNS)
            )
            enriched = lookup_join(
                validated.valid.drop(*PLAYLIST_COLUMNS), playlists, ["video_id"], "left"
            )
            # The merge reads the matching existing rows twice. Materialize them to scan their partitions only once.
            table.upsert(
                validated.valid,
                validated.dates,
                lambda existing, _: upsert_newest(materialize(existing), enriched),
            )

    payloads = explode_page_items(stream_pages(spark, landing, VIDEOS, pace))
    run_stream(flatten_payloads(payloads, "fetched_at"), progress, pace, process_batch)
    return table.read()


def track_channel_totals(
    spark: SparkSession, landing: str, location: str, progress: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain per-channel totals in `<location>/totals` from landed snapshot lines, and return them.

    `<location>/videos` holds each video's latest row. Each batch recomputes and rewrites only its videos' current and
    previous channels. Totals are written first so that a replayed batch can still identify the previous channels.
    """
    videos_table = LatestTable(spark, f"{location}/videos")
    schema = _aggregate_channel_totals(empty_table(spark, SNAPSHOT_SCHEMA)).schema
    totals_table = KeyedTable(
        spark,
        f"{location}/totals",
        schema,
        utc_week("last_captured_at"),
        ["channel_id"],
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        parsed, metrics = materialize_with_metrics(lines, unsound=F.count("reason"))
        if metrics["unsound"]:
            publish_table(
                get_invalid_lines(parsed),
                get_quarantine_dir(videos_table, build_batch_label(progress, batch_id)),
            )
        valid_rows = get_valid_rows(parsed)
        with videos_table.writer():
            existing = videos_table.read().select(*SNAPSHOT_COLUMNS)
            batch_video_ids = materialize_join_side(get_known_video_ids(valid_rows))
            candidate_rows = materialize(
                existing.join(batch_video_ids, "video_id", "left_semi").unionByName(
                    valid_rows
                )
            )
            affected_channels = materialize_join_side(
                candidate_rows.select("channel_id").distinct()
            )
            unchanged_rows = lookup_join(
                existing, affected_channels, ["channel_id"], "left_semi"
            ).join(batch_video_ids, "video_id", "left_anti")
            totals_table.replace(
                affected_channels,
                _aggregate_channel_totals(
                    unchanged_rows.unionByName(get_latest_per_video(candidate_rows))
                ),
            )
            videos_table.apply(valid_rows, batch_id)

    run_stream(
        parse_lines(read_lines(pace.reader(spark), landing)),
        progress,
        pace,
        process_batch,
    )
    return totals_table.read()


def _aggregate_channel_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("channel_id").agg(
        *totals(), F.max(CAPTURED_AT).alias("last_captured_at")
    )


def track_high_water_marks(
    spark: SparkSession, landing: str, location: str, progress: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain per-channel high-water marks from landed Parquet snapshot files, and return them.

    When passed to ingest as `marks`, they override the table's own marks for the channels they cover. To consume
    the batches that the jobs have merged, use `<table>/_stored` as `landing`. The running aggregates are kept in
    Spark's state store, so a replayed batch is not double-counted.
    """
    high_water_marks = compute_high_water_marks(
        stream_parquet(spark, landing, SNAPSHOT_SCHEMA, pace)
    )
    table = HighWaterMarkTable(spark, location)
    run_stream(
        high_water_marks, progress, pace, lambda updates, _: table.upsert(updates)
    )
    return table.read()
