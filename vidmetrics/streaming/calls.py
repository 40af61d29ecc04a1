"""Streaming jobs that monitor the health of the video service from the API call log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidmetrics.functions import seconds_between, utc_date
from vidmetrics.operators.joins import materialize_join_side, lookup_join
from vidmetrics.schemas import (
    API_CALL_SCHEMA,
    BIGINT,
    TIMESTAMP,
    TEXT,
    empty_table,
    build_struct_type,
)
from vidmetrics.scratch import materialize_with_metrics
from vidmetrics.sinks.partitioned import (
    KeyedTable,
    PartitionedTable,
    collect_distinct_dates,
)
from vidmetrics.sources.calls import call_outcome
from vidmetrics.streaming.runner import Pace, run_stream, stream_parquet

# Maximum gap between an endpoint's consecutive failures within the same burst.
BURST_GAP = timedelta(seconds=60)

HOUR_KEY = ("endpoint", "hour_start")
CALL_OUTCOME_SCHEMA = build_struct_type(
    call_id=BIGINT, endpoint=TEXT, hour_start=TIMESTAMP, outcome=TEXT
)
FAILED_CALL_SCHEMA = build_struct_type(
    call_id=BIGINT, endpoint=TEXT, request_key=TEXT, called_at=TIMESTAMP
)
FAILURE_BURST_SCHEMA = build_struct_type(
    endpoint=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    failed_calls=BIGINT,
    request_keys=BIGINT,
)


def track_fetch_health(
    spark: SparkSession, landing: str, location: str, progress: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain hourly call and failure counts per endpoint, and return the table.

    Calls are deduplicated no matter how late a duplicate arrives. To avoid unbounded state store growth, they are
    stored in `<location>/_calls`, partitioned by date, and each batch recomputes only the affected hours.
    """
    outcomes_table = PartitionedTable(
        spark, f"{location}/_calls", CALL_OUTCOME_SCHEMA, utc_date("hour_start")
    )
    schema = _aggregate_hourly_health(empty_table(spark, CALL_OUTCOME_SCHEMA)).schema
    health_table = KeyedTable(
        spark, location, schema, utc_date("hour_start"), HOUR_KEY, rows_move=False
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        new_outcomes, metrics = materialize_with_metrics(
            batch, dates=F.collect_set(utc_date("hour_start"))
        )
        if not metrics["dates"]:
            return
        outcomes_table.append(new_outcomes, one_date=len(metrics["dates"]) == 1)
        affected_hours = materialize_join_side(
            new_outcomes.select(*HOUR_KEY).distinct()
        )
        health_table.upsert(
            _aggregate_hourly_health(
                lookup_join(
                    outcomes_table.read(metrics["dates"]),
                    affected_hours,
                    HOUR_KEY,
                    "left_semi",
                )
            )
        )

    calls = stream_parquet(spark, landing, API_CALL_SCHEMA, pace).withColumns(
        {
            "hour_start": F.window("called_at", "1 hour")["start"],
            "outcome": call_outcome(),
        }
    )
    run_stream(calls.select(*CALL_OUTCOME_SCHEMA.names), progress, pace, process_batch)
    return health_table.read()


def _aggregate_hourly_health(outcomes: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    hourly_groups = outcomes.distinct().groupBy(*HOUR_KEY)
    return hourly_groups.agg(
        F.count("*").alias("calls"),
        F.count_if(outcome == "timeout").alias("timeouts"),
        F.count_if(outcome == "http_error").alias("http_errors"),
        F.count_if(outcome == "damaged").alias("damaged"),
        (F.count_if(outcome == "ok") / F.count("*")).alias("success_rate"),
    )


def track_failure_bursts(
    spark: SparkSession, landing: str, location: str, progress: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each endpoint's bursts of failed calls in `<location>/bursts`, and return them.

    A late-arriving failure can merge two bursts of any age, which a session window supports only by emitting
    all sessions on every batch. Instead, failures are stored in `<location>/failures`, and each batch recomputes
    only the bursts that overlap the affected dates.
    """
    failures_table = PartitionedTable(
        spark, f"{location}/failures", FAILED_CALL_SCHEMA, utc_date("called_at")
    )
    bursts_table = PartitionedTable(
        spark, f"{location}/bursts", FAILURE_BURST_SCHEMA, utc_date("started_at")
    )
    burst_dates = F.sequence(utc_date("started_at"), utc_date("ended_at"))

    def overlaps_dates(dates: set[date]) -> Column:
        return F.exists(burst_dates, lambda day: day.isin(dates))

    def process_batch(batch: DataFrame, _: int) -> None:
        called_at = F.col("called_at")
        gap = F.lit(BURST_GAP)
        new_failures, metrics = materialize_with_metrics(
            batch,
            before=F.collect_set(utc_date(called_at - gap)),
            after=F.collect_set(utc_date(called_at + gap)),
        )
        affected_dates = {*metrics["before"], *metrics["after"]}
        if not affected_dates:
            return
        failures_table.append(new_failures)
        partition_dates = affected_dates | collect_distinct_dates(
            bursts_table.read().filter(overlaps_dates(affected_dates)),
            F.explode(burst_dates),
        )
        recomputed = find_failure_bursts(failures_table.read(partition_dates)).filter(
            overlaps_dates(affected_dates)
        )
        bursts_table.rewrite(
            partition_dates,
            lambda existing: existing.filter(
                ~overlaps_dates(affected_dates)
            ).unionByName(recomputed),
        )

    calls = stream_parquet(spark, landing, API_CALL_SCHEMA, pace)
    run_stream(
        calls.filter(call_outcome() != "ok").select(*FAILED_CALL_SCHEMA.names),
        progress,
        pace,
        process_batch,
    )
    return bursts_table.read()


def find_failure_bursts(failures: DataFrame) -> DataFrame:
    """Deduplicate failed calls and sessionize them into bursts per endpoint.

    Failures in the same `BURST_GAP`-wide time bucket always share a burst, so they are pre-aggregated by bucket.
    Each endpoint's window partition then has at most one row per minute, regardless of how many calls failed.
    """
    gap_seconds = BURST_GAP.total_seconds()
    calls = failures.distinct().withColumn(
        "cell", F.floor(F.unix_seconds("called_at") / gap_seconds)
    )
    buckets = calls.groupBy("endpoint", "cell").agg(
        F.min("called_at").alias("first"), F.max("called_at").alias("last")
    )
    endpoint_window = Window.partitionBy("endpoint").orderBy("cell")
    is_burst_start = F.coalesce(
        seconds_between(F.lag("last").over(endpoint_window), "first") > gap_seconds,
        F.lit(True),
    )
    burst_starts = buckets.withColumn(
        "opened_at", F.when(is_burst_start, F.col("first"))
    ).select(
        "endpoint", "cell", F.max("opened_at").over(endpoint_window).alias("started_at")
    )
    return (
        lookup_join(calls, burst_starts, ["endpoint", "cell"])
        .groupBy("endpoint", "started_at")
        .agg(
            F.max("called_at").alias("ended_at"),
            F.count("*").alias("failed_calls"),
            F.count_distinct("request_key").alias("request_keys"),
        )
    )
