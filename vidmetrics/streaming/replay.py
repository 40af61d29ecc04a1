"""Replay stored rows through a streaming job, for example to backfill its table."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.files import Location
from vidmetrics.schemas import Endpoint
from vidmetrics.scratch import new_scratch_path
from vidmetrics.sources.pages import Pages, get_endpoint_dir, serialize_pages
from vidmetrics.streaming.runner import SHUFFLE_PARTITIONS_KEY, Pace

StreamingJob = Callable[[SparkSession, str, str, str, Pace], DataFrame]

# IDs of the deliveries to land before the job's first and second runs, respectively.
DELIVERIES_BY_RUN = ((0, 1), (2,))
NUM_DELIVERIES = sum(map(len, DELIVERIES_BY_RUN))
# All feed formats support this codec, and Spark decompresses it automatically on read.
COMPRESSION = "gzip"


@dataclass(frozen=True)
class ReplayFeed:
    """Rows to write as files to the landing directory, or to an endpoint's subdirectory if `endpoint` is set."""

    rows: DataFrame
    file_format: str = "parquet"
    endpoint: Endpoint | None = None

    @classmethod
    def of_pages(cls, pages: Pages, endpoint: Endpoint) -> ReplayFeed:
        return cls(serialize_pages(pages.load(endpoint)), "text", endpoint)


def replay(
    job: StreamingJob, *feeds: ReplayFeed, location: str | None = None
) -> DataFrame:
    """Land `feeds` incrementally in the shared scratch directory, run `job` on them and return its output.

    Rows are assigned to deliveries round-robin, so they arrive out of order and duplicates arrive separately.
    The job stops before the last delivery and then resumes from its checkpoint. It writes to a new table in
    the scratch directory unless `location` is given.
    """
    spark = feeds[0].rows.sparkSession
    work_dir = Location(spark, new_scratch_path(spark, "replay"))
    landing_dir = (work_dir / "landing").uri
    feed_dirs = []
    for index, feed in enumerate(feeds):
        staging_dir = work_dir / f"waiting-{index}"
        rows_with_delivery = feed.rows.withColumn(
            "delivery", F.monotonically_increasing_id() % NUM_DELIVERIES
        )
        rows_with_delivery.write.partitionBy("delivery").format(feed.file_format).save(
            staging_dir.uri, compression=COMPRESSION
        )
        feed_dirs.append(
            (
                staging_dir,
                Location(
                    spark,
                    (
                        get_endpoint_dir(landing_dir, feed.endpoint)
                        if feed.endpoint
                        else landing_dir
                    ),
                ),
            )
        )

    for delivery_ids in DELIVERIES_BY_RUN:
        max_file_count = max(
            _move_to_landing(staging_dir, target_dir, delivery_ids)
            for staging_dir, target_dir in feed_dirs
        )
        files_per_batch = max(math.ceil(max_file_count / len(delivery_ids)), 1)
        batch_config = Pace(
            files_per_batch,
            state_partitions=min(
                files_per_batch * NUM_DELIVERIES,
                int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
            ),
        )
        result = job(
            spark,
            landing_dir,
            location or (work_dir / "table").uri,
            (work_dir / "progress").uri,
            batch_config,
        )
    return result


def _move_to_landing(
    staging_dir: Location, target_dir: Location, delivery_ids: tuple[int, ...]
) -> int:
    """Move the staged delivery partitions into the landing directory and return the number of files moved."""
    target_dir.make_folder()
    file_count = 0
    for delivery_id in delivery_ids:
        delivery_dir = staging_dir / f"delivery={delivery_id}"
        if delivery_dir.exists():
            file_count += len(delivery_dir.children())
            delivery_dir.move_into(target_dir)
    return file_count
