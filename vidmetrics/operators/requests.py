"""Batch video IDs into API requests for video details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.operators.windows import Ordering, row_position, with_distributed_window

# API limit on the number of IDs per request.
IDS_PER_REQUEST = 50


def batch_video_ids(
    videos: DataFrame,
    group: Sequence[str] = (),
    order: Ordering = ("video_id",),
    batch_size: int = IDS_PER_REQUEST,
) -> DataFrame:
    """Split each group's ordered videos into requests of `batch_size` IDs. Only a group's last batch can be smaller.

    Returns the group columns, a 1-based `request_no`, the `video_ids` and their comma-separated `request_key`.
    """
    numbered = with_distributed_window(videos, group, order, position=row_position())
    request_no = (F.floor((F.col("position") - 1) / batch_size) + 1).alias("request_no")
    sorted_videos = F.sort_array(F.collect_list(F.struct("position", "video_id")))
    requests = numbered.groupBy(*group, request_no).agg(
        sorted_videos["video_id"].alias("video_ids")
    )
    return requests.withColumn("request_key", F.array_join("video_ids", ","))
