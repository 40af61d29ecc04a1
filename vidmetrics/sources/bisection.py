"""Bisect failed video detail requests to isolate the IDs that cause the failure."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.operators.snapshots import union_batches
from vidmetrics.schemas import VIDEOS
from vidmetrics.scratch import materialize_with_metrics
from vidmetrics.sources.services import CURSOR_SCHEMA, Service

_MAX_QUOTED_CHARS = 200


@dataclass(frozen=True)
class BisectingService:
    """A `service` wrapper that retries failed multi-video requests in halves until each failing ID is isolated.

    A bisected request ends in the `split` state. One bad ID among 50 costs at most twelve extra requests. During a
    full outage every ID fails, so a request for n IDs fans out into about 2n requests.
    """

    service: Service

    def follow(self, cursors: DataFrame) -> DataFrame:
        can_split = (
            (F.col("endpoint") == VIDEOS.name)
            & (F.col("page_no") == 0)
            & (F.size(_request_video_ids()) > 1)
        )
        state = F.when(can_split & (F.col("state") == "failed"), "split").otherwise(
            F.col("state")
        )
        is_split, batches = F.col("state") == "split", []
        while True:
            responses = self.service.follow(cursors).withColumn("state", state)
            responses, metrics = materialize_with_metrics(
                responses, split=F.count_if(is_split)
            )
            batches.append(responses)
            if not metrics["split"]:
                return union_batches(*batches)
            cursors = (
                responses.filter(is_split)
                .withColumn("request_key", F.explode(_bisect_request_key()))
                .select(*CURSOR_SCHEMA.names)
            )


def get_failed_videos(requests: DataFrame) -> DataFrame:
    """Return each `video_id` in a failed detail request, with the request's `attempts` and last `error`."""
    last_call = F.try_element_at("live_calls", F.lit(-1))
    status = F.concat(F.lit("HTTP "), last_call["http_status"].cast("string"))
    error = F.concat_ws(
        ": ",
        F.coalesce(status, F.lit("no answer")),
        last_call["failed_body"].substr(1, _MAX_QUOTED_CHARS),
    )
    failed = requests.filter(
        (F.col("endpoint") == VIDEOS.name) & (F.col("state") == "failed")
    )
    return failed.select(
        F.explode(_request_video_ids()).alias("video_id"),
        "attempts",
        error.alias("error"),
    )


def _request_video_ids() -> Column:
    return F.split("request_key", ",")


def _bisect_request_key() -> Column:
    ids = _request_video_ids()
    half = F.shiftright(F.size(_request_video_ids()), 1)
    return F.array(
        *(
            F.array_join(part, ",")
            for part in (F.slice(ids, 1, half), F.slice(ids, half + 1, half + 1))
        )
    )
