"""Explicit schemas for the snapshot table, API response pages and other inputs. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_struct_type(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct type with the fields of `base_schemas` followed by `fields`, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


SNAPSHOT_SCHEMA = build_struct_type(
    video_id=TEXT,
    video_title=TEXT,
    channel_name=TEXT,
    channel_id=TEXT,
    playlist_id=TEXT,
    playlist_name=TEXT,
    published_at=TIMESTAMP,
    video_duration_seconds=BIGINT,
    like_count=BIGINT,
    view_count=BIGINT,
    comment_count=BIGINT,
    data_capture_date=DATE,
    data_capture_timestamp_utc=TIMESTAMP,
)
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_SCHEMA.names)
CAPTURE_DATE = "data_capture_date"
CAPTURED_AT = "data_capture_timestamp_utc"
SNAPSHOT_KEY = ("video_id", CAPTURE_DATE)
COUNTER_COLUMNS = ("view_count", "like_count", "comment_count")
PLAYLIST_COLUMNS = ("playlist_id", "playlist_name")
REQUIRED_COLUMNS = tuple(
    name for name in SNAPSHOT_COLUMNS if name not in PLAYLIST_COLUMNS
)

HIGH_WATER_MARK_SCHEMA = build_struct_type(
    channel_id=TEXT,
    high_water_mark=TIMESTAMP,
    last_captured_at=TIMESTAMP,
    rows_seen=BIGINT,
)

# A listing is one fetch of one request key. Rows with the same PAGE_KEY are duplicates of the same page.
LISTING_KEY = ("request_key", "fetched_at")
PAGE_KEY = (*LISTING_KEY, "page_no")


@dataclass(frozen=True)
class Endpoint:
    """A video service API endpoint and its response schema."""

    name: str
    table: str
    id_path: str
    item: StructType

    @property
    def page(self) -> StructType:
        """The schema of a landed page from this endpoint."""
        return build_struct_type(
            request_key=TEXT,
            page_no=INT,
            fetched_at=TIMESTAMP,
            items=ArrayType(self.item),
            next_page_token=TEXT,
        )


CHANNELS = Endpoint(
    name="channels",
    table="channel_pages",
    id_path="id",
    item=build_struct_type(
        id=TEXT,
        snippet=build_struct_type(title=TEXT),
        contentDetails=build_struct_type(
            relatedPlaylists=build_struct_type(uploads=TEXT)
        ),
    ),
)
PLAYLISTS = Endpoint(
    name="playlists",
    table="playlist_pages",
    id_path="id",
    item=build_struct_type(id=TEXT, snippet=build_struct_type(title=TEXT)),
)
PLAYLIST_ITEMS = Endpoint(
    name="playlistItems",
    table="playlist_item_pages",
    id_path="contentDetails.videoId",
    item=build_struct_type(
        contentDetails=build_struct_type(videoId=TEXT, videoPublishedAt=TEXT)
    ),
)
SEARCH = Endpoint(
    name="search",
    table="search_pages",
    id_path="id.videoId",
    item=build_struct_type(id=build_struct_type(videoId=TEXT)),
)
VIDEOS = Endpoint(
    name="videos",
    table="video_pages",
    id_path="id",
    item=build_struct_type(
        id=TEXT,
        snippet=build_struct_type(
            title=TEXT, channelId=TEXT, channelTitle=TEXT, publishedAt=TEXT
        ),
        contentDetails=build_struct_type(duration=TEXT),
        statistics=build_struct_type(likeCount=TEXT, viewCount=TEXT, commentCount=TEXT),
    ),
)
ENDPOINTS = (CHANNELS, PLAYLISTS, PLAYLIST_ITEMS, SEARCH, VIDEOS)

API_CALL_SCHEMA = build_struct_type(
    call_id=BIGINT,
    endpoint=TEXT,
    request_key=TEXT,
    page_token=TEXT,
    called_at=TIMESTAMP,
    http_status=INT,
    response_body=TEXT,
)

TABLE_SCHEMAS = {
    "video_snapshots": SNAPSHOT_SCHEMA,
    "snapshot_stage": build_struct_type(SNAPSHOT_SCHEMA, batch_no=INT),
    "snapshot_lines": build_struct_type(line_id=BIGINT, file_name=TEXT, raw_line=TEXT),
    "channel_config": build_struct_type(config_id=BIGINT, channel_ids=TEXT),
    "handle_lookups": build_struct_type(lookup_id=BIGINT, handle=TEXT),
    "api_calls": API_CALL_SCHEMA,
    "service_calls": API_CALL_SCHEMA,
    "service_videos": build_struct_type(VIDEOS.item, timeouts=INT),
    **{endpoint.table: endpoint.page for endpoint in ENDPOINTS},
}
