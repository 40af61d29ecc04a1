"""Parse the raw log of video service API calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vidmetrics.functions import is_json_object
from vidmetrics.functions.json_text import STRICT_JSON_OPTIONS
from vidmetrics.operators.listings import item_count
from vidmetrics.schemas import ENDPOINTS, TEXT, build_struct_type
from vidmetrics.sources.paging import HTTP_OK

# Items stay as JSON strings, so one schema fits every endpoint and a malformed item does not affect the others.
_GENERIC_RESPONSE_SCHEMA = build_struct_type(
    items=ArrayType(TEXT), nextPageToken=TEXT, error=build_struct_type(message=TEXT)
)


def call_outcome() -> Column:
    """Classify a call as `timeout`, `http_error`, `damaged` or `ok`. A truncated HTTP 200 body is `damaged`."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "timeout")
        .when(status != HTTP_OK, "http_error")
        .when(is_json_object(F.col("response_body")), "ok")
        .otherwise("damaged")
    )


def next_page_token() -> Column:
    """Extract the next page token from `response_body`, or null on the last page."""
    response = F.from_json(
        "response_body", build_struct_type(nextPageToken=TEXT), STRICT_JSON_OPTIONS
    )
    return F.nullif(response["nextPageToken"], F.lit(""))


def with_parsed_response(calls: DataFrame) -> DataFrame:
    """Parse `response_body` into `response`, and add its `item_count` and non-null `item_ids`."""
    parsed = calls.withColumn(
        "response",
        F.from_json("response_body", _GENERIC_RESPONSE_SCHEMA, STRICT_JSON_OPTIONS),
    )
    return parsed.withColumns(
        {
            "item_count": item_count("response.items"),
            "item_ids": F.coalesce(
                F.array_compact(F.transform("response.items", _extract_item_id)),
                F.array(),
            ),
        }
    )


def _extract_item_id(item: Column) -> Column:
    item_id = F.get_json_object(item, "$.id")
    for endpoint in ENDPOINTS:
        if endpoint.id_path != "id":
            nested_id = F.get_json_object(item, f"$.{endpoint.id_path}")
            item_id = F.when(F.col("endpoint") == endpoint.name, nested_id).otherwise(
                item_id
            )
    return item_id


def parse_calls(calls: DataFrame) -> DataFrame:
    """Return one row per call with its outcome and parsed response fields.

    Bodies are parsed before deduplication, so only the small parsed results are shuffled.
    """
    parsed = with_parsed_response(calls).withColumn("outcome", call_outcome())
    is_ok = F.col("outcome") == "ok"
    has_json_error = (F.col("outcome") == "http_error") & is_json_object(
        F.col("response_body")
    )
    return parsed.select(
        "call_id",
        "endpoint",
        "outcome",
        F.when(is_ok, F.col("item_count")).alias("item_count"),
        F.when(is_ok, F.array_join("item_ids", ",")).alias("item_ids"),
        F.when(is_ok, F.nullif(F.col("response.nextPageToken"), F.lit(""))).alias(
            "next_page_token"
        ),
        F.when(has_json_error, F.col("response.error.message")).alias("error_message"),
    ).distinct()
