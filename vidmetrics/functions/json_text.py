"""Strict JSON parsing that distinguishes malformed documents from valid ones with missing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from vidmetrics.schemas import BIGINT, TEXT, Endpoint, build_struct_type

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"


def parse_json_object(text: Column, schema: StructType, **options: str) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array whose second element is a sentinel holding the text's hash. The parser finds the
    sentinel at that position only if the text was a single complete value.
    """
    text_hash = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_END_SENTINEL}":'),
        text_hash.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped,
        ArrayType(build_struct_type(schema, **{_END_SENTINEL: BIGINT})),
        STRICT_JSON_OPTIONS | options,
    )

    def unwrap_if_valid(elements: Column) -> Column:
        return F.when(
            (F.size(elements) == 2) & (F.get(elements, 1)[_END_SENTINEL] == text_hash),
            F.get(elements, 0),
        )

    # Bind the result to a lambda argument so the text is parsed once, however often it is referenced.
    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one complete JSON object. The result is never null."""
    return parse_json_object(text, build_struct_type()).isNotNull()


def parse_response(body: Column, endpoint: Endpoint) -> Column:
    """Parse `items` and `nextPageToken` from a response body. Missing fields are null.

    Items are parsed individually so that a malformed item does not affect the others.
    """

    def parse_items(response: Column) -> Column:
        items = F.transform(
            response["items"],
            lambda item: F.from_json(item, endpoint.item, STRICT_JSON_OPTIONS),
        )
        return response.withField("items", items)

    raw_response = F.from_json(
        body,
        build_struct_type(items=ArrayType(TEXT), nextPageToken=TEXT),
        STRICT_JSON_OPTIONS,
    )
    return F.get(F.transform(F.array(raw_response), parse_items), 0)
