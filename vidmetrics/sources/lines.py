"""Read and validate snapshot rows in JSON Lines, the warehouse's load format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType
from pyspark.sql.streaming import DataStreamReader

from vidmetrics.functions import parse_count, parse_date, parse_json_object, parse_utc
from vidmetrics.functions.text import WHITESPACE_CHARS
from vidmetrics.schemas import (
    BIGINT,
    DATE,
    TIMESTAMP,
    REQUIRED_COLUMNS,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_COLUMNS,
    TEXT,
    build_struct_type,
)

RAW_LINE_SCHEMA = build_struct_type(raw_line=TEXT)

# String fields are read as variants to distinguish "7" from 7. All other fields are read as strings and
# parsed strictly.
_RAW_FIELDS_SCHEMA = build_struct_type(
    **{
        field.name: VariantType() if field.dataType == TEXT else TEXT
        for field in SNAPSHOT_SCHEMA
    }
)
_NUMERIC_FIELDS_SCHEMA = build_struct_type(
    **{field.name: TEXT for field in SNAPSHOT_SCHEMA if field.dataType == BIGINT}
)


def _parse_json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


_PARSERS_BY_TYPE = {
    TEXT: _parse_json_string,
    BIGINT: parse_count,
    TIMESTAMP: parse_utc,
    DATE: parse_date,
}


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read the files under `path` into `file_name` and `raw_line` columns, as a batch or a stream."""
    lines = (
        reader.schema(RAW_LINE_SCHEMA)
        .options(lineSep="\n", recursiveFileLookup="true")
        .format("text")
        .load(path)
    )
    return lines.select(F.col("_metadata.file_name").alias("file_name"), "raw_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank `raw_line` into typed snapshot columns, with a rejection `reason` if it is invalid."""
    non_blank = lines.filter(F.btrim("raw_line", F.lit(WHITESPACE_CHARS)) != "")
    # The generator blocks predicate pushdown, so downstream filters do not parse the line again.
    raw = non_blank.withColumn(
        "_raw",
        F.explode(F.array(parse_json_object(F.col("raw_line"), _RAW_FIELDS_SCHEMA))),
    )
    signed = raw.withColumn(
        "_signed", F.explode(F.array(_parse_signed_numbers(F.col("raw_line"))))
    )
    typed = signed.withColumns(
        {
            field.name: _PARSERS_BY_TYPE[field.dataType](_raw_field_value(field.name))
            for field in SNAPSHOT_SCHEMA
        }
    )
    invalid_fields = F.concat_ws(
        ", ", *(F.when(_is_invalid_field(name), name) for name in SNAPSHOT_COLUMNS)
    )
    reason = F.when(F.col("_raw").isNull(), "not a JSON object").when(
        invalid_fields != "", F.concat(F.lit("missing or malformed: "), invalid_fields)
    )
    return typed.withColumn("reason", reason).drop("_raw", "_signed")


def _parse_signed_numbers(line: Column) -> Column:
    """Reparse numeric fields with -0 replaced by -1, because the JSON parser drops the sign of an unquoted -0."""
    rewritten_line = F.replace(line, F.lit("-0"), F.lit("-1"))
    return F.when(
        line.rlike(r":\s*-0"), parse_json_object(rewritten_line, _NUMERIC_FIELDS_SCHEMA)
    )


def _raw_field_value(name: str) -> Column:
    value = F.col("_raw")[name]
    return (
        F.coalesce(F.col("_signed")[name], value)
        if name in _NUMERIC_FIELDS_SCHEMA.names
        else value
    )


def _is_invalid_field(name: str) -> Column:
    if name in REQUIRED_COLUMNS:
        return F.col(name).isNull()
    raw_value = F.col("_raw")[name]
    return F.col(name).isNull() & raw_value.isNotNull() & ~F.is_variant_null(raw_value)


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid snapshot rows from the output of `parse_lines`."""
    return parsed.filter(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).drop(*SNAPSHOT_COLUMNS)
