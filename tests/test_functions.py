"""Tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, rows
from vidmetrics import functions
from vidmetrics.schemas import TIMESTAMP, TEXT, VIDEOS, build_struct_type


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `expected` to its value."""

    def assert_outputs(column_fn, expected: dict, input_type=TEXT):
        input_df = make_df(
            spark,
            [{"given": value} for value in expected],
            build_struct_type(given=input_type),
        )
        results = rows(input_df.withColumn("result", column_fn(F.col("given"))))
        assert {row["given"]: row["result"] for row in results} == expected

    return assert_outputs


def test_duration_seconds(check):
    valid = {
        "PT5M12S": 312,
        "PT1H": 3600,
        "PT90M": 5400,
        "P1DT2H3M4S": 93784,
        "P1W": 604800,
        "PT1.9S": 1,
        "PT2,5S": 2,
    }
    malformed = [
        "P1M",
        "P1Y",
        "P",
        "PT",
        "P1DT",
        "5:12",
        "PT1.5M",
        "-PT1S",
        "pt1s",
        "PT1S\n",
        "P99999999999999999W",
    ]
    check(
        functions.duration_seconds,
        valid | {"P0D": 0, "": 0, None: 0} | dict.fromkeys(malformed),
    )


def test_count_or_zero(check):
    valid = {
        "3000000000": 3_000_000_000,
        "007": 7,
        "9223372036854775807": 2**63 - 1,
        None: 0,
    }
    malformed = [
        "",
        "1.5",
        "n/a",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1,000",
        "٣",
        "9223372036854775808",
    ]
    check(functions.count_or_zero, valid | dict.fromkeys(malformed))


def test_parse_utc(check):
    valid = {
        "2024-01-30T01:00:00Z": at("2024-01-30 01:00"),
        "2024-01-30T01:00:00+00:00": at("2024-01-30 01:00"),
        "2024-01-30T01:00:00+05:30": at("2024-01-29 19:30"),
        "2024-01-30T01:00:00.000001Z": at("2024-01-30 01:00:00.000001"),
    }
    malformed = [
        None,
        "",
        "now",
        "2024-01-30",
        "2024-01-30T01:00:00",
        "2023-02-29T00:00:00Z",
        "2024-01-30T24:00:00Z",
    ]
    check(
        functions.parse_utc,
        valid | dict.fromkeys([*malformed, "2024-01-30T01:00:00.1234567Z"]),
    )


def test_parse_date(check):
    check(
        functions.parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-9": None,
            "2024": None,
        },
    )


def test_time_functions_use_utc_even_in_session_time_zone_dst_gap(check):
    dst_gap = at("2024-03-10 02:30:00.000120")
    pre_epoch = at("1969-12-31 23:59:59.5")
    check(
        functions.format_utc,
        {dst_gap: "2024-03-10T02:30:00Z", pre_epoch: "1969-12-31T23:59:59Z"},
        TIMESTAMP,
    )
    check(
        functions.utc_date,
        {dst_gap: date(2024, 3, 10), pre_epoch: date(1969, 12, 31), None: None},
        TIMESTAMP,
    )
    check(functions.utc_hour, {dst_gap: 2, pre_epoch: 23}, TIMESTAMP)
    check(
        functions.utc_week,
        {dst_gap: date(2024, 3, 4), at("2024-03-11"): date(2024, 3, 11)},
        TIMESTAMP,
    )


def test_format_capture_time_omits_zero_fractional_seconds(check):
    expected = {
        at("2024-01-30 12:00"): "2024-01-30T12:00:00+00:00",
        at("2024-01-30 12:00:00.000120"): "2024-01-30T12:00:00.000120+00:00",
    }
    check(functions.format_capture_time, expected, TIMESTAMP)


def test_instant_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        functions.instant(datetime(2024, 1, 30))


def test_id_list_parsing(check):
    check(
        functions.split_ids,
        {" cA ,\tcB\r\n": ["cA", "cB"], "cA,cA,": ["cA", "cA"], "": [], None: None},
    )
    check(functions.requested_ids, {"a,,b,a, a": ["a", "b", " a"], "": []})


def test_hashtag_and_word_extraction(check):
    check(
        functions.hashtags,
        {"#One#two #ONE # x #a_1! #तितागो": ["one", "two", "a_1", "तितागो"], "": []},
    )
    check(
        functions.words, {"It's 2 ВИДЕО, it_is": ["it", "s", "видео", "is"], "42": []}
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(check):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"_end_of_text": 1}',
    ]
    invalid = [
        None,
        "",
        "null",
        "7",
        "[]",
        "[{}]",
        "<html>",
        '{"a": [1',
        "{} x",
        "{}]",
        "{}{}",
        "{},{}",
        "{'a': 1}",
    ]
    nonstandard = ['{"a": NaN}', '{"a": 1,}', '{"a": 01}', '{"a": "\\q"}']
    check(
        functions.is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid + nonstandard, False),
    )


def test_parse_response_accepts_unquoted_counts_and_missing_items(check):
    def extract_view_counts(body):
        return functions.parse_response(body, VIDEOS)["items"]["statistics"][
            "viewCount"
        ]

    check(
        extract_view_counts,
        {'{"items": [{"statistics": {"viewCount": 5}}, {}]}': ["5", None], "{}": None},
    )
