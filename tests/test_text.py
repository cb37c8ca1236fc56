"""Tests for parsing symbols, dates, ratios and JSON documents."""

import datetime

import pytest
from pyspark.sql import functions as F

from barloom.functions import text
from barloom.functions.documents import is_json_object
from tests.support import create_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict) -> None:
        input_df = create_df(spark, [(value,) for value in expected], "value STRING")
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return assert_outputs


def test_ticker_is_symbol_prefix_before_first_dot(check):
    check(
        text.ticker_of,
        {"7203.T": "7203", "0123": "0123", "a.b.c": "a", ".T": "", " 1.T": " 1"},
    )


def test_appends_suffix_only_to_ascii_digit_tickers(check):
    unchanged = ["130A", "7203.T", "", "１２３", "12\n"]
    check(text.symbol_of, {"0123": "0123.T"} | {ticker: ticker for ticker in unchanged})


def test_parse_ratio_handles_valid_and_malformed_input(check):
    malformed = [
        "1:0",
        "1:",
        "-1:2",
        "1:2:3",
        "1:.5",
        "1.:2",
        "1e1:2",
        "1:2\n",
        "未定",
        "",
        None,
    ]
    valid = {
        "1:2": 0.5,
        "1 : 2": 0.5,
        "１\u3000：２": 0.5,
        "10:1": 10,
        "1:2.5": 0.4,
        "0:1": 0,
    }
    check(text.parse_ratio, valid | dict.fromkeys(malformed))


def test_parse_date_requires_valid_date_in_exact_format(check):
    leap_day = datetime.date(2024, 2, 29)
    invalid = [
        "2025/2/29",
        "2024/2-29",
        " 2024/2/29",
        "2024/2/29\n",
        "20240229",
        "0000/1/1",
        "24/2/29",
    ]
    check(
        lambda value: text.parse_date(
            value, text.SLASH_DATE_PATTERN, text.HYPHEN_DATE_PATTERN
        ),
        {"2024/2/29": leap_day, "2024-02-29": leap_day} | dict.fromkeys(invalid),
    )
    check(
        lambda value: text.parse_date(value, text.COMPACT_DATE_PATTERN),
        {
            "20240229": leap_day,
            "2024229": None,
            "20241301": None,
            "２０２４０２２９": None,
        },
    )


def test_removes_substrings_and_trims_unicode_whitespace(check):
    check(
        lambda name: text.remove_substrings(name, ["（株）"]),
        {"（株）\u3000A B\u00a0（株）": "A B", "": ""},
    )


def test_is_json_object_requires_exactly_one_complete_object(check):
    valid = [
        "{}",
        ' {"a": NaN,\n"b": [-Infinity]}\n',
        '{"end": "reached"}',
        '{"end": [1]}',
    ]
    invalid = [
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{}, {}",
        "{'a': 1}",
        '{"a": 1,}',
    ]
    invalid += ['{}, {"end": "reached"}', '{}, {"end": "reached"}]']
    check(is_json_object, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))
