"""Tests for column expressions, using Python's string, date and CSV handling as the reference where possible."""

import csv
import math
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from starkiln.functions import csv_fields, dates, numbers, text
from starkiln.sources.scratch import create_small_df


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = create_small_df(
            spark, enumerate(values), f"place int, value {data_type}"
        ).repartition(2)
        return [
            result
            for _, result in sorted(df.select("place", function("value")).collect())
        ]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_results(function, expected, data_type="string"):
        assert (
            dict(zip(expected, apply(function, list(expected), data_type), strict=True))
            == expected
        )

    return assert_results


def test_strip_matches_python_across_unicode_whitespace_range(apply):
    characters = [chr(code_point) for code_point in (*range(0x3002), 0xFEFF, 0x1F69A)]
    values = [
        template.format(character)
        for character in characters
        for template in ("{0}", "{0}a b", "a{0}b{0}")
    ]
    assert apply(text.strip, [*values, "", None]) == [
        *(value.strip() for value in values),
        "",
        None,
    ]


def test_recode_replaces_exact_matches_only(check):
    check(
        lambda column: text.recode(column, {"S": "Small"}),
        {"S": "Small", "s": "s", "SS": "SS", None: None},
    )


def test_non_finite_values_become_null(apply):
    assert apply(
        numbers.finite, [1.5, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.5, None, None, None, None]


def test_only_zero_is_false(check):
    check(
        numbers.is_nonzero, {0: False, 1: True, 2: True, -1: True, None: True}, "bigint"
    )
    check(
        lambda column: numbers.is_nonzero(column, if_missing=False),
        {None: False},
        "bigint",
    )


def test_parses_integers(check):
    invalid = dict.fromkeys(["7.0", "1e3", "\t7", "", "-", str(2**63), "٧", "7\n"])
    check(numbers.parse_whole_number, {" +007 ": 7, str(-(2**63)): -(2**63), **invalid})


def test_parses_decimal_literals(check):
    invalid = dict.fromkeys(["7d", "0x1p3", "Infinity", "NaN", "21,5", ".", "1e"])
    check(
        numbers.parse_decimal_literal,
        {"7.": 7.0, " -.5 ": -0.5, "1E-3": 0.001, **invalid},
    )


def test_timestamps_must_be_valid_and_match_format_exactly(check):
    invalid = [
        "2024-01-01",
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
    ]
    invalid += ["2024-01-01 10:00:00\n", "0000-01-01 00:00:00", None]
    in_daylight_saving_gap = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(dates.parse_timestamp, in_daylight_saving_gap | dict.fromkeys(invalid))


def test_parses_timestamps_with_custom_format(check):
    expected = {
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "31/02/2024 02:30": None,
        "junk": None,
    }
    check(lambda column: dates.parse_timestamp(column, "dd/MM/yyyy HH:mm"), expected)


def test_parses_day_first_dates(check):
    invalid = dict.fromkeys(
        ["12/25/2023", "2015-01-13", "1/2/15", "29/2/2023", " 1/2/2015", "junk"]
    )
    check(
        dates.parse_day_first_date,
        {"1/2/2015": date(2015, 2, 1), "13-01/2015": date(2015, 1, 13), **invalid},
    )


def test_calendar_attributes_ignore_session_time_zone(check):
    timestamp = datetime(2024, 3, 10, 2, 30)
    check(
        dates.hour_start,
        {timestamp: datetime(2024, 3, 10, 2), None: None},
        "timestamp_ntz",
    )
    expected = {
        timestamp: (date(2024, 3, 10), 2024, 3, 10, 2, "Sunday", True),
        None: (None,) * 7,
    }
    check(
        lambda column: F.struct(*dates.calendar_attributes(column).values()),
        expected,
        "timestamp_ntz",
    )


def _is_well_quoted(line: str) -> bool:
    transitions = {
        "start": {'"': "quoted", ",": "start", "a": "bare"},
        "bare": {",": "start", "a": "bare"},
        "quoted": {'"': "closed", ",": "quoted", "a": "quoted"},
        "closed": {'"': "quoted", ",": "start"},
        None: {},
    }
    state = "start"
    for character in line:
        state = transitions[state].get(character)
    return state not in (None, "quoted")


def test_all_short_lines_are_validated_and_split_correctly(apply):
    lines = [
        "".join(characters)
        for length in range(1, 8)
        for characters in product('a",', repeat=length)
    ]
    assert apply(csv_fields.is_well_quoted, lines) == [
        _is_well_quoted(line) for line in lines
    ]
    valid_lines = list(filter(_is_well_quoted, lines))
    fields = apply(
        lambda line: F.transform(csv_fields.split_fields(line), csv_fields.undouble),
        valid_lines,
    )
    assert fields == list(csv.reader(valid_lines))


def test_very_long_lines_do_not_overflow_the_stack(apply):
    lines = ['"' + 'a""' * 200_000 + '"', '"a",' * 200_000]
    assert apply(csv_fields.is_well_quoted, [*lines, lines[0][:-1]]) == [
        True,
        True,
        False,
    ]
    assert apply(lambda line: F.size(csv_fields.split_fields(line)), lines) == [
        1,
        200_001,
    ]


def test_null_markers_match_exactly(check):
    assert len(set(csv_fields.NULL_MARKERS)) == 19
    unchanged = {value: value for value in ("none", " NA", " ")}
    check(
        csv_fields.null_if_missing, dict.fromkeys(csv_fields.NULL_MARKERS) | unchanged
    )
