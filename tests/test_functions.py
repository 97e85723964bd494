"""Tests for column expressions. The invalid values and malformed CSV in this file are synthetic."""

import csv
import io
import sys
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df
from touchline.functions.conversions import (
    as_count,
    as_day,
    make_date_conversion,
    as_id,
    as_number,
)
from touchline.functions.dates import completed_years, season_label, week_start
from touchline.functions.football import Labels
from touchline.functions.parsing import (
    narrowest_type,
    null_if_missing,
    parse_day,
    parse_integer,
    parse_numeric_id,
)
from touchline.functions.text import WHITESPACE, strip

NAN = float("nan")
MAX_ID = 2**63 - 1


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, expected, data_type="string"):
    assert evaluate(spark, column_fn, expected, data_type) == list(expected.values())


def test_whitespace_matches_python_isspace():
    assert WHITESPACE == "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    check(
        spark,
        strip,
        {
            f"{WHITESPACE}a \tb{WHITESPACE}": "a \tb",
            " \t": "",
            zero_width: zero_width,
            None: None,
        },
    )


def test_parse_day_requires_valid_iso_date_prefix(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "\xa0 2024-02-29\t", "2024-02-29 20:45:00", "2024-02-29x"],
        date(2024, 2, 29),
    )
    invalid = [
        "2023-02-29",
        "2025-13-01",
        "0000-01-01",
        "2026",
        "2026-1-5",
        "31/12/2024",
        "tbd",
        "",
        None,
    ]
    check(spark, parse_day, valid | dict.fromkeys(invalid))


def test_parse_integer_allows_spaces_sign_and_zero_fraction(spark):
    invalid = dict.fromkeys(["2.7", "1e2", "90'", "\t3", "3\n", "", str(MAX_ID + 1)])
    check(
        spark,
        parse_integer,
        {" 3 ": 3, "+4": 4, "-631.0": -631, str(MAX_ID): MAX_ID} | invalid,
    )
    check(
        spark,
        lambda col: parse_integer(col, max_digits=18),
        {"9" * 18: 10**18 - 1, "1" * 19: None},
    )


def test_parse_numeric_id_normalizes_integer_notations(spark):
    equivalent_ids = dict.fromkeys(["631", "631.0", " 6.31e2 ", "+0631."], "631")
    check(
        spark,
        parse_numeric_id,
        equivalent_ids
        | {"-0.0": "0", "631.5": None, "1d": None, str(MAX_ID): str(MAX_ID)},
    )


def test_null_if_missing_matches_null_markers_exactly(spark):
    check(
        spark,
        null_if_missing,
        {"NA": None, "": None, "None": None, " NA": " NA", "na": "na", " ": " "},
    )


@pytest.mark.parametrize(
    ("conversion", "data_type", "expected"),
    [
        (
            as_id,
            "double",
            {631.0: "631", 15_000_000.0: "15000000", 1.5: "1.5", NAN: None, None: None},
        ),
        (as_id, "decimal(9,2)", {Decimal("631.00"): "631"}),
        (as_id, "bigint", {MAX_ID: str(MAX_ID), None: None}),
        (
            as_count,
            "string",
            {
                "2.7": 2,
                "-2.7": -2,
                "1e2": 100,
                ".5": 0,
                "x": 0,
                "NaN": 0,
                "1e999": 0,
                None: 0,
            },
        ),
        (as_count, "double", {2.7: 2, -2.7: -2, NAN: 0, float("inf"): 0, None: 0}),
        (as_count, "bigint", {MAX_ID: MAX_ID, -1: -1, None: 0}),
        (
            as_number,
            "string",
            {
                " 1.5e6 ": 1_500_000.0,
                "-0": 0.0,
                "NaN": None,
                "1d": None,
                "Infinity": None,
            },
        ),
        (
            make_date_conversion("dd/MM/yyyy"),
            "string",
            {" 31/12/2024": date(2024, 12, 31), "30/02/2024": None, "tbd": None},
        ),
        (as_day, "date", {date(2026, 5, 8): date(2026, 5, 8)}),
    ],
)
def test_conversions_accept_any_source_type(spark, conversion, data_type, expected):
    source_type = create_df(spark, [], f"value {data_type}").schema["value"].dataType
    check(spark, lambda col: conversion(col, source_type), expected, data_type)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([None], "empty"),
        ([" 1", "-2 ", None], "bigint"),
        (["1", "631.0", "1e5"], "double"),
        (["1" * 19], "double"),
        (["TRUE", "false"], "boolean"),
        (["1", "true"], "string"),
        (["1", " "], "string"),
    ],
)
def test_infers_narrowest_type_that_fits_all_values(spark, values, expected):
    assert evaluate(spark, narrowest_type, values) == [expected]


def test_unmapped_positions_become_unknown_and_unmapped_countries_pass_through(spark):
    labels = Labels()
    check(
        spark,
        labels.position,
        {"Attack": "Forward"}
        | dict.fromkeys(["attack", "Forward", "", None], "Unknown"),
    )
    check(
        spark,
        labels.country,
        {"England": "GB-ENG", "Norway": "Norway", "france": "france", None: None},
    )
    check(spark, Labels(positions={}).position, {"Attack": "Unknown"})


def test_calendar_attributes(spark):
    check(
        spark,
        season_label,
        {date(1999, 1, 2): "1999/00", date(2023, 12, 31): "2023/24"},
        "date",
    )
    monday = date(2025, 12, 29)
    check(
        spark,
        week_start,
        {monday: monday, date(2026, 1, 4): monday, None: None},
        "date",
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    ages = {date(2021, 2, 28): 20, date(2021, 3, 1): 21, date(2024, 2, 29): 24}
    check(
        spark,
        lambda as_of: completed_years(F.lit(date(2000, 2, 29)), as_of),
        ages,
        "date",
    )


csv_records = st.lists(
    st.lists(st.text('ab ,"\n\r\\é𐌰', max_size=6), min_size=1, max_size=4), max_size=5
)
