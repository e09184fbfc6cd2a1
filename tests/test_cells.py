"""Tests for parsing individual cell values. The malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from furrow.functions import cells
from furrow.rules import MISSING_TOKENS, CleaningRules
from tests import plain_python
from tests.support import make_df, settings

few_large_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def convert_cells(spark, converter, texts, *rules):
    df = make_df(spark, "cell string", [(text,) for text in texts])
    return dict(df.select("cell", converter(col("cell"), *rules)).collect())


def concat_strategy(*choices):
    return st.tuples(*map(st.sampled_from, choices)).map("".join)


def test_missing_tokens_require_exact_match(spark):
    non_missing = [" ", "na", " NA", "NONE", "N/A ", "0"]
    expected = {
        **dict.fromkeys([*MISSING_TOKENS, None]),
        **{text: text for text in non_missing},
    }
    assert convert_cells(spark, cells.as_text, expected) == expected


def test_sensor_type_alias_requires_exact_match(spark):
    non_aliases = ["SoilMoisture", "soilm", "SoilM ", "SoilMoist"]
    expected = {
        "SoilM": "SoilMoisture",
        "NA": None,
        **{text: text for text in non_aliases},
    }
    assert convert_cells(spark, cells.as_sensor_type, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers(spark, ansi):
    expected = {
        **{"12.5": 12.5, "1e3": 1000.0, "5.": 5.0, "-.5": -0.5, "\t+7 \n": 7.0},
        **{"inf": math.inf, " -INFINITY ": -math.inf, "1e999": math.inf},
        **dict.fromkeys(
            ["abc", "NaN", "NAN", "12F", "1d", "1,000", "1_000", "0x1p3", ".", "1e"]
        ),
        **dict.fromkeys(["\xa07", "１２", "- 1", "", None]),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert convert_cells(spark, cells.as_number, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_timestamps(spark, ansi):
    valid = [
        "01/07/2023 05:07",
        "01/07/20023 05:07",
        "1/7/2023 5:7",
        "\t1/07/2023 \xa005:7\xa0",
    ]
    invalid = [
        *(
            "31/02/2023 10:00",
            "2023-07-01 10:00",
            "01/07/2023 10:00:30",
            "01/07/2023 24:00",
        ),
        *(
            "01/07/3023 10:00",
            "31/12/1676 23:59",
            "01/01/2263 00:00",
            "01/07/23 10:00",
            "",
            None,
        ),
    ]
    expected = {
        **dict.fromkeys(valid, datetime(2023, 7, 1, 5, 7)),
        **dict.fromkeys(invalid),
        "01/01/1677 00:00": datetime(1677, 1, 1),
        "31/12/2262 23:59": datetime(2262, 12, 31, 23, 59),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert convert_cells(spark, cells.as_time, expected) == expected


def test_preserves_timestamp_in_dst_gap(spark):
    expected = {"26/03/2023 01:30": datetime(2023, 3, 26, 1, 30)}
    assert convert_cells(spark, cells.as_time, expected) == expected


def test_parses_areas_and_dates(spark):
    areas = {
        "+007": 7,
        "-3": -3,
        **dict.fromkeys(["1234567890", " 5", "5\n", "5.0", "86 ha"]),
    }
    assert convert_cells(spark, cells.as_whole_number, areas) == areas
    dates = {
        "0001-01-01": date.min,
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            ["0000-01-01", "2021-02-29", "2021-1-5", "2021", "2021-01-05 ", "soon"]
        ),
    }
    assert convert_cells(spark, cells.as_date, dates) == dates


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(
        ("-99.9",), {"Temp": "Temperature"}, {"2032": "2023"}, "d MMM yyyy"
    )
    dates = {"5 Jan 2021": date(2021, 1, 5), "2021-01-05": None}
    assert convert_cells(spark, cells.as_date, dates, rules) == dates
    assert convert_cells(spark, cells.as_number, ["-99.9"], rules) == {"-99.9": None}
    sensor_types = {"Temp": "Temperature", "SoilM": "SoilM", "NA": "NA"}
    assert (
        convert_cells(spark, cells.as_sensor_type, sensor_types, rules) == sensor_types
    )
    timestamps = {
        "01/07/2032 05:07": datetime(2023, 7, 1, 5, 7),
        "01/07/20023 05:07": None,
    }
    assert convert_cells(spark, cells.as_time, timestamps, rules) == timestamps


@few_large_examples
@given(
    st.lists(
        st.text("0123456789+-.eE \tinfFdx_", max_size=6), min_size=100, max_size=100
    )
)
def test_number_parsing_matches_reference(spark, texts):
    expected = {text: plain_python.number(text) for text in texts}
    assert convert_cells(spark, cells.as_number, texts) == expected


TIME_TEXTS = concat_strategy(
    ["", "", " ", "\u2003"],
    ["1/", "01/", "29/", "31/", "00/"],
    ["2/", "02/", "12/", "13/"],
    ["2023", "2024", "20023", "1677", "2263", "202"],
    [" ", " ", "\t ", "T"],
    ["0:", "09:", "23:", "24:"],
    ["0", "07", "59", "60", "1Z"],
    ["", "", "\n", ":00"],
)


@few_large_examples
@given(st.lists(TIME_TEXTS, min_size=100, max_size=100))
def test_timestamp_parsing_matches_reference(spark, texts):
    expected = {text: plain_python.parse_timestamp(text) for text in texts}
    assert convert_cells(spark, cells.as_time, texts) == expected
