"""Test column expressions on hand-picked inputs."""

import pytest
from pyspark.sql import functions as F

from yardbook.functions import csv_text, headers, text
from yardbook.functions.seasons import saved_week, was_played
from yardbook.functions.urls import fill_template, url_parameter
from yardbook.sites.paged import list_total, split_pos_team
from yardbook.sources.clubs import ClubLookup

CASES = {
    "clean_text": (
        text.clean_text,
        {" a \n\xa0b\N{EM SPACE}": "a b", "": "", None: None},
    ),
    "to_double": (
        text.to_double,
        {" +1,234.50\xa0": 1234.5, "-3": -3.0, "007": 7.0}
        | dict.fromkeys(
            ["-", "", "1d", "1e3", "NaN", ".5", "5.", "1 2", "12%", ",1", "٣", None]
        ),
    ),
    "to_integer": (
        text.to_integer,
        {"-1,200": -1200, "3.0": None, "9" * 18: int("9" * 18), "9" * 19: None},
    ),
    "split_packed": (
        text.split_packed,
        {
            "12--3-0": ["12", "-3", "0"],
            "-4": ["-4"],
            "31:20": ["31:20"],
            "a-b": ["a-b"],
            "1-": ["1", ""],
        },
    ),
    "dash_to_zero": (text.dash_to_zero, {"-": "0", "-3": "-3", " -": " -", None: None}),
    "blank_to_dash": (
        text.blank_to_dash,
        {"": "-", "\xa0": "-", None: "-", "0": "0", " a ": " a "},
    ),
    "name_key": (
        text.name_key,
        {"D'Ána  Söl, JR.": "dánasöljr", "88ers": "88ers", " - ": None},
    ),
    "list_total": (
        list_total,
        {
            " 1 - 25 of 312 ": 312,
            "1 of 1,026": 1026,
            "1 of many of 3": None,
            "312": None,
            None: None,
        },
    ),
    "split_pos_team": (
        lambda value: F.array(*split_pos_team(value)),
        {
            "QB - KN": ["QB", "KN"],
            "RB": ["RB", "FA"],
            "a - b - c": [None, None],
            None: [None, None],
        },
    ),
    "url_parameter": (
        lambda url: url_parameter(url, "week"),
        {
            "a?week=3&week=4": "3",
            "a b?x=?&week=%33=": "%33=",
            "a?week=": "",
            "a?myweek=1": None,
        }
        | {"a&week=1": None, "a?x=?week=1": None, "a?week": None},
    ),
    "fill_template": (
        lambda value: fill_template("w{week:02d}-{week}%", week=value.cast("int")),
        {"3": "w03-3%", "118": "w118-118%"},
    ),
    "number_repeats": (
        lambda value: headers.number_repeats(F.split(value, ",")),
        {"a,b,a,A,a": ["a", "b", "a2", "A", "a3"], "a,a,a2": ["a", "a2", "a2"]},
    ),
    "label_tests": (
        lambda value: F.array(
            *(
                headers.all_labels_match(
                    F.split(value, ","), F.lit(["TEAM"]), predicate
                )
                for predicate in (
                    headers.equals,
                    headers.equals_in_upper_case,
                    headers.contains_in_any_case,
                )
            )
        ),
        {
            "TEAM": [True] * 3,
            "Team": [False, True, True],
            "x_Team": [False, False, True],
        }
        | {"TEAM,": [False] * 3, None: [False] * 3},
    ),
    "csv_round_trip": (
        lambda value: csv_text.split_fields(
            csv_text.join_fields(F.array(value, value))
        )[1],
        {value: value for value in ['a,"b"\r\n', " x ", '"', ""]} | {None: "-"},
    ),
    "first_field": (
        csv_text.first_field,
        {
            "a,b": "a",
            " a": " a",
            ",b": "",
            '"a,""b""",c': 'a,"b"',
            'a,"b,c"': "a",
            None: None,
        },
    ),
    "professional_clubs": (
        lambda team: ClubLookup().of(team),
        {"OAK": "Raiders", "WAS": "Football Team", "oak": None, "KC": None, None: None},
    ),
}


@pytest.mark.parametrize("function, expected", CASES.values(), ids=CASES)
def test_column_function_returns_expected_values(spark, function, expected):
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == expected
    )


def test_playoff_weeks_are_offset_by_regular_season_length(spark):
    weeks = [(2020, 1, True), (2021, 1, True), (2020, 18, False), (2021, 18, False)]
    weeks_df = spark.createDataFrame(weeks, "season int, week_no int, playoffs boolean")
    actual = weeks_df.select(saved_week(), was_played()).collect()
    assert actual == [(18, True), (19, True), (18, False), (18, True)]


def test_default_lookup_covers_all_professional_clubs():
    assert (len(ClubLookup().by_code), len(set(ClubLookup().by_code.values()))) == (
        46,
        32,
    )
