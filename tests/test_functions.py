import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, day
from tilth.functions import aggregates, text, times
from tilth.functions.values import finite_or_null

PARSER_CASES = {
    "number": {"1.5": 1.5, " -.5 ": -0.5, "+7.": 7.0, "1.2E-03": 0.0012}
    | dict.fromkeys(
        [
            "NAN",
            "INF",
            "Infinity",
            "NA",
            "",
            "3,5",
            "1d",
            "0x1p3",
            "1e999",
            "1\n",
            "\t1",
            "١",
            "1 2",
            ".",
        ]
    ),
    "integer": {" +12 ": 12, "-007": -7, "9" * 18: 10**18 - 1}
    | dict.fromkeys(["9" * 19, "1.0", "1e3", "", "12\n"]),
    "date": {"2026-03-01": day("2026-03-01"), " 2024-02-29 at\ndawn": day("2024-02-29")}
    | dict.fromkeys(
        [
            "2026-02-29",
            "2026-3-1",
            "2026",
            "2026-03-01T10:00",
            "01.03.2026",
            "0000-01-01",
            "2026-03-01\n",
        ]
    ),
    "clock": {"0:00:00": 0, " 7:05:09 ": 25_509, "23:59:59": 86_399}
    | dict.fromkeys(
        ["24:00:00", "7:5:00", "10:00", "10:60:00", "10:00:00.5", "-1:00:00"]
    ),
    "timestamp": {"2026-03-29 02:30:00": at("2026-03-29 02:30")}
    | dict.fromkeys(
        [
            "2026-04-31 00:00:00",
            "2026-03-29 24:00:00",
            " 2026-03-29 02:30:00",
            "2026-03-29",
            "2026-03-29 2:30:00",
        ]
    ),
}


@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parse_as_is_strict(table, kind):
    df = table("text string", *[(value,) for value in PARSER_CASES[kind]])
    assert (
        dict(df.select("text", text.parse_as(kind, "text")).collect())
        == PARSER_CASES[kind]
    )


def test_parse_as_rejects_unknown_type():
    with pytest.raises(ValueError, match="colour"):
        text.parse_as("colour", "text")


def test_unquoted_strips_only_one_pair_of_enclosing_quotes(table):
    expected = {
        '"a"': "a",
        '""': "",
        '"': '"',
        '"a': '"a',
        '""a""': '"a"',
        ' "a"': ' "a"',
        '"a\r"': "a\r",
    }
    df = table("field string", *[(field,) for field in expected])
    assert dict(df.select("field", text.unquoted(F.col("field"))).collect()) == expected


def test_normalize_name_only_lowercases_ascii_and_trims_spaces(table):
    assert (
        table("name string", (" HÖhe A\t ",))
        .select(text.normalize_name("name"))
        .first()[0]
        == "hÖhe a\t"
    )


def test_non_finite_numbers_become_null(table):
    df = table("x double", (math.nan,), (math.inf,), (-math.inf,), (None,), (-9999.0,))
    assert [row[0] for row in df.select(finite_or_null("x")).collect()] == [
        None,
        None,
        None,
        None,
        -9999.0,
    ]


def test_time_functions_ignore_dst_transitions(table):
    dst_gap_df = table("time timestamp_ntz", (at("2026-03-29 02:30:00.25"),))
    assert tuple(
        dst_gap_df.select(
            times.micros_of_day("time"),
            times.truncate_to_hour("time"),
            times.micros_between(times.timestamp_lit("2026-03-28 23:00"), "time"),
            times.combine_date_and_seconds("time", F.lit(9_000)),
        ).first()
    ) == (9_000_250_000, at("2026-03-29 02:00"), 12_600_250_000, at("2026-03-29 02:30"))


def test_timestamp_lit_rejects_timezone_aware_values(spark):
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_lit("2026-03-01T00:00:00Z")


def test_format_time_of_day_returns_null_when_out_of_range(table):
    expected = {
        0: "00:00:00",
        3_661: "01:01:01",
        86_399: "23:59:59",
        86_400: None,
        -1: None,
        2**31 - 1: None,
    }
    df = table("seconds int", *[(value,) for value in expected])
    assert (
        dict(df.select("seconds", times.format_time_of_day("seconds")).collect())
        == expected
    )


def test_mean_time_of_day_rounds_down_only_after_averaging(table):
    df = table(
        "k int, micros bigint",
        (1, 500_000),
        (1, 1_500_000),
        (2, 500_000),
        (2, 1_499_999),
        (3, None),
    )
    assert dict(
        df.groupBy("k").agg(aggregates.mean_time_of_day_seconds("micros")).collect()
    ) == {1: 1, 2: 0, 3: None}


def test_circular_mean(table):
    df = table(
        "k int, degrees double",
        (1, 350.0),
        (1, 10.0),
        (2, 90.0),
        (2, 270.0),
        (3, 359.9999),
        (4, None),
    )
    means = dict(
        df.groupBy("k").agg(aggregates.circular_mean(F.col("degrees"))).collect()
    )
    assert means == {1: (0.0, 0.984808), 2: (None, 0.0), 3: (0.0, 1.0), 4: (None, None)}


def test_first_and_last_skip_nulls(table):
    df = table("n int, text string", (1, None), (2, "b"), (3, "a"), (4, None))
    result = df.agg(
        aggregates.first_non_null("text", "n"), aggregates.last_non_null("text", "n")
    )
    assert tuple(result.first()) == ("b", "a")
