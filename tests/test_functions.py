"""Text parsing, trimming and state lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadrisk.functions.states import expand_state_code, fips_state_name
from roadrisk.functions.text import hours_between, is_missing_text, minutes_between, parse_number, parse_timestamp, ustrip


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_timestamps(spark):
    values = [
        "2020-02-29 10:00:00",
        "2021-02-29 10:00:00",
        "2020-01-01T05:06:07",
        "2020-01-01 05:06:07.123456789",
        "2020-01-01 05:06:60",
        "2020-01-01 24:00:00",
        "03/08/2020 02:30",
        "13/01/2020 10:00",
        "02/30/2020 10:00",
        "unknown",
        None,
        "2020-01-01 05:06:07.",
        "2020-1-1 05:06:07",
    ]
    got = _one_col(spark, values, parse_timestamp)
    assert got == [
        dt.datetime(2020, 2, 29, 10),
        None,
        dt.datetime(2020, 1, 1, 5, 6, 7),
        dt.datetime(2020, 1, 1, 5, 6, 7, 123456),
        None,
        None,
        dt.datetime(2020, 3, 8, 2, 30),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_timestamp_ignores_session_zone(spark):
    # 02:30 on this date does not exist in US zones with daylight saving.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one_col(spark, ["2020-03-08 02:30:00"], parse_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2020, 3, 8, 2, 30)]


def test_numbers(spark):
    values = ["1", "-1", "1e3", "+.5", "5.", "1,234", "1,204.5", "NaN", "inf", "1e999",
              "10+", "T", "0,01", " 5", "1d", "", None, "M"]
    got = _one_col(spark, values, parse_number)
    assert got == [1.0, -1.0, 1000.0, 0.5, 5.0, None, None, None, None, None,
                   None, None, None, None, None, None, None, None]


def test_missing_markers(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", None, " ", "none", "x"]
    got = _one_col(spark, values, is_missing_text)
    assert got == [True] * 10 + [False, False, False]


def test_ustrip_removes_unicode_space(spark):
    values = ["\tElm", "Elm ", " Elm ", "　Elm ", "E lm", None]
    assert _one_col(spark, values, ustrip) == ["Elm", "Elm", "Elm", "Elm", "E lm", None]


def test_state_codes(spark):
    got = _one_col(spark, ["CA", "DC", "PR", "ca", "Ohio", " CA", None], expand_state_code)
    assert got == ["California", "District of Columbia", "PR", "ca", "Ohio", " CA", None]


def test_fips_names(spark):
    got = _one_col(spark, ["06", "11", "72", "66", "6", None], fips_state_name)
    assert got == ["CALIFORNIA", "DISTRICT OF COLUMBIA", "PUERTO RICO", None, None, None]


def test_final_line_break_is_not_part_of_a_value(spark):
    assert _one_col(spark, ["12\n", "12"], parse_number) == [None, 12.0]
    assert _one_col(spark, ["2020-01-01 05:06:07\n", "03/08/2020 02:30\n"], parse_timestamp) == [None, None]


def test_durations_ignore_session_zone(spark):
    # The clock is put forward between these two times in New York.
    times = spark.sql("select timestamp_ntz'2020-03-08 02:30:00' a, timestamp_ntz'2020-03-08 04:00:00' b")
    got = []
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got.append(tuple(times.select(minutes_between("a", "b"), hours_between("b", "a")).first()))
    assert got == [(90.0, -1.5)] * 2
