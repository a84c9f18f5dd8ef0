"""Column functions: hour stamps, numeric text, time zones, calendar, holidays, weather flags."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.functions.calendar import calendar_parts, cyclical_encoding, holiday_calendar, holiday_flag
from hourcast.functions.text import coerce_numeric, format_hour_stamp, parse_hour_stamp
from hourcast.functions.timezones import local_to_utc, utc_candidates, utc_to_local
from hourcast.functions.weather import degree_hours, precipitation_flags

NY = "America/New_York"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_coerce_numeric_accepts_only_plain_decimals(spark):
    texts = ["12", "-3", "1637.0", "x", "", " ", "NaN", "n/a", "-", "12d", "12.", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(coerce_numeric("v")).collect()]
    assert got == [12.0, -3.0, 1637.0, None, None, None, None, None, None, None, None, None]


def test_hour_stamps_round_trip_and_bad_text_raises(spark):
    df = spark.createDataFrame([("2025-08-12T05",), ("2026-03-08T23",)], "p string")
    rows = df.select(parse_hour_stamp("p").alias("t")).select("t", format_hour_stamp("t").alias("f")).collect()
    assert rows[0]["t"] == ts("2025-08-12 05:00") and rows[0]["f"] == "2025-08-12T05"
    bad = spark.createDataFrame([("2025-08-12 05",)], "p string")
    with pytest.raises(Exception):
        bad.select(parse_hour_stamp("p")).collect()
    assert bad.select(parse_hour_stamp("p", strict=False)).collect()[0][0] is None


def test_hour_stamps_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10T02",), ("2023-02-29T01",), ("2024-01-01T24",)], "p string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # skips that hour
    try:
        found = [row[0] for row in df.select(parse_hour_stamp("p", strict=False)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [ts("2024-03-10 02:00"), None, None]


def test_calendar_parts_in_local_time(spark):
    df = spark.createDataFrame([(ts("2024-01-01 03:00"),), (ts("2025-11-02 05:00"),), (ts("2025-11-02 06:00"),)], "period timestamp_ntz")
    rows = calendar_parts(df).orderBy("period").collect()
    assert (rows[0]["hour"], rows[0]["day_of_week"], rows[0]["month"]) == (22, 6, 12)
    assert rows[1]["hour"] == 1 and rows[2]["hour"] == 1  # both UTC hours fall in the repeated local hour


def test_cyclical_encoding_endpoints(spark):
    df = spark.createDataFrame([(0, 0), (6, 0), (18, 3)], "hour int, day_of_week int")
    rows = cyclical_encoding(df).collect()
    assert rows[0]["hour_sin"] == 0.0 and rows[0]["hour_cos"] == 1.0
    assert abs(rows[1]["hour_sin"] - 1.0) < 1e-12
    assert abs(rows[2]["hour_cos"]) < 1e-12


def test_local_to_utc_detects_repeated_and_skipped_hours(spark):
    df = spark.createDataFrame(
        [(ts("2025-11-02 01:00"),), (ts("2026-03-08 02:00"),), (ts("2025-07-01 12:00"),)], "local timestamp_ntz"
    )
    status, earlier, later = utc_candidates("local", NY)
    rows = df.select(status.alias("s"), earlier.alias("e"), later.alias("l")).collect()
    assert rows[0] == ("repeated", ts("2025-11-02 05:00"), ts("2025-11-02 06:00"))
    assert rows[1] == ("skipped", None, None)
    assert rows[2] == ("ok", ts("2025-07-01 16:00"), ts("2025-07-01 16:00"))
    policy = df.select(
        local_to_utc("local", NY, "null").alias("n"),
        local_to_utc("local", NY, "earlier").alias("e"),
        local_to_utc("local", NY, "later").alias("l"),
    ).collect()
    assert policy[0] == (None, ts("2025-11-02 05:00"), ts("2025-11-02 06:00"))
    assert policy[1]["n"] is None and policy[1]["e"] == ts("2026-03-08 07:00")
    with pytest.raises(Exception):
        df.select(local_to_utc("local", NY)).collect()


def test_utc_to_local_zone_without_daylight_saving(spark):
    df = spark.createDataFrame([(ts("2025-07-01 12:00"), "America/Phoenix"), (ts("2025-07-01 12:00"), NY)], "p timestamp_ntz, tz string")
    got = [r[0] for r in df.select(utc_to_local("p", F.col("tz"))).collect()]
    assert got == [ts("2025-07-01 05:00"), ts("2025-07-01 08:00")]


@pytest.mark.parametrize(
    "day,expected",
    [
        ("2026-07-03", True),  # Independence Day on a Saturday, observed Friday
        ("2026-07-04", True),
        ("2021-12-31", True),  # New Year 2022 on a Saturday, observed the Friday before
        ("2025-11-27", True),  # fourth Thursday of November
        ("2026-05-25", True),  # last Monday of May
        ("2026-01-19", True),  # third Monday of January
        ("2020-06-19", False),  # Juneteenth only from 2021
        ("2026-07-05", False),
        ("2025-12-24", False),
    ],
)
def test_holiday_flag(spark, day, expected):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "local_date date")
    assert holiday_flag(df).collect()[0]["is_holiday"] is expected


def test_holiday_calendar_has_no_repeated_dates(spark):
    cal = holiday_calendar(spark, 2020, 2030)
    assert cal.count() == cal.distinct().count()


def test_degree_hours_keep_missing_temperature_missing(spark):
    df = spark.createDataFrame([(0.0,), (30.0,), (None,), (float("nan"),)], "temperature_2m double")
    rows = degree_hours(df).collect()
    assert (rows[0]["heating_degree_hours"], rows[0]["cooling_degree_hours"]) == (33.0, 0.0)
    assert abs(rows[1]["cooling_degree_hours"] - 21.0) < 1e-9 and rows[1]["heating_degree_hours"] == 0.0
    assert rows[2]["heating_degree_hours"] is None and rows[2]["cooling_degree_hours"] is None
    assert rows[3]["heating_degree_hours"] is None


def test_precipitation_flags_false_when_missing(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (None,), (float("nan"),)], "rain double").withColumn("snowfall", F.col("rain"))
    got = [(r["did_rain"], r["did_snow"]) for r in precipitation_flags(df).collect()]
    assert got == [(False, False), (True, True), (False, False), (False, False)]
