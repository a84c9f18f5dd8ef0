"""Feed pages, weather payloads, request validation and incremental ingestion on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import types as T

from hourcast.config import FEATURES
from hourcast.functions.requests import typed_instances, validate_requests
from hourcast.sources import weather
from hourcast.sources.csv import scan_csv, write_csv

PAGE_SCHEMA = "pull_id bigint, page_offset int, pulled_at timestamp_ntz, respondent string, request_start string, request_end string, body string"
PAYLOAD_SCHEMA = (
    "pull_id bigint, point_id bigint, pulled_at timestamp_ntz, latitude double, longitude double, timezone string, "
    "hourly struct<time: array<string>, temperature_2m: array<double>, precipitation: array<double>, rain: array<double>, snowfall: array<double>>"
)


def record(period, value, subba="A-Z1", type_="D"):
    return {"period": period, "respondent": "A", "respondent-name": "Area A", "subba": subba, "type": type_,
            "type-name": "Demand", "value": value, "value-units": "megawatthours"}


def page(pull_id, pulled_at, start, end, records, total=None):
    body = json.dumps({"response": {"total": str(total if total is not None else len(records)), "data": records}})
    return (pull_id, 0, pulled_at, "A", start, end, body)


def test_payload_hours_handle_repeated_local_hour_and_reject_short_arrays(spark):
    times = ["2025-11-02T00:00", "2025-11-02T01:00", "2025-11-02T01:00", "2025-11-02T02:00"]
    good = (1, 7, dt.datetime(2025, 11, 2, 7, 30), 0.0, 0.0, "America/New_York",
            (times, [1.0, 2.0, 3.0, None], [0.0] * 4, [0.0] * 4, [0.0] * 4))
    short = (2, 7, dt.datetime(2025, 11, 2, 7, 30), 0.0, 0.0, "America/New_York",
             (times, [1.0, 2.0, 3.0], [0.0] * 4, [0.0] * 4, [0.0] * 4))
    payloads = spark.createDataFrame([good, short, good], PAYLOAD_SCHEMA)
    hours = weather.payload_hours(payloads).orderBy("pos").collect()
    assert [r["period"] for r in hours] == [dt.datetime(2025, 11, 2, 4), dt.datetime(2025, 11, 2, 5), dt.datetime(2025, 11, 2, 6), dt.datetime(2025, 11, 2, 7)]
    assert hours[3]["temperature_2m"] is None
    assert [r["pull_id"] for r in weather.rejected_payloads(payloads).collect()] == [2]
    kept = weather.drop_future(weather.payload_hours(payloads)).count()
    assert kept == 4  # 07:00 UTC is before the pull at 07:30


def _instance(**override):
    # made-up model inputs for the test
    inst = {name: 1.0 for name in FEATURES}
    inst.update({"hour": 5, "day_of_week": 2, "month": 7, "is_weekend": False, "is_holiday": False, "did_rain": True, "did_snow": False})
    inst.update(override)
    return inst


def test_request_validation(spark):
    missing = _instance()
    del missing["lag_24h"]
    bodies = [
        json.dumps({"instances": [_instance(), _instance(hour="07", extra=3)]}),
        json.dumps({"instances": [_instance(), _instance(hour="x")]}),
        json.dumps({"instances": [missing]}),
        json.dumps({"instances": [_instance(month=7.5)]}),
        json.dumps({"instances": [_instance(lag_168h=None)]}),
        json.dumps({"instances": []}),
        json.dumps({"rows": []}),
        '{"instances": [{"hour": 1',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string")
    out = {r["request_id"]: r for r in validate_requests(df).collect()}
    assert out[0]["valid"] and out[0]["n_instances"] == 2
    assert not out[1]["valid"] and any("hour" in e for e in out[1]["errors"])
    assert not out[2]["valid"] and any("lag_24h" in e for e in out[2]["errors"])
    assert not out[3]["valid"] and not out[4]["valid"]
    assert out[5]["valid"] and out[5]["n_instances"] == 0
    assert not out[6]["valid"] and out[6]["n_instances"] is None
    assert not out[7]["valid"]
    typed = typed_instances(validate_requests(df), keep=("request_id",)).where("request_id = 0").orderBy("pos").collect()
    assert [r["hour"] for r in typed] == [5, 7]


def test_an_hour_with_a_line_break_is_no_text_of_digits(spark):
    bodies = [json.dumps({"instances": [_instance(hour=text)]}) for text in ("7", "7\n", " 7")]
    rows = validate_requests(spark.createDataFrame([*enumerate(bodies)], "request_id bigint, body string")).orderBy("request_id").collect()
    assert [row["valid"] for row in rows] == [True, False, False]


def test_csv_values_keep_quotes_and_line_breaks(spark, scratch_dir):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("pull_id", T.LongType())])
    rows = [("two\nlines", 1), ('a "quoted", value\n', 2), (None, 3), ("", 4), (" plain ", None), ("back\\slash", 6), ("a\r\nb", 7)]
    write_csv(spark.createDataFrame(rows, schema), scratch_dir)
    assert sorted(map(tuple, scan_csv(spark, scratch_dir, schema).collect()), key=str) == sorted(rows, key=str)


def test_csv_files_take_less_room_than_their_text(spark, scratch_dir):
    write_csv(spark.range(10_000).selectExpr("'megawatthours' AS value_units", "id AS pull_id").coalesce(1), scratch_dir)
    size = sum(os.path.getsize(os.path.join(scratch_dir, name)) for name in os.listdir(scratch_dir))
    assert size < 10_000 * len("megawatthours") / 2
