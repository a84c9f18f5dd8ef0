"""Whole jobs on the smallest tables against plain pandas versions of them."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest

from hourcast.config import FEATURES, LABEL, SIGNIFICANT_FEATURES
from hourcast.functions.calendar import holiday_flag
from hourcast.models import linear
from hourcast.operators import feed_quality, profile
from hourcast.plans import explore, feature_reports, features, training
from hourcast.plans.staging import staged_demand, staged_weather
from hourcast.sources.tables import read_table, scan_table
from hourcast.sources.weather import drop_future


@pytest.fixture(scope="module")
def feature_frame(spark, sf001):
    return features.features_from_tables(spark, sf001).toPandas().sort_values(["subba", "period"], ignore_index=True)


def test_all_features_of_each_series(spark, sf001, feature_frame):
    weather = staged_weather(spark, sf001).toPandas()
    points = read_table(spark, sf001, "subregions").toPandas().dropna(subset=["point_id"])[["subba", "point_id"]]
    demand = staged_demand(spark, sf001).toPandas()[["subba", "period", LABEL]]
    rows = demand.merge(points, on="subba").merge(weather, on=["point_id", "period"]).sort_values(["subba", "period"], ignore_index=True)
    local = rows["period"].dt.tz_localize("UTC").dt.tz_convert("America/New_York")
    rows["hour"], rows["day_of_week"], rows["month"] = local.dt.hour, local.dt.dayofweek, local.dt.month
    rows["is_weekend"] = rows["day_of_week"] >= 5
    days = holiday_flag(spark.createDataFrame([(d,) for d in sorted({*local.dt.date})], "local_date date")).toPandas()
    rows["is_holiday"] = local.dt.date.map(dict(zip(days["local_date"], days["is_holiday"], strict=True)))
    for name, period in (("hour", 24), ("day_of_week", 7)):
        rows[f"{name}_sin"], rows[f"{name}_cos"] = (f(2 * np.pi * rows[name] / period) for f in (np.sin, np.cos))
    rows["did_rain"], rows["did_snow"] = rows["rain"] > 0, rows["snowfall"] > 0
    warmth = rows["temperature_2m"] * 9 / 5 + 32 - 65
    rows["heating_degree_hours"], rows["cooling_degree_hours"] = (-warmth).clip(lower=0), warmth.clip(lower=0)
    series = rows.groupby("subba")[LABEL]
    for k in (24, 48, 168):
        rows[f"lag_{k}h"] = series.shift(k)
    for n in (24, 168):
        rows[f"rolling_{n}h_mean"] = series.transform(lambda s, n=n: s.shift(1).rolling(n).mean())
    assert len(rows) == len(feature_frame) > 1000
    pd.testing.assert_frame_equal(feature_frame[["subba", "period", LABEL, *FEATURES]], rows[["subba", "period", LABEL, *FEATURES]], check_dtype=False)


def test_model_inputs_keep_their_order(spark, sf001, feature_frame):
    found = feature_reports.model_inputs(spark, sf001).toPandas().sort_values(["subba", "period"])
    expected = feature_frame.dropna(subset=["lag_168h", "rolling_168h_mean", LABEL])
    assert found["label"].tolist() == expected[LABEL].tolist()
    np.testing.assert_allclose(np.array(found["features"].tolist(), dtype=float), expected[SIGNIFICANT_FEATURES].to_numpy(dtype=float))


def test_correlations_with_demand(spark, sf001, feature_frame):
    warm = feature_frame.dropna(subset=["lag_168h", "rolling_168h_mean"])
    for row in feature_reports.feature_correlations(spark, sf001).collect():
        pairs = warm[[row["feature"], LABEL]].dropna().astype(float)
        assert row["n_pairs"] == len(pairs)
        if pairs[row["feature"]].nunique() < 2:
            assert row["correlation"] is None
        else:
            assert row["correlation"] == pytest.approx(pairs.corr().iloc[0, 1], abs=1e-9)


def test_scaling_and_attribution_of_the_linear_model(spark, sf001):
    splits = training.splits_from_tables(spark, sf001)
    train, test = splits.train.toPandas()[FEATURES].astype(float), splits.test.toPandas()[FEATURES].astype(float)
    for row in training.scaler_stats(spark, sf001).collect():
        own = train[row["feature"]]
        assert row["mean"] == pytest.approx(own.mean(), abs=1e-9)
        assert row["scale"] == pytest.approx(own.std(ddof=0) or 1.0)
    model = linear.fit_least_squares(linear.moments(splits.train, FEATURES))
    expected = dict(zip(FEATURES, (abs(model.coef * (test - train.mean()))).mean(), strict=True))
    found = training.linear_attribution(spark, sf001).orderBy("rank").collect()
    assert {row["feature"]: row["mean_abs_attribution"] for row in found} == pytest.approx(expected, rel=1e-6, abs=1e-6)
    values = [row["mean_abs_attribution"] for row in found]
    assert values == sorted(values, reverse=True)


def test_profiles_of_the_raw_records(spark, sf001):
    rows = read_table(spark, sf001, "load_readings").toPandas()
    exact = {r["column_name"]: r for r in explore.raw_profile(spark, sf001).collect()}
    estimated = {r["column_name"]: r for r in explore.raw_profile_approx(spark, sf001).collect()}
    assert {*exact} == {*estimated} == {*rows.columns}
    for name, column in rows.items():
        found, distinct = exact[name], column.nunique()
        assert (found["n_rows"], found["n_nulls"], found["n_distinct"]) == (len(rows), column.isna().sum(), distinct)
        assert abs(estimated[name]["n_distinct_approx"] - distinct) <= max(1, 0.05 * distinct)
        if name not in ("pulled_at",):
            assert (found["min_value"], found["max_value"]) == (str(column.dropna().min()), str(column.dropna().max()))
    assert exact["pull_id"]["mean"] == pytest.approx(rows["pull_id"].mean())
    assert exact["pull_id"]["stddev"] == pytest.approx(rows["pull_id"].std(ddof=0))


def test_exact_counts_do_not_repeat_the_table_for_each_column(spark, sf001):
    for found in (explore.raw_profile(spark, sf001), explore.raw_constant_columns(spark, sf001)):
        assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_the_exact_profile_of_a_table_without_rows(spark):
    found = profile.profile(spark.createDataFrame([], "text string, number long")).collect()
    assert [tuple(row) for row in found] == [(name, 0, 0, 0, None, None, None, None) for name in ("text", "number")]


def test_a_late_pull_is_reported_without_moving_whole_rows(spark):
    hour, landed = "2026-01-01T00", dt.datetime(2026, 1, 1, 2, 30)
    rows = [(1, "a", hour, "5", None, landed), (1, "a", hour, "5", None, landed), (1, "a", hour, None, "5", landed), (1, "b", "2026-01-01T01", "6", None, landed)]
    readings = spark.createDataFrame(rows, "pull_id long, subba string, period string, value string, note string, pulled_at timestamp_ntz")
    report = feed_quality.pull_latency(readings)
    assert [tuple(row) for row in report.collect()] == [(1, 2, 4, 3, dt.datetime(2026, 1, 1, 1), landed, 90.0)]
    dealt = re.findall(r"hashpartitioning\([^)]*", report._jdf.queryExecution().executedPlan().toString())
    assert dealt and not any("note" in keys for keys in dealt)


def test_daily_peaks_and_overview(spark, sf001):
    demand = staged_demand(spark, sf001).toPandas()
    means = demand.groupby(["subba", demand["period"].dt.date])[LABEL].mean()
    markers = read_table(spark, sf001, "chart_markers").toPandas()
    found = explore.demand_daily_peaks(spark, sf001).toPandas()
    assert len(found) == demand["subba"].nunique() * len(markers)
    for row in found.itertuples():
        assert row.peak_mwh == pytest.approx(means[row.subba].max())
        assert row.day_mean_mwh == pytest.approx(means.get((row.subba, row.marker_date), np.nan), nan_ok=True)
    overview = explore.eda_overview(spark, sf001).toPandas()
    shape = overview[overview["section"] == "shape"].set_index("name")["value"]
    assert shape["n_rows"] == read_table(spark, sf001, "load_readings").count()
    assert (overview["section"] == "peak").sum() == len(found)


def test_outlier_hours_name_their_reasons(spark):
    start = dt.datetime(2026, 1, 1)
    values = [100.0 + k % 5 for k in range(50)]
    values[10], values[20], values[30], values[40] = 900.0, 0.0, None, 20.0
    rows = [("a", start + dt.timedelta(hours=k), value) for k, value in enumerate(values)]
    found = feed_quality.outlier_hours(spark.createDataFrame(rows, "subba string, period timestamp_ntz, demand_mwh double")).collect()
    reasons = {(r["period"] - start).total_seconds() / 3600: r["reasons"] for r in found}
    assert reasons == {10: ["spike", "far_from_median"], 20: ["nonpositive", "far_from_median"], 40: ["spike", "far_from_median"]}


def test_forecast_hours_are_dropped(spark):
    pulled = dt.datetime(2026, 1, 1, 12, 30)
    rows = [(dt.datetime(2026, 1, 1, hour), pulled) for hour in (11, 12, 13)]
    found = drop_future(spark.createDataFrame(rows, "period timestamp_ntz, pulled_at timestamp_ntz")).collect()
    assert sorted(r["period"].hour for r in found) == [11, 12]


def test_a_scan_checks_declared_types(spark, scratch_dir):
    spark.range(3).selectExpr("id", "CAST(id AS string) AS text").write.parquet(f"{scratch_dir}/t")
    schema = spark.range(1).schema
    assert scan_table(spark, f"{scratch_dir}/t", schema).columns == ["id"]
    with pytest.raises(TypeError, match="text"):
        scan_table(spark, f"{scratch_dir}/t", spark.createDataFrame([], "text long").schema)
    with pytest.raises(ValueError, match="missing"):
        scan_table(spark, f"{scratch_dir}/t", spark.createDataFrame([], "other long").schema)


def test_weather_hours_are_not_sent_whole_to_every_task(spark, sf001):
    rows = features.features_from_tables(spark, sf001).select("subba", "period", "lag_168h", "rolling_168h_mean")
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastHashJoin \[point_id#\d+L?, period", plan)
    assert "-168, -1)" not in plan  # a window that is added up anew for each row


def test_demand_with_weather_equals_the_join_of_the_staged_tables(spark, sf001):
    readings, grids, subregions = (read_table(spark, sf001, name) for name in ("load_readings", "weather_grids", "subregions"))
    expected = features.join_demand_weather(staged_demand(spark, sf001), staged_weather(spark, sf001), subregions)
    got = features.demand_with_weather(readings, grids, subregions)
    assert got.columns == expected.columns
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


def test_series_are_dealt_out_by_the_number_of_readings(spark, sf001, monkeypatch):
    readings, grids, subregions = (read_table(spark, sf001, name) for name in ("load_readings", "weather_grids", "subregions"))
    monkeypatch.setattr(features, "READINGS_A_TASK", readings.count() // 50)
    plan = features.demand_with_weather(readings, grids, subregions)._jdf.queryExecution().executedPlan().toString()
    (parts,) = re.findall(r"Exchange hashpartitioning\(subba#\d+, (\d+)\)", plan)
    assert int(parts) >= 50


def test_demand_hours_without_weather_are_kept_if_asked(spark, sf001):
    readings, grids, subregions = (read_table(spark, sf001, name) for name in ("load_readings", "weather_grids", "subregions"))
    rows = features.demand_with_weather(readings, grids.limit(1), subregions, how="left")
    assert rows.count() == staged_demand(spark, sf001).count()
    assert 0 < rows.where("temperature_2m IS NOT NULL").count() < rows.count()


def test_hour_stamps_are_parsed_once_each(spark, sf001):
    rows = features.features_from_tables(spark, sf001)
    scans = rows._jdf.queryExecution().optimizedPlan().toString().split("Relation [")
    assert not any(re.search(r"RLIKE\(period", part.rsplit("Aggregate", 1)[-1]) for part in scans[:-1])


def test_rolling_sums_are_put_together_in_few_steps(spark, sf001):
    plan = features.features_from_tables(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Window \[", plan)) <= 3


def test_inputs_that_follow_from_the_hour_do_not_travel(spark, sf001):
    plan = features.features_from_tables(spark, sf001, by_month=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("RebalancePartitions")
