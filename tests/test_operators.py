"""Window operators, splits, daily means, metrics, upserts, paging and ranking on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hourcast.operators import series, windows
from hourcast.operators.tables import merge_rows, read_typed, upsert_table, write_partitions, month_of
from hourcast.plans.features import add_demand_features, drop_warmup, warmup_report

T0 = dt.datetime(2025, 1, 1)


def hours(n, start=T0):
    return [start + dt.timedelta(hours=i) for i in range(n)]


def series_df(spark, values, periods=None, subba="A"):
    periods = periods or hours(len(values))
    return spark.createDataFrame([(subba, p, v) for p, v in zip(periods, values)], "subba string, period timestamp_ntz, demand_mwh double")


def test_lags_count_rows_or_time_across_a_gap(spark):
    df = series_df(spark, [0.0, 10.0, 30.0, 40.0], [T0 + dt.timedelta(hours=h) for h in (0, 1, 3, 4)])
    by_rows = windows.lag_features(df, lags=[2], by="rows").orderBy("period").collect()
    by_time = windows.lag_features(df, lags=[2], by="time").orderBy("period").collect()
    assert [r["lag_2h"] for r in by_rows] == [None, None, 0.0, 10.0]
    assert [r["lag_2h"] for r in by_time] == [None, None, 10.0, None]


def test_rolling_mean_needs_a_complete_window(spark):
    df = series_df(spark, [1.0, None, 3.0, 4.0, 5.0])
    got = [r["rolling_2h_mean"] for r in windows.rolling_means(df, windows=[2], gap=1).orderBy("period").collect()]
    assert got == [None, None, None, None, 3.5]


def test_ramp_warmup(spark):
    df = series_df(spark, [float(v) for v in range(200)])
    feats = add_demand_features(df)
    kept = drop_warmup(feats).orderBy("period").collect()
    assert len(kept) == 32
    first = kept[0]
    assert (first["lag_24h"], first["lag_48h"], first["lag_168h"]) == (144.0, 120.0, 0.0)
    assert (first["rolling_24h_mean"], first["rolling_168h_mean"]) == (155.5, 83.5)
    assert warmup_report(feats).collect()[0]["n_dropped"] == 168


def test_series_do_not_affect_each_other(spark):
    a = series_df(spark, [float(v) for v in range(30)], subba="A")
    b = series_df(spark, [float(1000 + v) for v in range(30)], subba="B")
    both = add_demand_features(a.unionByName(b), lags=[1], windows=[2]).where("subba = 'A'").orderBy("period").collect()
    alone = add_demand_features(a, lags=[1], windows=[2]).orderBy("period").collect()
    assert both == alone


def test_chronological_and_nested_split_sizes(spark):
    df = series_df(spark, [1.0] * 8592)
    split = windows.nested_split(df)
    sizes = windows.split_sizes(split).collect()[0]
    assert (sizes["n_train"], sizes["n_test"], sizes["n_tune_train"], sizes["n_tune_val"]) == (6873, 1719, 5498, 1375)
    flat = windows.chronological_split(df).groupBy("split").count().collect()
    assert dict((r[0], r[1]) for r in flat) == {"train": 6873, "test": 1719}
    last_train = split.where("split = 'tune_val'").agg(F.max("period")).collect()[0][0]
    first_test = split.where("split = 'test'").agg(F.min("period")).collect()[0][0]
    assert last_train < first_test


def test_daily_mean_keeps_empty_days(spark):
    df = series_df(spark, [1.0, 3.0], [dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 3, 5)])
    got = [(r["day"], r["mean_mwh"], r["n_hours"]) for r in series.daily_mean(df).orderBy("day").collect()]
    assert got == [(dt.date(2024, 1, 1), 1.0, 1), (dt.date(2024, 1, 2), None, 0), (dt.date(2024, 1, 3), 3.0, 1)]


def test_hourly_gaps_and_coverage(spark):
    df = series_df(spark, [1.0, None, 3.0], [T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=5)])
    gaps = series.hourly_gaps(df).collect()
    assert [(g["gap_start"], g["gap_end"], g["n_hours"]) for g in gaps] == [(T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=4), 3)]
    cov = series.series_coverage(df).collect()[0]
    assert (cov["n_present"], cov["n_expected"], cov["n_null"]) == (3, 6, 1)


def test_merge_rows_source_wins_whole_and_replay_changes_nothing(spark):
    target = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "k int, v double")
    source = spark.createDataFrame([(2, 21.0), (3, None), (4, 40.0)], "k int, v double")
    once = merge_rows(target, source, ["k"])
    twice = merge_rows(once, source, ["k"])
    expected = [(1, 10.0), (2, 21.0), (3, None), (4, 40.0)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_merge_rows_rejects_duplicate_keys_without_version(spark):
    target = spark.createDataFrame([(1, 10.0)], "k int, v double")
    source = spark.createDataFrame([(2, 1.0), (2, 2.0)], "k int, v double")
    with pytest.raises(ValueError):
        merge_rows(target, source, ["k"]).collect()


def test_merge_rows_with_version_keeps_newer_target(spark):
    target = spark.createDataFrame([(1, 10.0, 5)], "k int, v double, ver int")
    source = spark.createDataFrame([(1, 99.0, 3), (2, 1.0, 1), (2, 2.0, 2)], "k int, v double, ver int")
    got = sorted(tuple(r) for r in merge_rows(target, source, ["k"], version=["ver"]).collect())
    assert got == [(1, 10.0, 5), (2, 2.0, 2)]


def test_upsert_table_rewrites_only_touched_partitions(spark, scratch_dir):
    schema = "subba string, period timestamp_ntz, value double, pulled_at timestamp_ntz, period_month date"
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    jan, feb = dt.datetime(2025, 1, 5), dt.datetime(2025, 2, 5)
    t1 = dt.datetime(2025, 3, 1)
    target = spark.createDataFrame([("A", jan, 1.0, t1), ("A", feb, 2.0, t1)], "subba string, period timestamp_ntz, value double, pulled_at timestamp_ntz")
    path = f"{scratch_dir}/t"
    write_partitions(target.withColumn("period_month", month_of("period")), path, ["period_month"])
    source = spark.createDataFrame([("A", feb, 5.0, dt.datetime(2025, 3, 2))], "subba string, period timestamp_ntz, value double, pulled_at timestamp_ntz")
    source = source.withColumn("period_month", month_of("period"))
    import os

    jan_dir = [d for d in os.listdir(path) if d.startswith("period_month=2025-01")][0]
    jan_files = sorted(os.listdir(os.path.join(path, jan_dir)))
    for _ in range(2):
        upsert_table(spark, path, source, ["subba", "period"], st, ["period_month"], version=["pulled_at"])
    got = sorted((r["period"], r["value"]) for r in read_typed(spark, path, st).collect())
    assert got == [(jan, 1.0), (feb, 5.0)]
    assert sorted(os.listdir(os.path.join(path, jan_dir))) == jan_files


def test_a_table_that_is_one_long_series_is_worked_on_in_stretches(spark, monkeypatch):
    """Lags, means, numbers and splits of a whole table equal those of a keyed series, over many tasks."""
    values = [None if i % 41 == 7 else float(i * i % 97) for i in range(900)]
    periods = [T0 + dt.timedelta(hours=i + i // 50) for i in range(900)]
    df = series_df(spark, values, periods).repartition(5)
    monkeypatch.setattr(windows.in_stretches, "__defaults__", (60,))
    for apply in (
        lambda keys: windows.lag_features(df, keys),
        lambda keys: windows.lag_features(df, keys, by="time"),
        lambda keys: windows.rolling_means(df, keys, windows=[24, 168], gap=24),
        lambda keys: windows.sort_by_time(df, keys),
        lambda keys: windows.chronological_split(df, keys),
        lambda keys: windows.nested_split(df, keys),
    ):
        whole, keyed = apply([]), apply(["subba"])
        assert whole.columns == keyed.columns
        assert whole.orderBy("period").collect() == keyed.orderBy("period").collect()
    assert windows.lag_features(df.where("false"), []).count() == 0
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are merged into one task
    try:
        tasks = windows.lag_features(df, []).select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 1
