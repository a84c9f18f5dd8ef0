"""Replays, horizons, drift, seasonality and weather days against plain versions of each."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast.config import FEATURES
from hourcast.operators import series, windows
from hourcast.plans import explore, features, monitoring, staging
from hourcast.sources import weather
from hourcast.sources.tables import read_table

HOUR = pd.Timedelta(hours=1)


def test_one_cut_for_all_series(spark):
    rows = [("a", dt.datetime(2026, 1, 1, h)) for h in range(10)] + [("b", dt.datetime(2026, 1, 1, h)) for h in range(6, 11)]
    found = windows.shared_split(spark.createDataFrame(rows, "subba string, period timestamp_ntz")).collect()
    assert all((r["split"] == "train") == (r["period"].hour < 8) for r in found) and len(found) == 15
    alone = spark.createDataFrame(rows[:1], "subba string, period timestamp_ntz")
    assert [r["split"] for r in windows.shared_split(alone).collect()] == ["test"]


def test_running_totals_over_several_ranges(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"k": rng.choice(["x", "x", "x", "y"], 5000), "at": rng.permutation(5000), "n": rng.integers(0, 9, 5000)})
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the small ranges apart
    try:
        found = windows.running_totals(spark.createDataFrame(rows), ["k"], "at", ["n"]).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    rows = rows.sort_values("at")
    rows["n"] = rows.groupby("k")["n"].cumsum()
    pd.testing.assert_frame_equal(found.sort_values("at", ignore_index=True), rows.reset_index(drop=True))


def test_distribution_distances(spark):
    rng = np.random.default_rng(5)

    def inputs(n, model, shift):
        values = {c: np.round(rng.normal(shift, 1, n), 1) for c in FEATURES}
        return pd.DataFrame(values).assign(model_name=model)

    served = pd.concat([inputs(40, "a", 0.5), inputs(9, "b", 9.0), inputs(5, "unseen", 0.0)])
    trained = pd.concat([inputs(300, "a", 0.0), inputs(70, "b", 0.0), inputs(5, "idle", 0.0)])
    trained.loc[trained["model_name"] == "b", "rain"] = None
    trained = trained.astype(object).where(trained.notna(), None)
    schema = ", ".join([*(f"{c} double" for c in FEATURES), "model_name string"])
    found = monitoring.distribution_distances(spark.createDataFrame(served, schema), spark.createDataFrame(trained, schema)).toPandas()
    assert len(found) == 43 and {*found["model_name"]} == {"a", "b"}
    for row in found.itertuples():
        s, t = (side.loc[side["model_name"] == row.model_name, row.feature].to_numpy(dtype=float) for side in (served, trained))
        apart = max(abs((s <= x).mean() - (t <= x).mean()) for x in [*s, *t])
        assert (row.n_served, row.n_train) == (len(s), len(t)) and row.distance == pytest.approx(apart)


def test_input_drift_covers_every_input(spark, sf001):
    found = monitoring.input_drift(spark, sf001).toPandas()
    assert len(found) and found["distance"].between(0, 1).all()
    assert (found.groupby("model_name")["feature"].nunique() == len(FEATURES)).all()


def test_seasonality_of_each_series(spark, sf001):
    found = explore.demand_seasonality(spark, sf001).toPandas()
    zones = dict(read_table(spark, sf001, "balancing_areas").select("respondent", "timezone").collect())
    demand = staging.staged_demand(spark, sf001).toPandas()
    demand = demand[demand["respondent"].isin(zones)]
    assert len(found) == len(demand) and found["trend"].notna().any()
    for name, own in demand.groupby("subba"):
        values = own.set_index("period")["demand_mwh"].sort_index()
        local = values.index.tz_localize("UTC").tz_convert(zones[own["respondent"].iloc[0]])
        hours = values.asfreq("h")
        trend = hours.rolling(168, min_periods=1).mean().shift(-83)  # ends 83 hours ahead
        inside = (trend.index - 84 * HOUR >= values.index[0]) & (trend.index + 83 * HOUR <= values.index[-1])
        trend = trend.where(inside).reindex(values.index)
        seasonal = (values - trend).groupby([local.weekday, local.hour]).transform("mean")
        row = found[found["subba"] == name].set_index("period").sort_index()
        np.testing.assert_allclose(row["trend"], trend, rtol=1e-9)
        np.testing.assert_allclose(row["seasonal"], seasonal, rtol=1e-6, atol=1e-6)
        np.testing.assert_allclose(row["remainder"], values - trend - seasonal, rtol=1e-6, atol=1e-6)


def test_seasonality_of_short_and_empty_series(spark):
    schema = "subba string, period timestamp_ntz, demand_mwh double"
    rows = [("a", dt.datetime(2026, 1, 1) + dt.timedelta(hours=h), None if h == 84 else 5.0) for h in range(168)]
    found = series.decompose(spark.createDataFrame(rows, schema), F.col("period")).where("trend IS NOT NULL").collect()
    assert [(r["period"], r["trend"], r["seasonal"], r["remainder"]) for r in found] == [(rows[84][1], 5.0, None, None)]
    assert series.decompose(spark.createDataFrame([], schema), F.col("period")).count() == 0
