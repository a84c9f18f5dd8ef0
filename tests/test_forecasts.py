"""Forecast jobs against plain numpy and pandas versions, and the live feature table against the stored feeds."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast.config import SIGNIFICANT_FEATURES
from hourcast.models import linear
from hourcast.plans import features


def _fitted(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Predictions of the smallest least-squares fit on standardised inputs."""
    x, other = (frame[SIGNIFICANT_FEATURES].to_numpy(dtype=float) for frame in (train, test))
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1
    y = train["demand_mwh"].to_numpy()
    return y.mean() + (other - mean) / scale @ np.linalg.lstsq((x - mean) / scale, y - y.mean(), rcond=1e-7)[0]


def test_pooled_statistics_equal_those_of_all_rows(spark):
    rng = np.random.default_rng(1)
    rows = pd.DataFrame(rng.normal(5, 2, (300, 3)), columns=["a", "b", "y"]).assign(c=3.1, part=["x", "y", None] * 100)
    df = spark.createDataFrame(rows)
    parts = linear.moments_by(df, ["a", "b", "c"], F.col("part"), "y")
    assert {*parts} == {"x", "y", None}
    whole, joined = linear.moments(df, ["a", "b", "c"], "y"), linear.pooled([*parts.values()])
    for name in ("n", "mean_x", "scale_x", "mean_y", "zz", "zy", "yy"):
        np.testing.assert_allclose(getattr(joined, name), getattr(whole, name), atol=1e-9)


def test_statistics_pass_over_partitions_without_rows(spark):
    df = spark.range(12, numPartitions=6).selectExpr("double(id) AS a", "double(id * 2) AS y").where("a < 4")
    found = linear.moments(df, ["a"], "y")
    assert found.n == 4 and linear.fit_least_squares(found).coef == pytest.approx([2.0])


def _node(feature=None, threshold=None, left=None, right=None, value=None, n_rows=0):
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "value": value, "n_rows": n_rows}
