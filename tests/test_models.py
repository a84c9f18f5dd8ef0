"""Models against numpy on small made-up rows, and planted-signal checks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hourcast.models import linear
from hourcast.models.stats import student_t_two_sided_p


def _frame(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    x3 = 2.0 * x1 - 1.0  # exactly dependent on x1 and the intercept
    const = np.full(n, 4.0)
    noise = rng.normal(scale=0.5, size=n)
    y = 3.0 + 2.0 * x1 - 1.5 * x2 + noise
    rows = [tuple(float(v) for v in r) for r in zip(x1, x2, x3, const, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, c double, demand_mwh double"), np.column_stack([x1, x2, x3, const]), y


def test_least_squares_predictions_match_numpy(spark):
    df, x, y = _frame(spark)
    model = linear.fit_least_squares(linear.moments(df, ["x1", "x2", "x3", "c"]))
    design = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    expected = design @ coef
    got = np.array([r["prediction"] for r in model.predict(df).collect()])
    assert np.allclose(got, expected, atol=1e-8)


def test_significance_flags_dependent_and_constant_columns(spark):
    df, x, y = _frame(spark)
    cols = ["x1", "x2", "x3", "c"]
    m = linear.moments(df, cols)
    model = linear.fit_least_squares(m)
    rss = linear.residual_sum_of_squares(df, model)
    out = {r["feature"]: r for r in linear.significance(m, rss)}
    assert not out["x1"]["identifiable"] and not out["x3"]["identifiable"] and not out["c"]["identifiable"]
    assert out["x2"]["identifiable"]
    # t statistic of x2 from the textbook formula on the full-rank design [1, x1, x2]
    design = np.column_stack([np.ones(len(y)), x[:, 0], x[:, 1]])
    coef, res, *_ = np.linalg.lstsq(design, y, rcond=None)
    sigma2 = float(((y - design @ coef) ** 2).sum()) / (len(y) - 3)
    se = math.sqrt(sigma2 * np.linalg.inv(design.T @ design)[2, 2])
    t = coef[2] / se
    assert abs(out["x2"]["t"] - t) < 1e-6 * abs(t)
    assert out["x2"]["p_value"] < 1e-10


def test_student_t_tails():
    assert abs(student_t_two_sided_p(2.228138851964939, 10) - 0.05) < 1e-9
    assert abs(student_t_two_sided_p(1.959963984540054, 1e7) - 0.05) < 1e-5
    assert abs(student_t_two_sided_p(0.0, 5) - 1.0) < 1e-12


def _elastic_net_reference(x, y, alpha, l1_ratio, iters=20000):
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd = np.where(sd > 0, sd, 1.0)
    z = (x - mean) / sd
    yc = y - y.mean()
    n, p = z.shape
    b = np.zeros(p)
    for _ in range(iters):
        for j in range(p):
            r = yc - z @ b + z[:, j] * b[j]
            rho = z[:, j] @ r / n
            denom = (z[:, j] ** 2).sum() / n + alpha * (1 - l1_ratio)
            b[j] = np.sign(rho) * max(abs(rho) - alpha * l1_ratio, 0.0) / denom if denom > 0 else 0.0
    return y.mean() + z @ b


@pytest.mark.parametrize("alpha,l1_ratio", [(1.0, 0.5), (0.05, 0.9), (3.0, 0.1)])
def test_elastic_net_matches_coordinate_descent(spark, alpha, l1_ratio):
    df, x, y = _frame(spark, n=200)
    model = linear.fit_elastic_net(linear.moments(df, ["x1", "x2", "x3", "c"]), alpha, l1_ratio)
    got = np.array([r["prediction"] for r in model.predict(df).collect()])
    expected = _elastic_net_reference(x, y, alpha, l1_ratio, iters=3000)
    assert np.allclose(got, expected, atol=1e-6)


def _planted(spark, n=1500, seed=3):
    rng = np.random.default_rng(seed)
    temp = rng.uniform(-10, 35, n)
    hour = rng.integers(0, 24, n)
    f = temp * 9 / 5 + 32
    heating = np.maximum(65 - f, 0)
    cooling = np.maximum(f - 65, 0)
    y = 12000 + 60 * heating + 200 * cooling - 1500 * np.cos(2 * np.pi * hour / 24) + rng.normal(0, 150, n)
    rows = [(float(a), float(b), float(c), float(math.cos(2 * math.pi * h / 24)), float(v)) for a, b, c, h, v in zip(temp, heating, cooling, hour, y)]
    return spark.createDataFrame(rows, "temperature_2m double, heating_degree_hours double, cooling_degree_hours double, hour_cos double, demand_mwh double")
