"""Least squares, significance tests and elastic net from distributed sufficient statistics.

One aggregation pass computes the means and population deviations of the
inputs; a second computes the cross products of the standardised inputs and
the centred label (a p x p matrix, p = 22 at most). Everything after that is
a solve on that small matrix on the driver: the data never leaves the
executors, and the same statistics serve the plain fit, the t-tests and every
elastic-net setting of a search.

The design is rank-deficient on purpose (cooling minus heating degree hours
is a linear function of temperature), so the least-squares solve uses the
pseudo-inverse: coefficients of dependent inputs are not unique, but fitted
values and the coefficients of identifiable inputs are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.config import LABEL
from hourcast.models.stats import student_t_two_sided_p

#: Directions with a smaller share of the largest one's variance are rounding errors of dependent inputs.
RANK_TOLERANCE = 1e-12


def _x(name: str) -> Column:
    return F.col(name).cast("double")


def standardize_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per input: mean and population deviation over ``df``, scale 1 for a constant input.

    One row per input (feature, mean, scale); booleans count as 1 and 0.
    """
    row = df.agg(
        *[F.avg(_x(c)).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(_x(c)).alias(f"s{i}") for i, c in enumerate(columns)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"s{i}") > 0, F.col(f"s{i}")).otherwise(F.lit(1.0)).alias("scale"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


@dataclass
class Moments:
    """Sufficient statistics of a linear fit over some rows."""

    columns: list[str]
    n: int
    mean_x: np.ndarray
    scale_x: np.ndarray
    mean_y: float
    zz: np.ndarray  # cross products of standardised inputs
    zy: np.ndarray  # cross products of standardised inputs with the centred label
    yy: float  # sum of squared centred labels
    extra: dict = field(default_factory=dict)

    def only(self, columns: Sequence[str]) -> Moments:
        """The statistics for some of the inputs, so that one pass serves fits on different ones."""
        at = [self.columns.index(c) for c in columns]
        return Moments([*columns], self.n, self.mean_x[at], self.scale_x[at], self.mean_y, self.zz[np.ix_(at, at)], self.zy[at], self.yy)


def moments(df: DataFrame, columns: Sequence[str], label_col: str = LABEL) -> Moments:
    """Two aggregation passes over ``df``: means and deviations, then cross products."""
    found = moments_by(df, columns, F.lit(""), label_col)
    if not found:
        raise ValueError("no rows to fit")
    return found[""]


def moments_by(df: DataFrame, columns: Sequence[str], key: Column, label_col: str = LABEL) -> dict[str, Moments]:
    """The statistics of each group of rows, by the text of ``key``.

    Each group costs one matrix on the driver, so groups must be few, such as months or areas.
    The cross products are summed by partition with numpy and added up by Spark.
    """
    columns, p = list(columns), len(columns)
    rows = df.select(key.cast("string").alias("key"), *(_x(c).alias(f"x{i}") for i, c in enumerate([*columns, label_col])))
    stats = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.avg(f"x{i}") for i in range(p + 1))).alias("mean"),
        F.array(*(F.stddev_pop(f"x{i}") for i in range(p))).alias("deviation"),
    )
    groups = {}
    for row in stats.collect():
        deviation = np.array(row["deviation"], dtype=float)
        groups[row["key"]] = int(row["n"]), np.array(row["mean"], dtype=float), np.where(deviation > 0, deviation, 1.0)
    upper = np.triu_indices(p + 1)

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            values = frame.iloc[:, 1:].to_numpy(dtype=float)
            for name, at in frame.groupby("key", dropna=False).indices.items():
                name = None if pd.isna(name) else name
                _, mean, scale = groups[name]
                z = (values[at] - mean) / np.append(scale, 1.0)
                sums[name] = sums.get(name, 0.0) + z.T @ z
        if sums:  # a partition may have no rows
            yield pd.DataFrame({"key": [*sums], "products": [m[upper] for m in sums.values()]})

    parts = rows.mapInPandas(products, "key string, products array<double>")
    # one sum over rows of single products: a sum for each product would make a plan of hundreds of expressions
    totals = parts.select("key", F.posexplode("products").alias("at", "product")).groupBy("key", "at").agg(F.sum("product").alias("total"))
    totals = totals.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "total")))["total"].alias("products"))
    found = {}
    for row in totals.collect():
        n, mean, scale = groups[row["key"]]
        whole = np.zeros((p + 1, p + 1))
        whole[upper] = row["products"]
        whole = whole + np.triu(whole, 1).T
        found[row["key"]] = Moments(columns, n, mean[:p], scale, float(mean[p]), whole[:p, :p], whole[:p, p], float(whole[p, p]))
    return found


def pooled(parts: Sequence[Moments]) -> Moments:
    """The statistics of the rows of several groups together."""
    columns, n = parts[0].columns, sum(m.n for m in parts)
    means = [np.append(m.mean_x, m.mean_y) for m in parts]
    mean = sum(m.n * own for m, own in zip(parts, means)) / n
    spread = 0.0
    for m, own in zip(parts, means):
        scale = np.append(m.scale_x, 1.0)
        inner = np.block([[m.zz, m.zy[:, None]], [m.zy[None, :], np.array([[m.yy]])]])
        spread = spread + inner * np.outer(scale, scale) + m.n * np.outer(own - mean, own - mean)
    deviation = np.sqrt(np.diag(spread)[:-1] / n)
    scale = np.where(deviation > 1e-12 * np.abs(mean[:-1]), deviation, 1.0)
    whole = spread / np.outer(np.append(scale, 1.0), np.append(scale, 1.0))
    return Moments(columns, n, mean[:-1], scale, float(mean[-1]), whole[:-1, :-1], whole[:-1, -1], float(whole[-1, -1]))


@dataclass
class LinearModel:
    """A fitted linear model on raw inputs: ``intercept + sum(coef * x)``."""

    columns: list[str]
    intercept: float
    coef: np.ndarray
    family: str = "linear_regression"
    params: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, b in zip(self.columns, self.coef):
            if b != 0.0:
                expr = expr + F.lit(float(b)) * _x(c)
        return expr

    def statement(self, out_col: str = "prediction") -> str:
        """The prediction as a ``SQLTransformer`` statement (saved with a pipeline)."""
        terms = [repr(float(self.intercept))] + [
            f"({float(b)!r}) * CAST(`{c}` AS DOUBLE)" for c, b in zip(self.columns, self.coef) if b != 0.0
        ]
        return f"SELECT *, {' + '.join(terms)} AS `{out_col}` FROM __THIS__"

    def predict(self, df: DataFrame, out_col: str = "prediction") -> DataFrame:
        return df.withColumn(out_col, self.prediction())


def _raw_model(m: Moments, b_std: np.ndarray, family: str, params: dict | None = None) -> LinearModel:
    coef = b_std / m.scale_x
    intercept = m.mean_y - float(coef @ m.mean_x)
    return LinearModel(list(m.columns), intercept, coef, family, params or {})


def _pinv_parts(zz: np.ndarray, tol: float = RANK_TOLERANCE):
    w, v = np.linalg.eigh(zz)
    cutoff = tol * max(float(w.max()), 0.0) if w.size else 0.0
    keep = w > cutoff
    inv = (v[:, keep] / w[keep]) @ v[:, keep].T
    null = v[:, ~keep]
    return inv, int(keep.sum()), null


def fit_least_squares(m: Moments) -> LinearModel:
    """Minimum-norm least squares with intercept (fitted values are the projection)."""
    inv, _, _ = _pinv_parts(m.zz)
    return _raw_model(m, inv @ m.zy, "linear_regression")


def significance(m: Moments, rss: float, tol: float = RANK_TOLERANCE) -> list[dict]:
    """Per input: identifiable, coefficient, standard error, t and two-sided p.

    An input is identifiable when its column is not a linear combination of
    the intercept and the other columns; otherwise its coefficient, t and p
    are not defined and come back NULL. ``rss`` is the residual sum of squares
    of the fit; the residual degrees of freedom are n minus the rank of the
    design including the intercept.
    """
    inv, rank_z, null = _pinv_parts(m.zz, tol)
    b = inv @ m.zy
    dof = m.n - (rank_z + 1)
    sigma2 = rss / dof if dof > 0 else float("nan")
    out = []
    for j, name in enumerate(m.columns):
        dependent = null.shape[1] > 0 and float(np.sqrt((null[j, :] ** 2).sum())) > 1e-6
        if dependent or dof <= 0:
            out.append({"feature": name, "identifiable": not dependent, "coef": None, "se": None, "t": None, "p_value": None})
            continue
        se_std = math.sqrt(max(sigma2 * inv[j, j], 0.0))
        t = b[j] / se_std if se_std > 0 else float("inf")
        out.append(
            {
                "feature": name,
                "identifiable": True,
                "coef": float(b[j] / m.scale_x[j]),
                "se": se_std / float(m.scale_x[j]),
                "t": float(t),
                "p_value": float(student_t_two_sided_p(t, dof)),
            }
        )
    return out


def _soft(x: np.ndarray, t: float) -> np.ndarray:
    return np.sign(x) * np.maximum(np.abs(x) - t, 0.0)


def elastic_net_coefficients(
    zz: np.ndarray, zy: np.ndarray, n: float, l1: float, l2: float, max_iter: int = 200_000, tol: float = 1e-13
) -> np.ndarray:
    """Minimiser of ``(1/2n)|y - Zb|² + l1·|b|_1 + l2/2·|b|²`` from Z'Z and Z'y.

    Accelerated proximal gradient (FISTA with restarts) on the p x p matrix
    finds the signs and support; the coefficients are then solved exactly on
    that support from the optimality conditions and checked against them.
    """
    p = zz.shape[0]
    a = zz / n
    c = zy / n
    lipschitz = float(np.linalg.eigvalsh(a).max()) + l2 if p else 0.0
    if p == 0 or lipschitz <= 0:
        return np.zeros(p)
    step = 1.0 / lipschitz
    b = np.zeros(p)
    y = b.copy()
    t = 1.0
    for _ in range(max_iter):
        grad = a @ y - c + l2 * y
        new = _soft(y - step * grad, step * l1)
        if (new - b) @ (y - new) > 0:  # restart when momentum points uphill
            t = 1.0
            y = new.copy()
        else:
            t_next = (1.0 + math.sqrt(1.0 + 4.0 * t * t)) / 2.0
            y = new + ((t - 1.0) / t_next) * (new - b)
            t = t_next
        done = np.abs(new - b).max() <= tol * max(1.0, float(np.abs(new).max()))
        b = new
        if done:
            break
    active = np.abs(b) > 0
    if active.any():
        idx = np.where(active)[0]
        signs = np.sign(b[idx])
        lhs = a[np.ix_(idx, idx)] + l2 * np.eye(len(idx))
        exact = np.linalg.lstsq(lhs, c[idx] - l1 * signs, rcond=None)[0]
        candidate = np.zeros(p)
        candidate[idx] = exact
        grad = a @ candidate - c + l2 * candidate
        same_signs = np.all(np.sign(exact) == signs)
        inactive_ok = np.all(np.abs(grad[~active]) <= l1 * (1 + 1e-9) + 1e-12)
        if same_signs and inactive_ok:
            b = candidate
    return b


def fit_elastic_net(m: Moments, alpha: float, l1_ratio: float) -> LinearModel:
    """Elastic net on standardised inputs, intercept unpenalised, label unscaled.

    Minimises ``(1/2n)·RSS + alpha·l1_ratio·|b|_1 + alpha·(1-l1_ratio)/2·|b|²``
    from the cross-product matrix, which needs no further pass over the data.
    (MLlib's normal-equation solver scales the penalty by the label's
    deviation; solving here keeps the textbook objective.)
    """
    b = elastic_net_coefficients(m.zz, m.zy, float(m.n), alpha * l1_ratio, alpha * (1.0 - l1_ratio))
    return _raw_model(m, b, "elastic_net", {"alpha": alpha, "l1_ratio": l1_ratio})


def residual_sum_of_squares(df: DataFrame, model: LinearModel, label_col: str = LABEL) -> float:
    r = _x(label_col) - model.prediction()
    return float(df.agg(F.sum(r * r)).collect()[0][0] or 0.0)
