"""The training job: splits, model fits, a seeded search, run records and promotion.

All families fit one model pooled over every series. Rows are split by
position within each series (first 80 % train, the rest test; the train part
again 80/20 for tuning) after dropping the warm-up week and rows with a
missing input or label. The usable rows are written once and every fit reads
from those stored rows. The trials of a search are fitted together: linear ones
share their cross products, tree ensembles one job, kernel models each pass.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.config import FEATURES, LABEL, SIGNIFICANT_FEATURES
from hourcast.models import attribution, linear, registry, svr
from hourcast.models.histogram_trees import Settings, fit_ensembles
from hourcast.models.metrics import regression_metrics
from hourcast.operators import ranking
from hourcast.operators.tables import table_exists, write_partitions
from hourcast.plans import features as feat
from hourcast.session import new_run_dir, stored, warehouse_dir
from hourcast.sources.tables import read_table

MODEL_NAME = "load_forecast"
KEYS = ["subba", "period"]

# Full search spaces per family: (kind, low, high) with kind "int", "float" or "log".
SEARCH_SPACES = {
    "elastic_net": {"alpha": ("log", 1e-4, 100.0), "l1_ratio": ("float", 0.0, 1.0)},
    "random_forest": {
        "n_estimators": ("int", 100, 500),
        "max_depth": ("int", 3, 20),
        "min_samples_split": ("int", 2, 20),
        "min_samples_leaf": ("int", 1, 10),
        "max_features": ("float", 0.3, 1.0),
    },
    "xgboost": {
        "n_estimators": ("int", 100, 500),
        "max_depth": ("int", 3, 12),
        "learning_rate": ("log", 0.005, 0.3),
        "subsample": ("float", 0.5, 1.0),
        "colsample_bytree": ("float", 0.5, 1.0),
    },
    "svr": {"C": ("log", 1e-2, 1e3), "epsilon": ("log", 1e-3, 10.0), "gamma": ("log", 1e-4, 1.0)},
}

# Default settings of each family when fitted without a search.
DEFAULT_PARAMS = {
    "elastic_net": {"alpha": 1.0, "l1_ratio": 0.5},
    "random_forest": {"n_estimators": 100, "max_depth": 12, "min_samples_split": 2, "min_samples_leaf": 1, "max_features": 1.0},
    "xgboost": {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.1, "subsample": 1.0, "colsample_bytree": 1.0},
    "svr": {"C": 10.0, "epsilon": 0.1, "gamma": 0.05},
}

FAMILY_RUN_NAMES = {
    "linear_regression": "linear_regression (significant features)",
    "elastic_net": "elastic_net (tuned)",
    "random_forest": "random_forest (tuned)",
    "xgboost": "xgboost (tuned)",
    "svr": "svr (tuned)",
}


@dataclass
class Splits:
    """Usable rows with a ``split`` column (tune_train, tune_val, test), stored."""

    rows: DataFrame

    def part(self, *names: str) -> DataFrame:
        return self.rows.where(F.col("split").isin(*names))

    @property
    def train(self) -> DataFrame:
        return self.part("tune_train", "tune_val")

    @property
    def test(self) -> DataFrame:
        return self.part("test")


def prepare_splits(features: DataFrame) -> Splits:
    """Warm-up dropped, split by position per series, rows with any missing input removed.

    The rows are written to a folder of this run, which every fit then reads: a cache would
    answer for later runs too, after the tables have changed.
    """
    return Splits(stored(feat.usable_rows(feat.split_features(features, nested=True)), "training-rows"))


def search_splits(spark: SparkSession, root: str) -> Splits:
    """The rows that models are searched on and compared by: hours with demand, as a share of none is no error measure."""
    splits = splits_from_tables(spark, root)
    return Splits(splits.rows.where(F.col(LABEL) > 0))


def splits_from_tables(spark: SparkSession, root: str) -> Splits:
    return prepare_splits(feat.features_from_tables(spark, root))


def _tree_settings(family: str, params: dict) -> Settings:
    common = {"n_trees": int(params["n_estimators"]), "max_depth": int(params["max_depth"])}
    if family == "random_forest":
        limits = {"min_split_rows": params["min_samples_split"], "min_leaf_rows": params["min_samples_leaf"]}
        return Settings(**common, **limits, columns_per_node=params["max_features"])
    shares = {"row_share": params["subsample"], "columns_per_tree": params["colsample_bytree"]}
    return Settings(**common, **shares, learning_rate=params["learning_rate"], l2=1.0)


def fit_trials(family: str, train: DataFrame, trials: Sequence[dict], columns: Sequence[str] | None = None) -> Iterable:
    """A model for each set of parameters, in order, fitted together on ``train``; missing parameters have their defaults."""
    trials = [DEFAULT_PARAMS.get(family, {}) | trial for trial in trials]
    cols = list(columns or (SIGNIFICANT_FEATURES if family == "linear_regression" else FEATURES))
    if family in ("random_forest", "xgboost"):
        return fit_ensembles(train, cols, LABEL, [_tree_settings(family, trial) for trial in trials])
    if family == "svr":
        return svr.fit_kernel_svrs(train, cols, LABEL, trials)
    if family not in ("linear_regression", "elastic_net"):
        raise ValueError(f"unknown family {family!r}")
    moments = linear.moments(train, cols)
    if family == "linear_regression":
        return [linear.fit_least_squares(moments) for _ in trials]
    return [linear.fit_elastic_net(moments, trial["alpha"], trial["l1_ratio"]) for trial in trials]


def fit_family(family: str, train: DataFrame, params: dict | None = None, columns: Sequence[str] | None = None):
    """One model of the family; ``predict`` applies it."""
    return next(iter(fit_trials(family, train, [params or {}], columns)))


def predict(model, df: DataFrame) -> DataFrame:
    """Rows of ``df`` with a ``prediction`` column."""
    return model.transform(df) if hasattr(model, "transform") else model.predict(df)


def sample_params(family: str, n_trials: int, seed: int = 42, spaces: dict | None = None) -> list[dict]:
    """``n_trials`` seeded random draws from the family's search space."""
    space = (spaces or SEARCH_SPACES)[family]
    rng = np.random.default_rng([seed, sorted(SEARCH_SPACES).index(family)])
    trials = []
    for _ in range(n_trials):
        p = {}
        for name, (kind, lo, hi) in space.items():
            if kind == "int":
                p[name] = float(rng.integers(lo, hi + 1))
            elif kind == "log":
                p[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
            else:
                p[name] = float(rng.uniform(lo, hi))
        trials.append(p)
    return trials


def _mape(model, df: DataFrame) -> float:
    m = regression_metrics(predict(model, df), LABEL, "prediction").collect()
    return float(m[0]["mape"]) if m else float("nan")


TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("trial_id", T.IntegerType()),
        T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("val_mape", T.DoubleType()),
        T.StructField("fit_time_sec", T.DoubleType()),
    ]
)


def tune(
    splits: Splits,
    families: Sequence[str] = ("elastic_net", "random_forest", "xgboost", "svr"),
    n_trials: int | dict = 20,
    seed: int = 42,
    spaces: dict | None = None,
) -> list[dict]:
    """Seeded random search: fit each trial on tune-train, score MAPE on tune-validation.

    The trials of a family are fitted together, so each has an equal share of the time that took.
    """
    tune_train, tune_val = splits.part("tune_train"), splits.part("tune_val")
    out = []
    for family in families:
        trials = sample_params(family, n_trials[family] if isinstance(n_trials, dict) else n_trials, seed, spaces)
        start, scoring = time.perf_counter(), 0.0
        scores = []
        for model in fit_trials(family, tune_train, trials):
            before = time.perf_counter()
            scores.append(_mape(model, tune_val))
            scoring += time.perf_counter() - before
        fit_time = (time.perf_counter() - start - scoring) / max(len(trials), 1)
        for trial_id, (params, score) in enumerate(zip(trials, scores, strict=True)):
            out.append({"family": family, "trial_id": trial_id, "params": params, "val_mape": score, "fit_time_sec": fit_time})
    return out


def search(spark: SparkSession, splits: Splits, n_trials: int = 20, seed: int = 42) -> list[dict]:
    """The trials of all families, each family fitted once for the same rows.

    A family's trials are logged under the warehouse when they are done, with a digest of the rows.
    A job that starts again, or refits the winners later, takes them from there.
    """
    digest = splits.rows.agg(F.count("*"), F.sum(F.xxhash64("split", LABEL, *FEATURES).cast("decimal(38,0)"))).first()
    key, path = f"{digest[0]}:{digest[1]}:{seed}:{n_trials}", f"{warehouse_dir(spark)}/search-trials"
    columns = [field.name for field in TRIALS_SCHEMA]
    trials = []
    for family in sorted(SEARCH_SPACES):
        known = []
        if table_exists(spark, path):
            own = (F.col("search") == key) & (F.col("family") == family)
            known = spark.read.parquet(path).where(own).dropDuplicates(["trial_id"]).orderBy("trial_id").select(columns).collect()
        if len(known) < n_trials:
            known = tune(splits, [family], n_trials, seed)
            spark.createDataFrame(known, TRIALS_SCHEMA).withColumn("search", F.lit(key)).coalesce(1).write.mode("append").parquet(path)
        trials += [{name: trial[name] for name in columns} for trial in known]
    return trials


def best_params(trials: list[dict]) -> dict[str, dict]:
    """Lowest validation MAPE per family; ties go to the lowest trial id."""
    best: dict[str, dict] = {}
    for t in sorted(trials, key=lambda t: (t["family"], t["trial_id"])):
        if t["val_mape"] is None or (isinstance(t["val_mape"], float) and math.isnan(t["val_mape"])):
            continue
        cur = best.get(t["family"])
        if cur is None or t["val_mape"] < cur["val_mape"]:
            best[t["family"]] = t
    return {f: t["params"] for f, t in best.items()}


def evaluate(
    spark: SparkSession,
    splits: Splits,
    params_by_family: dict[str, dict],
    model_name: str = MODEL_NAME,
    registry_dir: str | None = None,
    runs_path: str | None = None,
    first_version: int = 1,
    started_at: dt.datetime | None = None,
) -> DataFrame:
    """Refit each family on all training rows, score the test rows, save the model, append a run.

    Families: the untuned least-squares fit on the significant inputs, then
    each tuned family with its best parameters. Returns the runs table. A run is
    recorded once its model is saved, so a job that starts again with the same folders
    refits only families whose run, with these parameters, is missing.
    """
    registry_dir = registry_dir or new_run_dir(spark, "registry")
    runs_path = runs_path or new_run_dir(spark, "model-runs")
    started_at = started_at or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    known = registry.append_runs(spark, runs_path, []).where(F.col("model_name") == model_name).collect() if table_exists(spark, runs_path) else []
    done = {(run["family"], tuple(sorted((run["params"] or {}).items()))) for run in known}
    begun, version = time.perf_counter(), max([first_version, *(int(run["version"]) + 1 for run in known)])
    for family, params in [("linear_regression", {}), *params_by_family.items()]:
        params = {name: float(value) for name, value in params.items()}
        if (family, tuple(sorted(params.items()))) in done:
            continue
        t0 = time.perf_counter()
        model = fit_family(family, splits.train, params)
        t1 = time.perf_counter()
        scored = regression_metrics(predict(model, splits.test), LABEL, "prediction").first()
        t2 = time.perf_counter()
        registry.save_model(model, registry_dir, model_name, str(version))
        run = {
            "run_id": version,
            "model_name": model_name,
            "run_name": FAMILY_RUN_NAMES.get(family, family),
            "family": family,
            "version": str(version),
            "started_at": started_at + dt.timedelta(seconds=t0 - begun),
            "params": params or None,
            "fit_time_sec": t1 - t0,
            "predict_time_sec": t2 - t1,
        }
        registry.append_runs(spark, runs_path, [run | {name: scored[name] if scored else None for name in ("rmse", "mae", "mape", "r2")}])
        version += 1
    return registry.append_runs(spark, runs_path, [])


# ----------------------------------------------------------------------------------------------
# Jobs over the stored tables.


def scaler_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and scale of each of the 22 inputs over the pooled training rows."""
    splits = splits_from_tables(spark, root)
    return linear.standardize_stats(splits.train, FEATURES)


def _test_predictions(splits: Splits, model) -> DataFrame:
    return predict(model, splits.test).select(*KEYS, "prediction")


def linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Untuned least squares on the 18 significant inputs; test-row predictions."""
    splits = splits_from_tables(spark, root)
    return _test_predictions(splits, fit_family("linear_regression", splits.train))


def input_significance(spark: SparkSession, root: str) -> DataFrame:
    """Identifiability and two-sided p-value of each of the 22 inputs in one full fit."""
    splits = splits_from_tables(spark, root)
    m = linear.moments(splits.train, FEATURES)
    model = linear.fit_least_squares(m)
    rss = linear.residual_sum_of_squares(splits.train, model)
    rows = [
        (r["feature"], bool(r["identifiable"]), r["p_value"], bool(r["identifiable"] and r["p_value"] is not None and r["p_value"] < 0.05))
        for r in linear.significance(m, rss)
    ]
    schema = "feature string, identifiable boolean, p_value double, significant boolean"
    return spark.createDataFrame(rows, schema)


def elastic_net_forecast(spark: SparkSession, root: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic net on standardised inputs; test-row predictions."""
    splits = splits_from_tables(spark, root)
    model = fit_family("elastic_net", splits.train, {"alpha": alpha, "l1_ratio": l1_ratio})
    return _test_predictions(splits, model)


def forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seeded forest of 100 bagged trees on the 22 inputs; test-row predictions."""
    splits = splits_from_tables(spark, root)
    return _test_predictions(splits, fit_family("random_forest", splits.train))


def boosted_forecast(spark: SparkSession, root: str) -> DataFrame:
    """100 boosted trees with squared loss; test-row predictions."""
    splits = splits_from_tables(spark, root)
    return _test_predictions(splits, fit_family("xgboost", splits.train))


def kernel_svr_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Random-feature RBF support-vector regression; test-row predictions."""
    splits = splits_from_tables(spark, root)
    return _test_predictions(splits, fit_family("svr", splits.train))


def search_trials(spark: SparkSession, root: str) -> DataFrame:
    """The seeded search over all four families as a trials table."""
    splits = search_splits(spark, root)
    trials = search(spark, splits)
    return spark.createDataFrame(trials, TRIALS_SCHEMA)


def refit_runs(spark: SparkSession, root: str) -> DataFrame:
    """Refit each family's best trial on all training rows and record the runs."""
    splits = search_splits(spark, root)
    trials = search(spark, splits)
    return evaluate(spark, splits, best_params(trials))


def train_and_promote(spark: SparkSession, root: str, model_name: str = MODEL_NAME) -> DataFrame:
    """The whole training job: search, refit, record runs, then move prod on strictly lower MAPE.

    The incumbent is read from the stored alias table; the updated alias
    table is written beside the runs. Returns the promotion decision.
    """
    splits = search_splits(spark, root)
    trials = search(spark, splits)
    aliases = read_table(spark, root, "model_aliases")
    last = registry.last_versions(read_table(spark, root, "model_runs"), aliases).get(model_name, 0)
    runs = evaluate(spark, splits, best_params(trials), model_name=model_name, first_version=last + 1)
    decisions = ranking.promotion_decisions(runs, aliases)
    updated = ranking.updated_aliases(aliases, decisions, runs)
    write_partitions(updated, new_run_dir(spark, "model-aliases"), ["alias"])
    return decisions


def linear_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Inputs ranked by mean absolute attribution of the least-squares model on test rows.

    For a linear model the Shapley value of input j at a row is exactly
    ``b_j·(x_j - mean_j)`` with means over the training rows. Inputs the
    model gives no identifiable weight (dependent columns) still get their
    share of the minimum-norm solution.
    """
    splits = splits_from_tables(spark, root)
    m = linear.moments(splits.train, FEATURES)
    model = linear.fit_least_squares(m)
    phis = [
        F.abs(F.lit(float(b)) * (F.col(c).cast("double") - F.lit(float(mu)))).alias(f"a{i}")
        for i, (c, b, mu) in enumerate(zip(FEATURES, model.coef, m.mean_x))
    ]
    row = splits.test.select(*phis).agg(*[F.avg(f"a{i}").alias(f"a{i}") for i in range(len(FEATURES))])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"a{i}").alias("mean_abs_attribution")) for i, c in enumerate(FEATURES)]
    ranked = row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("feature"))).cast("int")
    ).withColumn("method", F.lit("linear_exact"))


def sampled_attribution(
    spark: SparkSession,
    root: str,
    families: Sequence[str] = ("random_forest", "xgboost", "svr"),
    n_rows: int = 500,
    n_background: int = 200,
    draws: int = 32,
) -> DataFrame:
    """Inputs of each nonlinear family ranked by mean absolute Shapley value, sampled, with standard errors.

    ``n_rows`` test rows are explained against ``n_background`` training rows, both chosen by hash. The
    errors shrink with the root of ``n_rows`` and of ``draws``, whatever the size of the tables.
    """
    splits = splits_from_tables(spark, root)
    rows = stored(attribution.hashed_sample(splits.test, KEYS, n_rows, 1), "explained-rows")
    background = attribution.hashed_sample(splits.train, KEYS, n_background, 2)
    found = []
    for family in families:
        model = fit_family(family, splits.train)
        values = attribution.sampled_shapley_values(lambda df, model=model: predict(model, df), rows, background, FEATURES, KEYS, draws)
        found.append(stored(attribution.ranked_inputs(values).select(F.lit(family).alias("family"), "*"), "attribution"))
    return reduce(DataFrame.unionByName, found)
