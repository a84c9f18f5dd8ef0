"""Scoring logged requests with each model's ``prod`` version.

Requests are validated on the executors, valid ones are exploded into one
row per instance (keeping request order), and each row is resolved to the
version its model's ``prod`` alias points at. Saved trees then score the rows of
all models in one pass. Models saved as pipelines score their own rows each; that
loop is bounded by the number of registered models, not by the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import FEATURES
from hourcast.functions.requests import typed_instances, validate_requests
from hourcast.models import registry, saved_trees
from hourcast.sources.tables import read_table

SCORED_SCHEMA = "request_id bigint, received_at timestamp_ntz, model_name string, version string, pos int, prediction double"


def request_checks(requests: DataFrame) -> DataFrame:
    """Validity, instance count and problems of every request row (retries checked separately)."""
    return validate_requests(requests).select(
        "request_id", "received_at", "valid", "n_instances", F.col("errors").cast("array<string>").alias("errors")
    )


def checked_requests(spark: SparkSession, root: str) -> DataFrame:
    return request_checks(read_table(spark, root, "score_requests"))


def prod_versions(aliases: DataFrame, alias: str = "prod") -> DataFrame:
    """(model_name, version) currently holding ``alias``."""
    return aliases.where(F.col("alias") == alias).dropDuplicates(["model_name", "alias"]).select("model_name", "version")


def score_requests(requests: DataFrame, aliases: DataFrame, registry_dir: str, alias: str = "prod") -> DataFrame:
    """One prediction per instance of every valid request, with the model version used.

    Columns: request_id, received_at, model_name, version, pos (instance
    index in the request) and prediction. Requests whose model has no
    ``alias`` holder are not scored.
    """
    instances = typed_instances(validate_requests(requests))
    versions = prod_versions(aliases, alias)
    resolved = instances.join(F.broadcast(versions), "model_name")
    keys = [tuple(r) for r in resolved.select("model_name", "version").distinct().orderBy("model_name").collect()]
    parts = []
    for name, version in keys:
        model = registry.load_model(registry_dir, name, version)
        rows = resolved.where((F.col("model_name") == name) & (F.col("version") == version))
        parts.append(model.transform(rows).select("request_id", "received_at", "model_name", "version", "pos", "prediction"))
    if not parts:
        return requests.sparkSession.createDataFrame([], SCORED_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_with_trees(
    requests: DataFrame, aliases: DataFrame, trees: DataFrame, alias: str = "prod", shared_nodes: int = saved_trees.SHARED_NODES
) -> DataFrame:
    """The columns of ``score_requests``, from saved trees and in one pass over the requests.

    An instance whose model has no ``alias`` holder, or none with saved trees, has a NULL prediction.
    """
    versions = prod_versions(aliases, alias)
    used = trees.join(versions, ["model_name", "version"], "left_semi")
    instances = typed_instances(validate_requests(requests)).join(F.broadcast(versions), "model_name", "left")
    keys = ["request_id", "received_at", "model_name", "version", "pos"]
    rows = instances.select(*keys, *(F.col(c).cast("double").alias(c) for c in FEATURES))

    def score(model: saved_trees.TreeModel | None, own: pd.DataFrame) -> pd.DataFrame:
        return own[keys].assign(prediction=model.predict(own[FEATURES].to_numpy(dtype=float)) if model else np.nan)

    scored = saved_trees.apply_models(rows, used, ["model_name", "version"], saved_trees.TreeModel.from_nodes, score, SCORED_SCHEMA, shared_nodes)
    return scored.withColumn("prediction", F.nanvl("prediction", F.lit(None).cast("double")))


def scored_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every valid logged instance with the prediction of its model's prod version."""
    requests, aliases, trees = (read_table(spark, root, name) for name in ("score_requests", "model_aliases", "saved_trees"))
    return score_with_trees(requests, aliases, trees)
