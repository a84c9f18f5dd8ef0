"""Watching a model in use: whether the inputs it scores still look like those it learnt from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import FEATURES
from hourcast.functions.requests import typed_instances, validate_requests
from hourcast.operators.windows import running_totals
from hourcast.plans import features as feat
from hourcast.plans.forecasts import area_rows
from hourcast.sources.tables import read_table

KEYS = ["model_name", "feature"]


def _counts(rows: DataFrame, side: str) -> DataFrame:
    """How often each model's inputs take each value, to six decimals."""
    values = (F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value")) for c in FEATURES)
    each = rows.select("model_name", F.inline(F.array(*values))).where("value IS NOT NULL")
    return each.groupBy(*KEYS, "value").agg(F.count(F.lit(1)).alias(side))


def distribution_distances(served: DataFrame, trained: DataFrame) -> DataFrame:
    """For each model and input, the greatest difference between the shares of served and of training values up to any value.

    Both sides have ``model_name`` and the inputs. The distance is 0 for equal distributions and
    1 for those that don't overlap. Inputs without values on one side are left out.
    """
    trained = trained.join(served.select("model_name").distinct(), "model_name", "left_semi")
    both = _counts(served, "n_served").unionByName(_counts(trained, "n_train"), allowMissingColumns=True)
    both = both.groupBy(*KEYS, "value").agg(*(F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("n_served", "n_train")))
    up_to = running_totals(both, KEYS, "value", ["n_served", "n_train"])
    sizes = up_to.groupBy(*KEYS).agg(F.max("n_served").alias("all_served"), F.max("n_train").alias("all_train"))
    shares = up_to.join(sizes.where("all_served > 0 AND all_train > 0"), KEYS)
    apart = F.abs(F.col("n_served") / F.col("all_served") - F.col("n_train") / F.col("all_train"))
    found = shares.groupBy(*KEYS).agg(F.max("all_served").alias("n_served"), F.max("all_train").alias("n_train"), F.max(apart).alias("distance"))
    return found.select(*KEYS, "n_served", "n_train", "distance")


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the inputs of logged requests lie from the training rows of each area's model.

    A request that was sent again counts once.
    """
    requests = read_table(spark, root, "score_requests").dropDuplicates(["request_id", "model_name", "body"])
    rows = feat.split_features(feat.features_from_tables(spark, root)).where("split = 'train'")
    return distribution_distances(typed_instances(validate_requests(requests)), area_rows(spark, root, rows))
