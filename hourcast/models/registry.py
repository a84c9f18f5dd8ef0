"""Saved models and the run and alias tables.

A model version is a saved ``PipelineModel`` under
``<registry>/<model_name>/<version>``; linear and kernel models are saved as
``SQLTransformer`` stages holding their prediction expression, so every
version loads and scores the same way. Tree models are saved as a table with a
row for each tree, which ``load_model`` tells from a pipeline. Runs are appended to a Parquet runs
table; aliases (``prod``, ``staging``) live in an alias table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from hourcast.operators.tables import table_exists

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("fit_time_sec", T.DoubleType()),
        T.StructField("predict_time_sec", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("mape", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def model_path(registry: str, model_name: str, version: str) -> str:
    return os.path.join(registry, model_name, str(version))


def as_pipeline_model(model) -> PipelineModel:
    """Wrap a fitted model as a ``PipelineModel`` (pipelines pass through unchanged)."""
    if isinstance(model, PipelineModel):
        return model
    statement = model.statement() if hasattr(model, "statement") else None
    if statement is None:
        raise TypeError(f"cannot save {type(model).__name__}")
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def append_runs(spark: SparkSession, path: str, rows: list[dict]) -> DataFrame:
    """Append run records to the runs table at ``path`` and return the whole table."""
    if rows:
        spark.createDataFrame(rows, RUNS_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(RUNS_SCHEMA).parquet(path)


def last_versions(*tables: DataFrame) -> dict[str, int]:
    """The highest numeric version of each model that the run and alias tables name."""
    held = reduce(DataFrame.union, (table.select("model_name", "version") for table in tables))
    top = held.groupBy("model_name").agg(F.max(F.col("version").try_cast("bigint")).alias("version"))
    return {row["model_name"]: row["version"] or 0 for row in top.collect()}
