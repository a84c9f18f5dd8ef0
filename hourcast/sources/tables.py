"""Reading the stored tables with their declared types.

Every table is one Parquet dataset under a root folder, named after the table.
Reads are lazy: filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("respondent", T.StringType()),
        T.StructField("respondent_name", T.StringType()),
        T.StructField("subba", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_units", T.StringType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampNTZType()),
    ]
)

DEMAND_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("subba", T.StringType()),
        T.StructField("period", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load a stored table for training or staging without collecting it.

    With ``schema`` the declared column types are checked against the stored
    ones, so a drifted table fails here rather than inside a model fit.
    """
    df = spark.read.parquet(path)
    if schema is not None:
        stored = {f.name: f.dataType for f in df.schema.fields}
        for field in schema.fields:
            if field.name not in stored:
                raise ValueError(f"column {field.name!r} is missing from {path}")
            if stored[field.name] != field.dataType:
                raise TypeError(
                    f"column {field.name!r} in {path} is {stored[field.name].simpleString()},"
                    f" declared {field.dataType.simpleString()}"
                )
        df = df.select([field.name for field in schema.fields])
    return df
