"""Where jobs keep what they write.

Jobs write their tables under one folder that the driver and every executor
can reach: ``spark.hourcast.warehouse`` if set, else a subfolder of
``spark.checkpoint.dir``. Without either setting a writing job raises an error,
because a machine-local folder would lose what the other machines wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_WAREHOUSE_CONF = "spark.hourcast.warehouse"


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which jobs write their tables."""
    path = spark.conf.get(_WAREHOUSE_CONF, None)
    if path:
        return path
    shared = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError(f"set {_WAREHOUSE_CONF} or {_CHECKPOINT_CONF} to a folder that all executors share")
    return f"{shared.rstrip('/')}/hourcast-warehouse"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return f"{warehouse_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a fresh folder and read back, so that several passes over them compute them once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
