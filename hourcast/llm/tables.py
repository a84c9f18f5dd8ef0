"""Where the operators find tokenizer files and stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A table with a few numbers in each row is sent to every task up to this many rows.
MOST_SENT = 50_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def extended(rows: DataFrame, added: str) -> T.StructType:
    """The schema of ``rows`` with further columns, whatever its columns are named."""
    return T.StructType([*rows.schema.fields, *T.StructType.fromDDL(added).fields])


def sendable(small: DataFrame) -> DataFrame:
    """A stored table of short rows, marked to be sent to every task if it is small; else joins deal out both sides."""
    return F.broadcast(small) if small.count() <= MOST_SENT else small
