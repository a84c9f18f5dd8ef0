"""Reading raw demand backfills from header CSV files.

Columns are matched by header name, whatever their order in the file, then
typed from a declared schema: feed columns stay text, ``pull_id`` is BIGINT,
``pulled_at`` a timestamp and ``period`` the UTC hour parsed from
``YYYY-MM-DDTHH``. NULL is written and read as the marker ``\\N`` and empty
text as a quoted empty field, so the two stay apart through a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions.text import parse_hour_stamp
from hourcast.sources.tables import LOAD_READINGS_SCHEMA

# Text form of timestamps in the CSV files, to the microsecond.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# How NULL is spelled in the CSV files.
NULL_MARKER = "\\N"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV, gzipped, that keeps NULL and empty text apart."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("compression", "gzip")
        .csv(path)
    )


def scan_csv(spark: SparkSession, path: str, schema: T.StructType = LOAD_READINGS_SCHEMA, line_breaks: bool = True) -> DataFrame:
    """Read header CSV files by column name and type them from ``schema``.

    Every field is read as text first, so columns bind by header name rather
    than position; each declared column is then converted. ``period`` becomes
    a ``TIMESTAMP_NTZ`` hour. Quoted values may hold line breaks, for which each
    file is read by one task; large files without any are split if ``line_breaks`` is false.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", line_breaks)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name == "period":
            cols.append(parse_hour_stamp(c).alias("period"))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.to_timestamp_ntz(c, F.lit(CSV_TIMESTAMP_FORMAT)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)
