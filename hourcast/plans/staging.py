"""Staging: clean hourly demand and weather tables from the landed inputs.

``stage_demand`` turns raw feed records (one row per record per pull, with
re-pulls, revisions and duplicate batches) into one value per series and hour,
the latest pull winning. ``stage_weather`` turns archive grids into one row per
weather point and hour. Both are lazy DataFrames; the ``backfill_*`` jobs
write them as tables partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.config import DEMAND_TYPE
from hourcast.functions.text import coerce_numeric, parse_hour_stamp
from hourcast.operators.dedup import latest_per_key
from hourcast.operators.tables import month_of, read_typed, write_partitions
from hourcast.session import new_run_dir
from hourcast.sources.tables import read_table
from hourcast.sources.weather import MEASURES, expand_time_grid

STAGED_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("subba", T.StringType()),
        T.StructField("respondent", T.StringType()),
        T.StructField("period", T.TimestampNTZType()),
        T.StructField("demand_mwh", T.DoubleType()),
        T.StructField("pulled_at", T.TimestampNTZType()),
        T.StructField("period_month", T.DateType()),
    ]
)

STAGED_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("period", T.TimestampNTZType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("period_month", T.DateType()),
    ]
)


def typed_demand_records(readings: DataFrame, demand_type: str = DEMAND_TYPE) -> DataFrame:
    """Demand records only, the feed's constant columns dropped, period and value typed.

    ``type`` must equal ``demand_type`` exactly. ``period`` parses from UTC
    ``YYYY-MM-DDTHH``; ``value`` becomes a number only when it is a plain
    decimal, else NULL.
    """
    return readings.where(F.col("type") == demand_type).select(
        "subba",
        "respondent",
        parse_hour_stamp("period", strict=False).alias("period"),
        coerce_numeric("value").alias("demand_mwh"),
        "pulled_at",
        "pull_id",
    ).where(F.col("period").isNotNull())


def stage_demand(readings: DataFrame, demand_type: str = DEMAND_TYPE) -> DataFrame:
    """One demand value per (subba, period): the record of the latest pull wins whole.

    The latest pull is the greatest (pulled_at, pull_id); its value is kept
    even when NULL, since a revision to "unknown" is still the newest word.
    """
    recs = typed_demand_records(readings, demand_type)
    staged = latest_per_key(recs, ["subba", "period"], ["pulled_at", "pull_id"])
    return staged.select("subba", "respondent", "period", "demand_mwh", "pulled_at")


def stage_weather(grids: DataFrame) -> DataFrame:
    """One row per (point_id, period) from archive grids; the later chunk wins overlaps."""
    hours = expand_time_grid(grids)
    staged = latest_per_key(hours, ["point_id", "period"], ["start_s"])
    return staged.select("point_id", "period", *MEASURES)


def staged_demand(spark: SparkSession, root: str) -> DataFrame:
    return stage_demand(read_table(spark, root, "load_readings"))


def staged_weather(spark: SparkSession, root: str) -> DataFrame:
    return stage_weather(read_table(spark, root, "weather_grids"))


def backfill_demand(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Stage the raw demand records and write the demand table partitioned by month.

    Returns the written table read back (subba, respondent, period,
    demand_mwh, pulled_at), which also cuts the lineage of the staging plan.
    """
    path = table_path or new_run_dir(spark, "demand")
    staged = staged_demand(spark, root).withColumn("period_month", month_of("period"))
    write_partitions(staged, path, ["period_month"])
    return read_typed(spark, path, STAGED_DEMAND_SCHEMA).drop("period_month")


def backfill_weather(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Expand the archive grids and write the hourly weather table partitioned by month."""
    path = table_path or new_run_dir(spark, "weather")
    staged = staged_weather(spark, root).withColumn("period_month", month_of("period"))
    write_partitions(staged, path, ["period_month"])
    return read_typed(spark, path, STAGED_WEATHER_SCHEMA).drop("period_month")
