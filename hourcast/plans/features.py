"""The feature job: hourly demand joined to weather, and the 22 model inputs.

``build_features`` is one chain of ``DataFrame.transform`` calls giving a
single plan: calendar parts in local time with a broadcast holiday calendar,
weather flags and degree hours, then lags and trailing means that share one
exchange and one sort per series. No Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.config import DEMAND_TYPE, FEATURES, LABEL, LAGS, LOCAL_TZ, ROLLING_WINDOWS, SIGNIFICANT_FEATURES
from hourcast.functions.calendar import calendar_parts, cyclical_encoding, holiday_flag, is_weekend
from hourcast.functions.text import coerce_numeric, parse_hour_stamp
from hourcast.functions.timezones import utc_to_local
from hourcast.functions.weather import degree_hours, precipitation_flags
from hourcast.operators.tables import month_of, read_typed, table_exists, write_partitions
from hourcast.operators.windows import chronological_split, lag_features, nested_split, rolling_means
from hourcast.session import new_run_dir, stored
from hourcast.sources.tables import read_table
from hourcast.sources.weather import MEASURES, chunk_period, chunk_places, chunk_values

FEATURE_TABLE_COLUMNS = ["subba", "period", LABEL, *FEATURES]

#: Readings that one task sorts and looks back over, about 100 MB with their weather hours.
READINGS_A_TASK = 400_000


def join_demand_weather(
    demand: DataFrame, weather: DataFrame, subregions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Each series' hourly demand beside its weather point's weather for the same UTC hour.

    Series map to points through ``subregions.point_id``; series without a
    point drop. The join is on (point_id, period): many series can share one
    point, and adaptive execution splits a point that owns a large share of
    the demand rows. ``how="left"`` keeps demand hours without weather.
    """
    points = subregions.where(F.col("point_id").isNotNull()).select("subba", "point_id")
    d = demand.select("subba", "period", F.col("demand_mwh")).join(points, "subba", "inner")
    w = weather.select("point_id", "period", *MEASURES)
    return d.join(w, ["point_id", "period"], how).select("subba", "period", "demand_mwh", *MEASURES)


def demand_with_weather(readings: DataFrame, grids: DataFrame, subregions: DataFrame, how: str = "inner") -> DataFrame:
    """The rows of ``join_demand_weather`` for the staged tables, straight from raw readings and archive chunks.

    Both are dealt out by series together. That one shuffle serves the choice of the latest values, the
    join, and all series windows that follow. Chunks travel packed and are unpacked where they arrive, so
    no plan can take their hours for a small table and send them whole to every task. ``how="left"``
    keeps all demand hours, those of series without a point too.

    Packed chunks take far less room than their hours, so a number of tasks chosen by the size of the
    shuffle would give each more than it can hold. It follows from the number of readings instead.
    """
    parts = max(readings.sparkSession.sparkContext.defaultParallelism, math.ceil(readings.count() / READINGS_A_TASK))
    points = subregions.where(F.col("point_id").isNotNull()).select("subba", "point_id")
    records = readings.where(F.col("type") == DEMAND_TYPE).withColumnRenamed("period", "stamp")
    demand = records.join(F.broadcast(hour_stamps(readings)), "stamp").select(
        "subba", "period", F.struct("pulled_at", "pull_id").alias("version"), coerce_numeric("value").alias(LABEL)
    )
    chunks = grids.join(F.broadcast(points), "point_id").select("subba", "start_s", "end_s", "step_s", *MEASURES)
    dealt = demand.unionByName(chunks, allowMissingColumns=True).repartition(parts, "subba")
    places = F.when(F.col("version").isNotNull(), F.array(F.lit(0))).otherwise(chunk_places())
    hours = dealt.select("*", F.explode(places).alias("place")).select(
        "subba", F.coalesce("period", chunk_period("place")).alias("period"), "version", LABEL, "start_s", *chunk_values("place")
    )
    latest = hours.where(F.col("period").isNotNull() & F.col("subba").isNotNull()).groupBy("subba", "period").agg(
        F.max_by(LABEL, "version").alias(LABEL), F.count("version").alias("reports"),
        *(F.max_by(m, "start_s").alias(m) for m in MEASURES), F.count("start_s").alias("chunks"),
    )  # one by one, so that columns that aren't asked for are neither dealt out nor looked at
    return latest.where((F.col("reports") > 0) & (F.lit(how == "left") | (F.col("chunks") > 0))).select("subba", "period", LABEL, *MEASURES)


def calendar_table(periods: DataFrame, period_col: str = "period", tz: str = LOCAL_TZ) -> DataFrame:
    """Calendar features of each distinct period: local parts, weekend, holiday, encodings."""
    local_date = utc_to_local(period_col, tz).cast("date")
    out = calendar_parts(periods.select(period_col).distinct(), period_col, tz)
    out = out.withColumn("is_weekend", is_weekend("day_of_week"))
    out = holiday_flag(out.withColumn("__local_date", local_date), "__local_date").drop("__local_date")
    return cyclical_encoding(out)


def hour_stamps(readings: DataFrame) -> DataFrame:
    """Each distinct hour stamp of the demand feed with its ``period``; text that is no hour stamp is left out.

    Stamps are counted so that they are parsed after they are grouped: the optimizer would move a
    filter on the stamp alone, and the parsing with it, to every reading.
    """
    found = readings.groupBy(F.col("period").alias("stamp")).agg(F.count(F.lit(1)).alias("n"))
    parsed = F.when(F.col("n") > 0, parse_hour_stamp("stamp", strict=False))
    return found.select("stamp", parsed.alias("period")).where(F.col("period").isNotNull())


def hours_of_readings(readings: DataFrame) -> DataFrame:
    """Every hour from the first to the last of the demand feed, from the distinct stamps in one column of it."""
    return hours_spanned(hour_stamps(readings))


def hours_spanned(rows: DataFrame) -> DataFrame:
    """Every hour from the first to the last ``period``."""
    span = rows.agg(F.min("period").alias("first"), F.max("period").alias("last")).where(F.col("first").isNotNull())
    return span.select(F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("period"))


def add_calendar_features(
    df: DataFrame, period_col: str = "period", tz: str = LOCAL_TZ, hours: DataFrame | None = None
) -> DataFrame:
    """hour, day_of_week (Monday 0), month, is_weekend, is_holiday and cyclical encodings.

    Time-zone rules are looked up once per distinct hour rather than once per
    series and hour: the calendar of the distinct periods is built and
    broadcast back. Its size is bounded by the hours in the time span (8,760
    a year), whatever the number of series. ``hours`` may name the hours that
    ``df`` can hold, which saves computing ``df`` a second time for them.
    """
    return df.join(F.broadcast(calendar_table(df if hours is None else hours, period_col, tz)), period_col, "left")


def add_weather_features(df: DataFrame) -> DataFrame:
    """did_rain, did_snow, heating and cooling degree hours."""
    return degree_hours(precipitation_flags(df))


def add_demand_features(
    df: DataFrame,
    keys: Sequence[str] = ("subba",),
    demand_col: str = LABEL,
    period_col: str = "period",
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
    gap: int = 1,
) -> DataFrame:
    """Row-counted lags and complete-window trailing means within each series."""
    out = lag_features(df, keys, demand_col, period_col, lags, by="rows")
    return rolling_means(out, keys, demand_col, period_col, windows, gap)


def build_features(
    joined: DataFrame,
    keys: Sequence[str] = ("subba",),
    period_col: str = "period",
    demand_col: str = LABEL,
    tz: str = LOCAL_TZ,
    gap: int = 1,
    hours: DataFrame | None = None,
    by_month: bool = False,
) -> DataFrame:
    """All 22 model inputs on the joined table, in request order, without writing.

    ``by_month`` deals the rows out by month for a partitioned write. That comes before the inputs that
    follow from a row's hour and weather, so half of the columns needn't travel.
    """
    out = joined.transform(add_demand_features, keys=keys, demand_col=demand_col, period_col=period_col, gap=gap)
    if by_month:
        out = out.withColumn("period_month", month_of(period_col)).hint("rebalance", F.col("period_month"))
    out = out.transform(add_calendar_features, period_col=period_col, tz=tz, hours=hours).transform(add_weather_features)
    return out.select(*keys, period_col, demand_col, *FEATURES)


def features_from_tables(spark: SparkSession, root: str, by_month: bool = False) -> DataFrame:
    """The feature rows derived from the stored tables, as one lazy plan."""
    readings = read_table(spark, root, "load_readings")
    joined = demand_with_weather(readings, read_table(spark, root, "weather_grids"), read_table(spark, root, "subregions"))
    return build_features(joined, hours=hours_of_readings(readings), by_month=by_month)


def drop_warmup(features: DataFrame, required: Sequence[str] = ("lag_168h", "rolling_168h_mean")) -> DataFrame:
    """Drop rows lacking a week of history; other NULLs stay."""
    return features.dropna(subset=list(required))


def warmup_report(features: DataFrame, keys: Sequence[str] = ("subba",)) -> DataFrame:
    """Rows each series loses to the warm-up drop (168 for a gap-free series)."""
    lacking = F.col("lag_168h").isNull() | F.col("rolling_168h_mean").isNull()
    return features.groupBy(*keys).agg(F.count_if(lacking).cast("bigint").alias("n_dropped"))


def select_features(
    features: DataFrame,
    columns: Sequence[str] = SIGNIFICANT_FEATURES,
    keys: Sequence[str] = ("subba", "period"),
    label_col: str = LABEL,
) -> DataFrame:
    """Label and an array of model inputs as doubles, in a fixed order.

    Booleans become 1.0 or 0.0, integers doubles; a NULL stays NULL in its slot.
    """
    arr = F.array(*[F.col(c).cast("double") for c in columns])
    return features.where(F.col(label_col).isNotNull()).select(
        *keys, F.col(label_col).alias("label"), arr.alias("features")
    )


def usable_rows(features: DataFrame, columns: Sequence[str] = FEATURES, label_col: str = LABEL) -> DataFrame:
    """Rows a model can learn from: no NULL among the inputs or the label."""
    return features.dropna(subset=[label_col, *columns])


def split_features(features: DataFrame, nested: bool = False) -> DataFrame:
    """Warm-up dropped rows with a chronological ``split`` column per series."""
    rows = drop_warmup(features)
    return nested_split(rows) if nested else chronological_split(rows)


FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("subba", T.StringType()),
        T.StructField("period", T.TimestampNTZType()),
        T.StructField(LABEL, T.DoubleType()),
        *[
            T.StructField(
                c,
                T.IntegerType()
                if c in ("hour", "day_of_week", "month")
                else T.BooleanType()
                if c in ("is_weekend", "is_holiday", "did_rain", "did_snow")
                else T.DoubleType(),
            )
            for c in FEATURES
        ],
        T.StructField("period_month", T.DateType()),
    ]
)


def write_feature_table(features: DataFrame, path: str, by_month: bool = False) -> DataFrame:
    """Write feature rows partitioned by ``period_month`` (first day of the UTC month).

    Of a table that exists, only months whose rows differ from the new ones are
    replaced; months without new rows stay. ``by_month`` says that the rows are dealt out by month
    already. Returns the table read back.
    """
    spark = features.sparkSession
    rows = features.withColumn("period_month", month_of("period"))
    if table_exists(spark, path):
        by_month = False  # what is kept for the comparison is read back in other parts
        rows = stored(rows, "new-features")
        # a row's hash tells versions apart, so months are compared without moving whole rows
        old, new = (
            df.groupBy("period_month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*FEATURE_TABLE_COLUMNS).cast("decimal(38,0)")).alias("rows"))
            for df in (read_typed(spark, path, FEATURE_TABLE_SCHEMA), rows)
        )
        changed = [row["period_month"] for row in new.exceptAll(old).collect()]
        rows = rows.where(F.col("period_month").isin(changed))
    write_partitions(rows, path, ["period_month"], clustered=by_month)
    return read_typed(spark, path, FEATURE_TABLE_SCHEMA)


def build_feature_table(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """The feature job: derive the 22 inputs per series and hour and write the feature table."""
    path = table_path or new_run_dir(spark, "features")
    return write_feature_table(features_from_tables(spark, root, by_month=True), path, by_month=True).select(*FEATURE_TABLE_COLUMNS)
