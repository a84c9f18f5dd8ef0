"""Per-series summaries of the staged hourly demand: resampling, gaps, coverage, totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.windows import hour_index


def _hour():
    return F.expr("INTERVAL 1 HOUR")


def daily_mean(
    df: DataFrame,
    keys: Sequence[str] = ("subba",),
    value_col: str = "demand_mwh",
    period_col: str = "period",
) -> DataFrame:
    """Daily means on UTC days, every day from each series' first to last date.

    A day without values keeps its row with ``mean_mwh`` NULL and ``n_hours``
    0: each day found also stands for the empty days up to the next one.
    """
    keys = list(keys)
    found = df.groupBy(*keys, F.to_date(F.col(period_col)).alias("first")).agg(
        F.avg(value_col).alias("mean_mwh"), F.count(value_col).alias("n_hours")
    )
    following = F.lead("first").over(Window.partitionBy(*keys).orderBy("first"))
    last = F.coalesce(F.date_sub(following, 1), F.col("first"))
    days = found.withColumn("last", last).withColumn("day", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))))
    own = F.col("day") == F.col("first")
    return days.select(
        *keys, "day", F.when(own, F.col("mean_mwh")).alias("mean_mwh"), F.when(own, F.col("n_hours")).otherwise(F.lit(0).cast("bigint")).alias("n_hours")
    )


def daily_peak_markers(daily: DataFrame, markers: DataFrame, keys: Sequence[str] = ("subba",)) -> DataFrame:
    """Each series' highest daily mean beside its daily mean on every marked date.

    The marker table is a handful of labelled dates; it enters as a scalar
    subquery (one small array evaluated once), so one aggregation keeps the
    peak and the marked days of each series, and no tables are joined.
    """
    keys = list(keys)
    marker_list = markers.select(
        F.array_sort(F.collect_list(F.struct(F.col("marker_date"), F.col("label"))))
    ).scalar()
    marked = daily.withColumn("markers", marker_list)
    is_marked = F.exists("markers", lambda m: m["marker_date"] == F.col("day"))
    series = marked.withColumn("is_marked", is_marked).groupBy(*keys).agg(
        F.max("mean_mwh").alias("peak_mwh"),
        F.collect_list(F.when(F.col("is_marked"), F.struct("day", "mean_mwh"))).alias("days"),
    )
    each = series.withColumn("m", F.explode(marker_list))
    own = F.filter("days", lambda d: d["day"] == F.col("m.marker_date"))
    return each.select(
        *keys, F.col("m.marker_date").alias("marker_date"), F.col("m.label").alias("label"), F.try_element_at(own, F.lit(1))["mean_mwh"].alias("day_mean_mwh"), "peak_mwh"
    )


def decompose(
    df: DataFrame,
    local_time: Column,
    keys: Sequence[str] = ("subba",),
    value_col: str = "demand_mwh",
    period_col: str = "period",
) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``remainder``, which sum to the value.

    The trend is the mean over the week around an hour (84 hours back, 83 ahead), passing
    over missing hours, and NULL where the series doesn't span that week. The seasonal part is the mean
    distance from the trend at the same weekday and hour of ``local_time``. Both windows lie
    within a series, so one exchange serves them.
    """
    keys, hour = list(keys), hour_index(period_col)
    series, week = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy(hour).rangeBetween(-84, 83)
    inside = (hour - 84 >= F.min(hour).over(series)) & (hour + 83 <= F.max(hour).over(series))
    rows = df.withColumn("trend", F.when(inside, F.avg(value_col).over(week)))
    alike = Window.partitionBy(*keys, F.weekday(local_time), F.hour(local_time))
    rows = rows.withColumn("seasonal", F.avg(F.col(value_col) - F.col("trend")).over(alike))
    return rows.withColumn("remainder", F.col(value_col) - F.col("trend") - F.col("seasonal"))


def hourly_gaps(df: DataFrame, keys: Sequence[str] = ("subba",), period_col: str = "period") -> DataFrame:
    """Runs of missing hours between each series' first and last hour.

    A row with a NULL value is present, not missing. Each pair of consecutive
    present hours more than one hour apart bounds one maximal run.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period_col)
    nxt = F.lead(period_col).over(w)
    steps = df.select(*keys, F.col(period_col).alias("p"), nxt.alias("q"))
    return steps.where(F.col("q") > F.col("p") + _hour()).select(
        *keys,
        (F.col("p") + _hour()).alias("gap_start"),
        (F.col("q") - _hour()).alias("gap_end"),
        (F.timestamp_diff("HOUR", F.col("p"), F.col("q")) - 1).cast("bigint").alias("n_hours"),
    )


def series_coverage(
    df: DataFrame, keys: Sequence[str] = ("subba",), value_col: str = "demand_mwh", period_col: str = "period"
) -> DataFrame:
    """Per series: span, hours present, hours expected over the span, hours with NULL values."""
    keys = list(keys)
    return (
        df.groupBy(*keys)
        .agg(
            F.min(period_col).alias("first_period"),
            F.max(period_col).alias("last_period"),
            F.count(F.lit(1)).alias("n_present"),
            F.count_if(F.col(value_col).isNull()).alias("n_null"),
        )
        .select(
            *keys,
            "first_period",
            "last_period",
            "n_present",
            (F.timestamp_diff("HOUR", F.col("first_period"), F.col("last_period")) + 1).cast("bigint").alias("n_expected"),
            F.col("n_null").cast("bigint").alias("n_null"),
        )
    )


def area_hourly_load(
    df: DataFrame,
    area_col: str = "respondent",
    series_col: str = "subba",
    value_col: str = "demand_mwh",
    period_col: str = "period",
) -> DataFrame:
    """Total demand per area and hour, with series reporting and series missing a value.

    Partial sums are formed before the shuffle, so an area owning many series
    sends one row per hour and task rather than one per series.
    """
    v = F.col(value_col)
    return df.groupBy(area_col, period_col).agg(
        F.sum(v).alias(value_col),
        F.count(F.col(series_col)).alias("n_series"),
        F.count_if(v.isNull()).cast("bigint").alias("n_missing"),
    )
