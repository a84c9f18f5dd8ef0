"""Exploration and data-quality jobs over the raw and staged demand records.

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEMAND_TYPE_NAME
from hourcast.functions.timezones import utc_to_local
from hourcast.operators import feed_quality, profile, series
from hourcast.plans.staging import staged_demand, typed_demand_records
from hourcast.session import stored
from hourcast.sources.tables import read_table


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_readings")


def record_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw records per record-type name, largest first."""
    return profile.value_counts(_readings(spark, root), "type_name")


def expected_type_share(spark: SparkSession, root: str, expected: str = DEMAND_TYPE_NAME) -> DataFrame:
    """Records of the expected type name against all other names."""
    return profile.expected_vs_other(_readings(spark, root), "type_name", expected)


def raw_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the raw records that never vary (the feed's echoed constants)."""
    return profile.constant_columns(_readings(spark, root))


def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape and per-column overview of the raw records, exact distinct counts."""
    return profile.profile(_readings(spark, root))


def raw_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same overview with distinct counts estimated by HyperLogLog++."""
    return profile.profile(_readings(spark, root), approx_distinct=True)


def demand_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Daily means of each series on UTC days, empty days kept as NULL."""
    return series.daily_mean(staged_demand(spark, root))


def demand_daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each series' peak daily mean beside its daily mean on each chart marker date."""
    daily = series.daily_mean(staged_demand(spark, root))
    return series.daily_peak_markers(daily, read_table(spark, root, "chart_markers"))


def demand_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Each series' demand as trend, weekly pattern in its area's local time, and remainder."""
    areas = read_table(spark, root, "balancing_areas").select("respondent", "timezone")
    demand = staged_demand(spark, root).join(F.broadcast(areas), "respondent")  # one row for each balancing area
    parts = series.decompose(demand, utc_to_local("period", F.col("timezone")))
    return parts.select("subba", "period", "demand_mwh", "trend", "seasonal", "remainder")


def demand_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing hours in each series."""
    return series.hourly_gaps(staged_demand(spark, root))


def demand_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Span, present, expected and unusable hours of each series."""
    return series.series_coverage(staged_demand(spark, root))


def area_load(spark: SparkSession, root: str) -> DataFrame:
    """Total demand per balancing area and hour."""
    return series.area_hourly_load(staged_demand(spark, root))


def demand_revisions(spark: SparkSession, root: str) -> DataFrame:
    """First and last reported value of each series and hour delivered by several pulls."""
    return feed_quality.revision_report(typed_demand_records(_readings(spark, root)))


def pull_delays(spark: SparkSession, root: str) -> DataFrame:
    """Newest hour, landing time and delay of every landed pull."""
    return feed_quality.pull_latency(_readings(spark, root))


def implausible_hours(spark: SparkSession, root: str) -> DataFrame:
    """Staged demand hours flagged as spikes, zeros, negatives or far from the series median."""
    return feed_quality.outlier_hours(stored(staged_demand(spark, root), "staged-demand"))


def eda_overview(spark: SparkSession, root: str) -> DataFrame:
    """The exploration report as one table of (section, name, value) rows.

    Sections: ``shape`` (rows and columns), ``record_types`` (counts per type
    name and the expected-versus-other split), ``constant_columns``,
    ``daily_mean`` (days, empty days, series) and ``peak`` (each series'
    peak daily mean and its means on the chart marker dates). Every section
    is computed by the operators above; only their results are combined.
    """
    readings = _readings(spark, root)
    shape = readings.agg(F.count(F.lit(1)).cast("double").alias("v")).select(
        F.lit("shape").alias("section"), F.lit("n_rows").alias("name"), F.col("v").alias("value"), F.lit(None).cast("string").alias("detail")
    ).unionByName(
        spark.range(1).select(
            F.lit("shape").alias("section"), F.lit("n_columns").alias("name"), F.lit(float(len(readings.columns))).alias("value"), F.lit(None).cast("string").alias("detail")
        )
    )
    types = profile.value_counts(readings, "type_name").select(
        F.lit("record_types").alias("section"), F.col("type_name").alias("name"), F.col("n").cast("double").alias("value"), F.lit(None).cast("string").alias("detail")
    )
    split = profile.expected_vs_other(readings, "type_name", DEMAND_TYPE_NAME).select(
        F.explode(
            F.array(
                F.struct(F.lit("expected").alias("name"), F.col("expected_count").cast("double").alias("value")),
                F.struct(F.lit("other").alias("name"), F.col("other_count").cast("double").alias("value")),
            )
        ).alias("e")
    ).select(F.lit("expected_vs_other").alias("section"), "e.name", "e.value", F.lit(None).cast("string").alias("detail"))
    constants = profile.constant_columns(readings).select(
        F.lit("constant_columns").alias("section"),
        F.col("column_name").alias("name"),
        F.col("n_distinct").cast("double").alias("value"),
        F.when(F.col("is_constant"), F.lit("constant")).otherwise(F.lit("varies")).alias("detail"),
    )
    daily = stored(series.daily_mean(staged_demand(spark, root)), "daily-means")
    daily_summary = daily.groupBy("subba").agg(
        F.count(F.lit(1)).cast("double").alias("n_days"), F.count_if(F.col("mean_mwh").isNull()).cast("double").alias("n_empty")
    ).select(
        F.lit("daily_mean").alias("section"),
        F.col("subba").alias("name"),
        F.col("n_days").alias("value"),
        F.concat(F.lit("empty days: "), F.col("n_empty").cast("bigint").cast("string")).alias("detail"),
    )
    peaks = series.daily_peak_markers(daily, read_table(spark, root, "chart_markers")).select(
        F.lit("peak").alias("section"),
        F.col("subba").alias("name"),
        F.col("day_mean_mwh").alias("value"),
        F.concat_ws(
            "; ",
            F.col("label"),
            F.concat(F.lit("peak "), F.col("peak_mwh").cast("string")),
        ).alias("detail"),
    )
    return shape.unionByName(types).unionByName(split).unionByName(constants).unionByName(daily_summary).unionByName(peaks)
