"""Jobs that expose single feature steps and feature-table reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import FEATURES, LABEL, LOCAL_TZ
from hourcast.functions.calendar import calendar_parts, cyclical_encoding, holiday_flag, is_weekend
from hourcast.functions.timezones import utc_to_local
from hourcast.functions.weather import degree_hours, precipitation_flags
from hourcast.models.metrics import regression_metrics
from hourcast.operators import windows
from hourcast.plans import features as feat
from hourcast.plans.staging import staged_demand, staged_weather
from hourcast.session import new_run_dir, stored
from hourcast.sources.tables import read_table


def _periods(spark: SparkSession, root: str) -> DataFrame:
    return staged_demand(spark, root).select("period").distinct()


def local_calendar_parts(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Local hour, weekday (Monday 0) and month of every distinct demand hour."""
    return calendar_parts(_periods(spark, root), "period", tz)


def local_weekend_flags(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Whether each distinct demand hour falls on a local Saturday or Sunday."""
    parts = calendar_parts(_periods(spark, root), "period", tz)
    return parts.select("period", is_weekend("day_of_week").alias("is_weekend"))


def local_cyclical_encoding(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Sine and cosine of local hour and weekday for every distinct demand hour."""
    parts = calendar_parts(_periods(spark, root), "period", tz)
    return cyclical_encoding(parts).select("period", "hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos")


def local_holiday_flags(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each distinct local date of the raw records and whether it is a federal holiday."""
    from hourcast.functions.text import parse_hour_stamp

    dates = (
        read_table(spark, root, "load_readings")
        .select("period")
        .distinct()
        .select(utc_to_local(parse_hour_stamp("period", strict=False), tz).cast("date").alias("local_date"))
        .where(F.col("local_date").isNotNull())
        .distinct()
    )
    return holiday_flag(dates, "local_date")


def weather_precipitation_flags(spark: SparkSession, root: str) -> DataFrame:
    """Rain and snow flags for every staged weather hour."""
    return precipitation_flags(staged_weather(spark, root)).select("point_id", "period", "did_rain", "did_snow")


def weather_degree_hours(spark: SparkSession, root: str) -> DataFrame:
    """Heating and cooling degree hours for every staged weather hour."""
    return degree_hours(staged_weather(spark, root)).select(
        "point_id", "period", "heating_degree_hours", "cooling_degree_hours"
    )


def demand_lags(spark: SparkSession, root: str) -> DataFrame:
    """Row-counted demand lags of each series."""
    out = windows.lag_features(staged_demand(spark, root), by="rows")
    return out.select("subba", "period", "lag_24h", "lag_48h", "lag_168h")


def demand_lags_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Demand exactly 24, 48 and 168 hours earlier in each series."""
    out = windows.lag_features(staged_demand(spark, root), by="time")
    return out.select("subba", "period", "lag_24h", "lag_48h", "lag_168h")


def demand_rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """Complete-window trailing means of the previous 24 and 168 rows."""
    out = windows.rolling_means(staged_demand(spark, root))
    return out.select("subba", "period", "rolling_24h_mean", "rolling_168h_mean")


def demand_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Each series' hours numbered from 0 in time order."""
    return windows.sort_by_time(staged_demand(spark, root)).select("subba", "period", "seq", "demand_mwh")


def demand_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` staged demand rows by (period, subba)."""
    return staged_demand(spark, root).select("subba", "period", "demand_mwh").orderBy("period", "subba").limit(n)


def joined_demand_weather(spark: SparkSession, root: str) -> DataFrame:
    """Staged demand joined to staged weather through each series' point."""
    return feat.join_demand_weather(
        staged_demand(spark, root), staged_weather(spark, root), read_table(spark, root, "subregions")
    )


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """A few columns of the 22 features computed without writing, for inspection."""
    return feat.features_from_tables(spark, root).select(
        "subba", "period", LABEL, "hour", "is_holiday", "heating_degree_hours", "lag_24h", "rolling_168h_mean"
    )


def warm_rows(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Feature rows with a week of history (subba, period, demand).

    The rows each series loses to the warm-up are written as a report table
    (``report_path``, a fresh folder by default).
    """
    rows = feat.features_from_tables(spark, root).select("subba", "period", LABEL, "lag_168h", "rolling_168h_mean")
    rows = stored(rows, "warmup-rows")
    feat.warmup_report(rows).write.mode("overwrite").parquet(report_path or new_run_dir(spark, "warmup-report"))
    return feat.drop_warmup(rows).select("subba", "period", LABEL)


def model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Label and the 18 significant inputs as an array, per series and hour."""
    return feat.select_features(feat.drop_warmup(feat.features_from_tables(spark, root)))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Chronological 80/20 split of each series' warm rows."""
    return feat.split_features(feat.features_from_tables(spark, root)).select("subba", "period", "split")


def tuning_split(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Nested chronological split: tune_train, tune_val and test.

    The train, test, tune-train and tune-validation sizes per series are
    written as a report table (``report_path``, a fresh folder by default).
    """
    split = stored(feat.split_features(feat.features_from_tables(spark, root), nested=True).select("subba", "period", "split"), "split-rows")
    windows.split_sizes(split).write.mode("overwrite").parquet(report_path or new_run_dir(spark, "split-sizes"))
    return split


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every model input with demand over warm rows of all series.

    One aggregation computes all 22 correlations; each is taken over the rows
    where both the input and demand are present, booleans as 1 and 0.
    """
    rows = feat.drop_warmup(feat.features_from_tables(spark, root))
    y = F.col(LABEL)
    aggs = []
    for i, name in enumerate(FEATURES):
        x = F.col(name).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xp, yp = F.when(both, x), F.when(both, y)
        aggs += [
            F.count(xp).alias(f"n{i}"),
            F.covar_pop(xp, yp).alias(f"c{i}"),
            F.stddev_pop(xp).alias(f"sx{i}"),
            F.stddev_pop(yp).alias(f"sy{i}"),
        ]
    row = rows.agg(*aggs)
    entries = []
    for i, name in enumerate(FEATURES):
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0)
        corr = F.when(ok, F.col(f"c{i}") / (F.col(f"sx{i}") * F.col(f"sy{i}")))
        entries.append(F.struct(F.lit(name).alias("feature"), F.col(f"n{i}").cast("bigint").alias("n_pairs"), corr.alias("correlation")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def persistence_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE, MAPE and R² per series of the same-hour-yesterday forecast (lag_24h)."""
    rows = feat.drop_warmup(feat.features_from_tables(spark, root))
    return regression_metrics(rows, LABEL, "lag_24h", ["subba"])


def written_features(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature rows partitioned by month and read them back (subba, period, month, demand)."""
    path = new_run_dir(spark, "features")
    out = feat.write_feature_table(feat.features_from_tables(spark, root, by_month=True), path, by_month=True)
    return out.select("subba", "period", "period_month", LABEL)
