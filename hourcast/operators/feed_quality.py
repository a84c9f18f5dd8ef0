"""Reports on the raw demand feed: revisions across pulls, pull latency, implausible hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.text import parse_hour_stamp


def revision_report(records: DataFrame, keys: Sequence[str] = ("subba", "period")) -> DataFrame:
    """How each (series, hour) delivered by two or more pulls was revised.

    ``records`` are typed demand records (value as ``demand_mwh``) with
    ``pull_id`` and ``pulled_at``. Rows repeated within a pull are copies and
    count once. first/last value come from the earliest/latest
    (pulled_at, pull_id). Rows are clustered by key once; both aggregations
    then run inside that partitioning without a second shuffle.
    """
    keys = list(keys)
    version = F.struct("pulled_at", "pull_id")
    per_pull = (
        records.repartition(*keys)
        .groupBy(*keys, "pull_id")
        .agg(F.first("demand_mwh").alias("v"), F.max("pulled_at").alias("pulled_at"))
    )
    out = per_pull.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pulls"),
        F.count_distinct("v").alias("n_values"),
        F.min_by("v", version).alias("first_value"),
        F.max_by("v", version).alias("last_value"),
    )
    return out.where(F.col("n_pulls") >= 2).select(
        *keys,
        "n_pulls",
        F.col("n_values").cast("bigint").alias("n_values"),
        "first_value",
        "last_value",
        (F.col("last_value") - F.col("first_value")).alias("change"),
    )


def pull_latency(readings: DataFrame) -> DataFrame:
    """Per pull: series, rows, distinct rows, newest hour, landing time and delay in minutes.

    Whole rows stay where they are: rows are told apart by 128 bits of hashes, and only those are
    dealt out. Each step is combined before its shuffle, so one very large pull does not land in
    a single task.
    """
    # a hash passes over NULL, so it also takes in which columns are NULL
    values = [*readings.columns, F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in readings.columns))]
    hashes = readings.select("pull_id", F.xxhash64(*values).alias("one"), F.xxhash64(F.lit("other"), *values).alias("other"))
    distinct_rows = hashes.distinct().groupBy("pull_id").agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    per_series = readings.groupBy("pull_id", "subba").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(parse_hour_stamp("period", strict=False)).alias("newest_period"),
        F.min("pulled_at").alias("pulled_at"),
    )
    per_pull = per_series.unionByName(distinct_rows, allowMissingColumns=True).groupBy("pull_id").agg(
        F.count("subba").alias("n_subba"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct_rows").alias("n_distinct_rows"),
        F.max("newest_period").alias("newest_period"),
        F.min("pulled_at").alias("pulled_at"),
    )
    return per_pull.select(
        "pull_id",
        F.col("n_subba").cast("bigint").alias("n_subba"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_distinct_rows").cast("bigint").alias("n_distinct_rows"),
        "newest_period",
        "pulled_at",
        (F.timestamp_diff("MICROSECOND", F.col("newest_period"), F.col("pulled_at")) / F.lit(60_000_000.0)).alias(
            "delay_minutes"
        ),
    )


def outlier_hours(
    df: DataFrame,
    keys: Sequence[str] = ("subba",),
    value_col: str = "demand_mwh",
    period_col: str = "period",
    spike_ratio: float = 3.0,
    robust_z: float = 10.0,
) -> DataFrame:
    """Hours whose demand is implausible for its series, with the reasons.

    Reasons: ``nonpositive`` (zero or negative load), ``spike`` (more than
    ``spike_ratio`` times both neighbouring hours, or less than either
    divided by it), and ``far_from_median`` (more than ``robust_z`` scaled
    median absolute deviations from the series' median). The median and MAD
    are per-series approximate percentiles, which aggregate partially and
    never gather a series into one task.
    """
    keys = list(keys)
    v = F.col(value_col)
    stats = df.groupBy(*keys).agg(F.percentile_approx(v, 0.5, 10000).alias("med"))
    with_med = df.join(stats, keys, "left")
    mad = with_med.groupBy(*keys).agg(
        F.percentile_approx(F.abs(v - F.col("med")), 0.5, 10000).alias("mad")
    )
    w = Window.partitionBy(*keys).orderBy(period_col)
    prev_v = F.lag(v).over(w)
    next_v = F.lead(v).over(w)
    scored = with_med.join(mad, keys, "left").select(
        *keys,
        period_col,
        value_col,
        "med",
        "mad",
        prev_v.alias("prev_v"),
        next_v.alias("next_v"),
    )
    least, most = F.least("prev_v", "next_v"), F.greatest("prev_v", "next_v")
    both = F.col("prev_v").isNotNull() & F.col("next_v").isNotNull() & (most > 0)
    spike = both & ((v > spike_ratio * most) | ((v > 0) & (v * spike_ratio < least)))
    far = (F.col("mad") > 0) & (F.abs(v - F.col("med")) > robust_z * 1.4826 * F.col("mad"))
    reasons = F.array_compact(
        F.array(
            F.when(v <= 0, F.lit("nonpositive")),
            F.when(spike, F.lit("spike")),
            F.when(far, F.lit("far_from_median")),
        )
    )
    return (
        scored.select(*keys, period_col, value_col, "med", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
        .withColumnRenamed("med", "series_median")
    )
