"""Ordered operators over each series: lags, trailing means, numbering, splits.

Every operator partitions by the series keys and orders by the period, so a
chain of them shares one exchange and one sort. Scale comes from the number of
series; one hourly series holds 8,760 rows a year, so a whole series fits one
task. ``keys=[]`` treats the table as one series, which may be of any length: it is
worked on in stretches, each with the rows before it that its own look back to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.config import LAGS, ROLLING_WINDOWS
from hourcast.session import stored

#: Rows or hours of a whole-table series that one task works on at a time.
STRETCH = 100_000


def _epoch():
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def series_window(keys: Sequence[str], period_col: str = "period"):
    return Window.partitionBy(*keys).orderBy(period_col)


def hour_index(period_col: str = "period") -> Column:
    """Whole hours since the epoch of a naive UTC stamp, independent of the session zone."""
    return F.timestamp_diff("HOUR", _epoch(), F.col(period_col))


def in_stretches(df: DataFrame, place_col: str, reach: int, operator: Callable[[DataFrame, list[str]], DataFrame], length: int = STRETCH) -> DataFrame:
    """Apply an operator to a table that is one long series, spread over many tasks.

    ``place_col`` numbers the rows in order. ``operator`` gets rows and their keys, and may look up to
    ``reach`` places back: each stretch of ``length`` places also holds the ``reach`` places before it,
    whose own results come from the stretch they belong to.
    """
    place = F.col(place_col)
    own = F.floor(place / F.lit(length))
    held = df.withColumn("__stretch", F.explode_outer(F.sequence(own, F.floor((place + F.lit(reach)) / F.lit(length)))))
    return operator(held, ["__stretch"]).where(F.col("__stretch").eqNullSafe(own)).drop("__stretch")


def lag_features(
    df: DataFrame,
    keys: Sequence[str] = ("subba",),
    value_col: str = "demand_mwh",
    period_col: str = "period",
    lags: Sequence[int] = LAGS,
    by: str = "rows",
) -> DataFrame:
    """Add ``lag_{k}h`` = value k positions (``by="rows"``) or k hours (``by="time"``) earlier.

    Counting rows reproduces a positional shift: after a missing hour the lag
    is older than its name. Counting time looks up exactly k hours back with a
    single-point range frame, NULL when that hour is absent.
    """
    if not keys and by in ("rows", "time"):
        placed = sort_by_time(df, keys, period_col, "__place") if by == "rows" else df.withColumn("__place", hour_index(period_col))
        order = "__place" if by == "rows" else period_col
        found = in_stretches(placed, "__place", max(lags), lambda part, own: lag_features(part, own, value_col, order, lags, by))
        return found.drop("__place")
    if by == "rows":
        w = series_window(keys, period_col)
        return df.withColumns({f"lag_{k}h": F.lag(value_col, k).over(w) for k in lags})
    if by == "time":
        w = Window.partitionBy(*keys).orderBy(hour_index(period_col))
        return df.withColumns(
            {f"lag_{k}h": F.max(value_col).over(w.rangeBetween(-k, -k)) for k in lags}
        )
    raise ValueError(f"by must be 'rows' or 'time', not {by!r}")


def rolling_means(
    df: DataFrame,
    keys: Sequence[str] = ("subba",),
    value_col: str = "demand_mwh",
    period_col: str = "period",
    windows: Sequence[int] = ROLLING_WINDOWS,
    gap: int = 1,
) -> DataFrame:
    """Add ``rolling_{n}h_mean``: mean of the n rows ending ``gap`` rows before each row.

    The mean is NULL unless the window is complete and holds no NULL, as a
    positional rolling mean over a shifted series gives. ``gap=1`` uses demand
    up to the previous hour; ``gap=24`` only what is known a day ahead.

    Sums of a few rows are put together to longer ones, of lengths that divide the windows if any do, so a row costs
    a few additions rather than one for each row of its window. A NULL or a missing row makes its sums NULL.
    """
    if not keys:
        placed = sort_by_time(df, keys, period_col, "__place")
        reach = max(windows) + gap - 1
        return in_stretches(placed, "__place", reach, lambda part, own: rolling_means(part, own, value_col, "__place", windows, gap)).drop("__place")
    w = series_window(keys, period_col)
    value = F.col(value_col)
    parts, length = {1: value if df.schema[value_col].dataType == T.DoubleType() else value.cast("double")}, 1
    while length * 8 <= max(windows):
        fitting = (k for k in range(2, 7) if all(n % (k * length) == 0 for n in windows if n >= k * length))
        times = max(fitting, default=6)
        longer = f"__sum_{length * times}"
        df = df.withColumn(longer, _added([parts[length], *(F.lag(parts[length], k * length).over(w) for k in range(1, times))]))
        length *= times
        parts[length] = F.col(longer)
    means = {}
    for n in windows:
        terms, age = [], gap
        for length in sorted(parts, reverse=True):
            while n - (age - gap) >= length:
                terms.append(F.lag(parts[length], age).over(w))
                age += length
        means[f"rolling_{n}h_mean"] = _added(terms) / n
    return df.withColumns(means).drop(*(f"__sum_{length}" for length in parts))


def _added(terms: Sequence[Column]) -> Column:
    return reduce(Column.__add__, terms)


def sort_by_time(
    df: DataFrame, keys: Sequence[str] = ("subba",), period_col: str = "period", seq_col: str = "seq"
) -> DataFrame:
    """Number each series' rows from 0 in period order."""
    if not keys:
        numbered = running_totals(df.withColumn(seq_col, F.lit(1).cast("bigint")), keys, period_col, [seq_col])
        return numbered.withColumn(seq_col, F.col(seq_col) - 1)
    return df.withColumn(seq_col, (F.row_number().over(series_window(keys, period_col)) - 1).cast("bigint"))


def _placed(df: DataFrame, keys: Sequence[str], period_col: str) -> tuple[DataFrame, Column, Column]:
    """The rows, each one's place in its series, from 1, and the length of the series."""
    if not keys:
        rows = sort_by_time(df, keys, period_col, "__place")
        return rows, F.col("__place") + 1, rows.agg(F.count(F.lit(1))).scalar()
    return df, F.row_number().over(series_window(keys, period_col)), F.count(F.lit(1)).over(Window.partitionBy(*keys))


def chronological_split(
    df: DataFrame,
    keys: Sequence[str] = ("subba",),
    period_col: str = "period",
    train_fraction: float = 0.8,
    split_col: str = "split",
) -> DataFrame:
    """Label the first ``floor(n * train_fraction)`` rows of each series 'train', the rest 'test'."""
    rows, pos, n = _placed(df, keys, period_col)
    cut = F.floor(n * F.lit(train_fraction))
    return rows.withColumn(split_col, F.when(pos <= cut, F.lit("train")).otherwise(F.lit("test"))).drop("__place")


def shared_split(df: DataFrame, period_col: str = "period", train_fraction: float = 0.8, split_col: str = "split") -> DataFrame:
    """Label rows by one cut for all series: the first ``floor(n * train_fraction)`` of the n distinct hours are 'train'.

    No series is then trained on hours after those that another is tested on. The distinct hours
    are held as one array, whose length follows the time span (8,760 a year) and not the rows.
    """
    hours = df.agg(F.array_sort(F.collect_set(period_col)).alias("hours"))
    last = hours.select(F.get("hours", F.floor(F.size("hours") * F.lit(train_fraction)).cast("int") - 1)).scalar()
    return df.withColumn(split_col, F.when(F.col(period_col) <= last, F.lit("train")).otherwise(F.lit("test")))


def nested_split(
    df: DataFrame,
    keys: Sequence[str] = ("subba",),
    period_col: str = "period",
    train_fraction: float = 0.8,
    tune_fraction: float = 0.8,
    split_col: str = "split",
) -> DataFrame:
    """Label rows 'tune_train', 'tune_val' and 'test' by position in each series.

    With n rows, t = floor(n * train_fraction) and v = floor(t * tune_fraction):
    positions 1..v are 'tune_train', v+1..t 'tune_val', the rest 'test'.
    """
    rows, pos, n = _placed(df, keys, period_col)
    t = F.floor(n * F.lit(train_fraction))
    v = F.floor(t * F.lit(tune_fraction))
    return rows.withColumn(
        split_col,
        F.when(pos <= v, F.lit("tune_train")).when(pos <= t, F.lit("tune_val")).otherwise(F.lit("test")),
    ).drop("__place")


def split_sizes(df: DataFrame, keys: Sequence[str] = ("subba",), split_col: str = "split") -> DataFrame:
    """Per series: train, test, tune-train and tune-validation row counts of a nested split."""
    s = F.col(split_col)
    return df.groupBy(*keys).agg(
        F.count_if(s.isin("tune_train", "tune_val")).alias("n_train"),
        F.count_if(s == "test").alias("n_test"),
        F.count_if(s == "tune_train").alias("n_tune_train"),
        F.count_if(s == "tune_val").alias("n_tune_val"),
    )


def running_totals(df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` by its sum up to the row, by ``order_col`` within ``keys``.

    A group may be larger than a task holds: rows are dealt out by ranges of key and order, summed
    within each range, and raised by the totals of the group's earlier ranges. ``order_col`` must
    be unique within a group.
    """
    keys, ranged = list(keys), df.repartitionByRange(*keys, order_col).withColumn("__range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")  # the ranges are drawn from a sample, so they are kept for both passes
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*keys, "__range").agg(*(F.sum(c).alias(f"__{c}") for c in columns))
    sums = sums.withColumns({f"__{c}": F.coalesce(F.sum(f"__{c}").over(earlier), F.lit(0)) for c in columns})
    so_far = Window.partitionBy(*keys, "__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.withColumns({c: F.sum(c).over(so_far) for c in columns}).join(sums, [*keys, "__range"])
    return totals.withColumns({c: F.col(c) + F.col(f"__{c}") for c in columns}).select(df.columns)
