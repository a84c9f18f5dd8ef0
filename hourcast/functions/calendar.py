"""Calendar features in a local time zone, and the US federal holiday calendar.

Demand follows local habits (commute hours, weekends, holidays), so calendar
parts come from local wall-clock time, not UTC.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import LOCAL_TZ
from hourcast.functions.timezones import utc_to_local

# Fixed-date federal holidays as (month, day, first year observed or None).
FIXED_HOLIDAYS = [
    ("New Year's Day", 1, 1, None),
    ("Juneteenth National Independence Day", 6, 19, 2021),
    ("Independence Day", 7, 4, None),
    ("Veterans Day", 11, 11, None),
    ("Christmas Day", 12, 25, None),
]

# Floating federal holidays as (month, weekday, nth; -1 is the last, first year or None).
FLOATING_HOLIDAYS = [
    ("Martin Luther King Jr. Day", 1, "MON", 3, 1986),
    ("Washington's Birthday", 2, "MON", 3, None),
    ("Memorial Day", 5, "MON", -1, None),
    ("Labor Day", 9, "MON", 1, None),
    ("Columbus Day", 10, "MON", 2, None),
    ("Thanksgiving", 11, "THU", 4, None),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(local: Column | str) -> Column:
    return F.hour(_col(local))


def day_of_week(local: Column | str) -> Column:
    """Weekday with Monday 0 and Sunday 6 (``dayofweek`` would give Sunday 1)."""
    return F.weekday(_col(local))


def month_of_year(local: Column | str) -> Column:
    return F.month(_col(local))


def is_weekend(day: Column | str) -> Column:
    """Saturday or Sunday, from a Monday-0 weekday."""
    return _col(day).isin(5, 6)


def cyclical(value: Column | str, period: float) -> tuple[Column, Column]:
    """(sin, cos) of ``2*pi*value/period``, so the ends of a cycle are neighbours."""
    angle = F.lit(2.0 * math.pi) * _col(value).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_parts(df: DataFrame, period_col: str = "period", tz: str = LOCAL_TZ) -> DataFrame:
    """Add local ``hour``, ``day_of_week`` (Monday 0) and ``month`` of a UTC period."""
    local = utc_to_local(period_col, tz)
    return df.withColumns(
        {
            "hour": hour_of_day(local),
            "day_of_week": day_of_week(local),
            "month": month_of_year(local),
        }
    )


def cyclical_encoding(df: DataFrame, hour_col: str = "hour", day_col: str = "day_of_week") -> DataFrame:
    """Add sine and cosine of hour (period 24) and weekday (period 7)."""
    hs, hc = cyclical(hour_col, 24)
    ds, dc = cyclical(day_col, 7)
    return df.withColumns(
        {"hour_sin": hs, "hour_cos": hc, "day_of_week_sin": ds, "day_of_week_cos": dc}
    )


def _holidays_of_year(year: Column) -> Column:
    """Dates of the US federal holidays of a year and their observed weekdays, with NULL for those not yet held.

    A fixed-date holiday on a Saturday is also observed on the Friday before,
    on a Sunday on the Monday after (so Dec 31 can observe the next New Year).
    """
    dates = []
    for _, month, day, since in FIXED_HOLIDAYS:
        d = F.make_date(year, F.lit(month), F.lit(day))
        observed = F.when(F.weekday(d) == 5, F.date_sub(d, 1)).when(F.weekday(d) == 6, F.date_add(d, 1))
        dates += [x if since is None else F.when(year >= since, x) for x in (d, observed)]
    for _, month, weekday, nth, since in FLOATING_HOLIDAYS:
        first = F.make_date(year, F.lit(month), F.lit(1))
        if nth > 0:
            d = F.date_add(F.next_day(F.date_sub(first, 1), weekday), 7 * (nth - 1))
        else:
            d = F.next_day(F.date_sub(F.last_day(first), 7), weekday)
        dates.append(d if since is None else F.when(year >= since, d))
    return F.array(*dates)


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """The holidays of the years named and their observed weekdays, one row per date."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    dates = years.select(F.explode(_holidays_of_year(F.col("year"))).alias("holiday_date"))
    return dates.where(F.col("holiday_date").isNotNull()).distinct()


def holiday_flag(df: DataFrame, date_col: str = "local_date", out_col: str = "is_holiday", calendar: DataFrame | None = None) -> DataFrame:
    """Add ``is_holiday``: the local date is a federal holiday, or in ``calendar`` if one is given.

    The federal rules are applied to the date's own year and the next, whose
    New Year may be observed in this one, so any date gets its flag.
    """
    if calendar is None:
        year = F.year(F.col(date_col))
        dates = F.array_compact(F.concat(_holidays_of_year(year), _holidays_of_year(year + 1)))
        return df.withColumn(out_col, F.coalesce(F.array_contains(dates, F.col(date_col)), F.lit(False)))
    cal = calendar.select(F.col(calendar.columns[0]).alias("__holiday_date")).distinct()
    joined = df.join(cal, F.col(date_col) == F.col("__holiday_date"), "left")
    return joined.withColumn(out_col, F.col("__holiday_date").isNotNull()).drop("__holiday_date")
