"""Weather features: precipitation flags and degree hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.config import DEGREE_HOUR_BASE_F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing in the feeds; Spark treats NaN as a number larger than any other."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def positive_flag(c: Column | str) -> Column:
    """``x > 0``, false when x is NULL or NaN (in Spark ``NaN > 0`` is true)."""
    return F.coalesce(nan_to_null(c) > 0, F.lit(False))


def precipitation_flags(df: DataFrame, rain_col: str = "rain", snow_col: str = "snowfall") -> DataFrame:
    """Add ``did_rain`` and ``did_snow``; a missing measure gives false."""
    return df.withColumns({"did_rain": positive_flag(rain_col), "did_snow": positive_flag(snow_col)})


def degree_hours(
    df: DataFrame, temperature_col: str = "temperature_2m", base_f: float = DEGREE_HOUR_BASE_F
) -> DataFrame:
    """Add heating and cooling degree hours against ``base_f`` from Celsius.

    A missing temperature stays missing (``greatest(NULL, 0)`` would give 0).
    """
    t = nan_to_null(temperature_col)
    fahrenheit = t * 9 / 5 + 32
    return df.withColumns(
        {
            "heating_degree_hours": F.when(t.isNotNull(), F.greatest(F.lit(base_f) - fahrenheit, F.lit(0.0))),
            "cooling_degree_hours": F.when(t.isNotNull(), F.greatest(fahrenheit - F.lit(base_f), F.lit(0.0))),
        }
    )
