"""Defaults shared across the package.

Column names, the local time zone, lags, windows and the degree-hour base are
arguments everywhere; these are only their default values.
"""

# Local zone in which calendar features are derived.
LOCAL_TZ = "America/New_York"

# Base temperature for heating and cooling degree hours, in Fahrenheit.
DEGREE_HOUR_BASE_F = 65.0

# Demand lags (rows) and trailing-mean windows (rows).
LAGS = (24, 48, 168)
ROLLING_WINDOWS = (24, 168)

# Demand records carry this record type; the expected type name in checks.
DEMAND_TYPE = "D"
DEMAND_TYPE_NAME = "Demand"

# Records per page of the demand feed.
PAGE_SIZE = 5000

# The 22 model inputs, in request order.
FEATURES = [
    "temperature_2m",
    "precipitation",
    "rain",
    "snowfall",
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "is_holiday",
    "hour_sin",
    "hour_cos",
    "day_of_week_sin",
    "day_of_week_cos",
    "did_rain",
    "did_snow",
    "heating_degree_hours",
    "cooling_degree_hours",
    "lag_24h",
    "lag_48h",
    "lag_168h",
    "rolling_24h_mean",
    "rolling_168h_mean",
]

# The subset kept after the significance test, in model order.
SIGNIFICANT_FEATURES = [
    "temperature_2m",
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "is_holiday",
    "hour_sin",
    "hour_cos",
    "day_of_week_sin",
    "day_of_week_cos",
    "did_rain",
    "heating_degree_hours",
    "cooling_degree_hours",
    "lag_24h",
    "lag_48h",
    "lag_168h",
    "rolling_24h_mean",
    "rolling_168h_mean",
]

INT_FEATURES = ["hour", "day_of_week", "month"]
BOOL_FEATURES = ["is_weekend", "is_holiday", "did_rain", "did_snow"]

LABEL = "demand_mwh"
