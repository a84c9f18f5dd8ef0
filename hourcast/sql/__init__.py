"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the stored tables registered as views under their own
names and is used by the tests to check the Spark jobs row for row. They are
specifications, not the implementation: the jobs never run them.
"""

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this folder, with the staged-demand subquery filled in."""
    staged = "\n".join(line for line in _read("staged_demand").splitlines() if not line.startswith("--"))
    return _read(name).replace("__STAGED_DEMAND__", staged)


# Which job each statement specifies.
ORACLES = {
    "value_counts": "record_type_counts",
    "expected_vs_other": "expected_type_share",
    "constant_columns": "constant_columns",
    "backfill_demand": "staged_demand",
    "series_coverage": "series_coverage",
    "area_hourly_load": "area_hourly_load",
    "hourly_gaps": "hourly_gaps",
    "daily_mean": "daily_mean",
    "lag_features": "demand_lags",
    "rolling_means": "demand_rolling_means",
    "sort_by_time": "demand_in_order",
    "head": "demand_preview",
    "best_trial": "study_winners",
    "leaderboard": "run_leaderboard",
    "promote_champion": "promotion_decisions",
    "pull_latency": "pull_delays",
    "revision_report": "demand_revisions",
}
