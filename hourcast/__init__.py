"""hourcast: hourly load forecasting as Spark jobs.

Ingests overlapping, late-revised demand and weather feeds with idempotent
upserts, derives calendar, weather, lag and rolling features over many series
at once, fits and compares regression models on chronological splits, promotes
the best one and scores tables or streams with it.

Subpackages:

* ``sources``   - readers for landed feed pages, weather payloads, archive grids,
  CSV backfills and stored tables.
* ``functions`` - column expressions: hour stamps, numeric text, time zones,
  calendar parts, holidays, weather flags and degree hours.
* ``operators`` - DataFrame-to-DataFrame operators: deduplication, upserts,
  partitioned writes, windows, splits, profiles and data-quality reports.
* ``plans``     - the jobs that chain sources and operators over the stored tables.
* ``models``    - least squares, elastic net, trees, kernel SVR, tuning, metrics,
  runs, aliases and attribution.
* ``streaming`` - incremental ingestion and scoring with Structured Streaming.
"""

__version__ = "0.1.0"
