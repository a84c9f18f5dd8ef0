WITH d AS (__STAGED_DEMAND__), spine AS (
  SELECT subba, CAST(unnest(generate_series(min(CAST(period AS DATE)), max(CAST(period AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM d GROUP BY subba
), daily AS (
  SELECT subba, CAST(period AS DATE) AS day, avg(demand_mwh) AS mean_mwh, count(demand_mwh) AS n_hours FROM d GROUP BY ALL
)
SELECT s.subba, s.day, daily.mean_mwh, coalesce(daily.n_hours, 0) AS n_hours
FROM spine s LEFT JOIN daily USING (subba, day)
