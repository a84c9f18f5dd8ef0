WITH d AS (__STAGED_DEMAND__), steps AS (
  SELECT subba, period AS p, lead(period) OVER (PARTITION BY subba ORDER BY period) AS q FROM d
)
SELECT subba, p + INTERVAL 1 HOUR AS gap_start, q - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', p, q) - 1 AS BIGINT) AS n_hours
FROM steps WHERE q > p + INTERVAL 1 HOUR
