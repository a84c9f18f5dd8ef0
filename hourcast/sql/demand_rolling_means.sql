WITH d AS (__STAGED_DEMAND__)
SELECT subba, period,
       CASE WHEN count(demand_mwh) OVER w24 = 24 THEN avg(demand_mwh) OVER w24 END AS rolling_24h_mean,
       CASE WHEN count(demand_mwh) OVER w168 = 168 THEN avg(demand_mwh) OVER w168 END AS rolling_168h_mean
FROM d
WINDOW w24 AS (PARTITION BY subba ORDER BY period ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       w168 AS (PARTITION BY subba ORDER BY period ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
