WITH d AS (__STAGED_DEMAND__)
SELECT subba, period,
       lag(demand_mwh, 24) OVER w AS lag_24h, lag(demand_mwh, 48) OVER w AS lag_48h, lag(demand_mwh, 168) OVER w AS lag_168h
FROM d WINDOW w AS (PARTITION BY subba ORDER BY period)
