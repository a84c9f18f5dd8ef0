WITH d AS (__STAGED_DEMAND__)
SELECT subba, period, demand_mwh FROM d ORDER BY period, subba LIMIT 5
