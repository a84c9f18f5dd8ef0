WITH d AS (__STAGED_DEMAND__)
SELECT subba, period, CAST(row_number() OVER (PARTITION BY subba ORDER BY period) - 1 AS BIGINT) AS seq, demand_mwh FROM d
