WITH d AS (__STAGED_DEMAND__)
SELECT subba, min(period) AS first_period, max(period) AS last_period, count(*) AS n_present,
       CAST(date_diff('hour', min(period), max(period)) + 1 AS BIGINT) AS n_expected,
       count(*) FILTER (WHERE demand_mwh IS NULL) AS n_null
FROM d GROUP BY subba
