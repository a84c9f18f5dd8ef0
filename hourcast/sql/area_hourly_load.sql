WITH d AS (__STAGED_DEMAND__)
SELECT respondent, period, sum(demand_mwh) AS demand_mwh, count(subba) AS n_series,
       count(*) FILTER (WHERE demand_mwh IS NULL) AS n_missing
FROM d GROUP BY respondent, period
