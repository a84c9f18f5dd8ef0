WITH r AS (SELECT DISTINCT ON (run_id) * FROM model_runs WHERE mape IS NOT NULL)
SELECT model_name, run_id, run_name, version, mape,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY mape, started_at, run_id) AS INTEGER) AS rank,
       row_number() OVER (PARTITION BY model_name ORDER BY mape, started_at, run_id) = 1 AS is_best
FROM r
