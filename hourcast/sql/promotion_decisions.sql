WITH r AS (SELECT DISTINCT ON (run_id) * FROM model_runs WHERE mape IS NOT NULL),
best AS (
  SELECT model_name, version AS best_version, mape AS best_mape FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY mape, started_at, run_id) AS rn FROM r
  ) WHERE rn = 1
),
inc AS (SELECT DISTINCT ON (model_name) model_name, version AS incumbent_version, mape AS incumbent_mape
        FROM model_aliases WHERE alias = 'prod')
SELECT b.model_name, best_version, best_mape, incumbent_version, incumbent_mape,
       coalesce(best_mape < incumbent_mape, true) AS promoted,
       CASE WHEN coalesce(best_mape < incumbent_mape, true) THEN best_version ELSE incumbent_version END AS prod_version
FROM best b LEFT JOIN inc USING (model_name)
