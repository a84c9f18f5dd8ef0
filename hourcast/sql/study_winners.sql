WITH t AS (SELECT DISTINCT ON (study_id, trial_id) * FROM tuning_trials),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY val_mape, trial_id) AS rn,
         count(*) OVER (PARTITION BY study_id) AS n_trials
  FROM t
)
SELECT study_id, model_name, family, trial_id, val_mape, params, n_trials
FROM ranked WHERE rn = 1 AND val_mape IS NOT NULL
