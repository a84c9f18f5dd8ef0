WITH recs AS (
  SELECT DISTINCT subba, strptime(period, '%Y-%m-%dT%H') AS period,
         CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN CAST(value AS DOUBLE) END AS v,
         pulled_at, pull_id
  FROM load_readings WHERE type = 'D'
)
SELECT subba, period, count(DISTINCT pull_id) AS n_pulls, count(DISTINCT v) AS n_values,
       arg_min_null(v, (pulled_at, pull_id)) AS first_value, arg_max_null(v, (pulled_at, pull_id)) AS last_value,
       arg_max_null(v, (pulled_at, pull_id)) - arg_min_null(v, (pulled_at, pull_id)) AS change
FROM recs GROUP BY subba, period HAVING count(DISTINCT pull_id) >= 2
