SELECT column_name, n_distinct, n_distinct = 1 AS is_constant FROM (
  SELECT 'period' AS column_name, count(DISTINCT period) AS n_distinct FROM load_readings
  UNION ALL SELECT 'respondent', count(DISTINCT respondent) FROM load_readings
  UNION ALL SELECT 'respondent_name', count(DISTINCT respondent_name) FROM load_readings
  UNION ALL SELECT 'subba', count(DISTINCT subba) FROM load_readings
  UNION ALL SELECT 'type', count(DISTINCT type) FROM load_readings
  UNION ALL SELECT 'type_name', count(DISTINCT type_name) FROM load_readings
  UNION ALL SELECT 'value', count(DISTINCT value) FROM load_readings
  UNION ALL SELECT 'value_units', count(DISTINCT value_units) FROM load_readings
  UNION ALL SELECT 'pull_id', count(DISTINCT pull_id) FROM load_readings
  UNION ALL SELECT 'pulled_at', count(DISTINCT pulled_at) FROM load_readings
)
