-- One demand value per (subba, period): the record of the latest (pulled_at, pull_id) wins.
WITH recs AS (
  SELECT subba, respondent,
         strptime(period, '%Y-%m-%dT%H') AS period,
         CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN CAST(value AS DOUBLE) END AS demand_mwh,
         pulled_at, pull_id
  FROM load_readings WHERE type = 'D'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subba, period ORDER BY pulled_at DESC, pull_id DESC) AS rn FROM recs
)
SELECT subba, respondent, period, demand_mwh, pulled_at FROM ranked WHERE rn = 1
