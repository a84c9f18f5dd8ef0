SELECT pull_id, count(DISTINCT subba) AS n_subba, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM load_readings x WHERE x.pull_id = l.pull_id)) AS n_distinct_rows,
       max(strptime(period, '%Y-%m-%dT%H')) AS newest_period, min(pulled_at) AS pulled_at,
       date_diff('microsecond', max(strptime(period, '%Y-%m-%dT%H')), min(pulled_at)) / 60000000.0 AS delay_minutes
FROM load_readings l GROUP BY pull_id
