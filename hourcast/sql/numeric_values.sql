SELECT value AS value_text,
       CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN CAST(value AS DOUBLE) END AS value_num
FROM (SELECT DISTINCT value FROM load_readings)
