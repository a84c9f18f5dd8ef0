SELECT type_name, count(*) AS n FROM load_readings WHERE type_name IS NOT NULL GROUP BY type_name
