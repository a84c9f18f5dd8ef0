SELECT count(*) FILTER (WHERE type_name = 'Demand') AS expected_count,
       count(*) FILTER (WHERE type_name IS NOT NULL AND type_name <> 'Demand') AS other_count
FROM load_readings
