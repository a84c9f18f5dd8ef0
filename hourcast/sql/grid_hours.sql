WITH g AS (SELECT DISTINCT ON (point_id, start_s) * FROM weather_grids),
x AS (
  SELECT point_id, start_s, step_s, i, temperature_2m, precipitation, rain, snowfall
  FROM g, range(CAST((end_s - start_s) / step_s AS BIGINT)) r(i)
)
SELECT point_id, start_s, make_timestamp((start_s + i * step_s) * 1000000) AS period,
       CASE WHEN isnan(temperature_2m[i + 1]) THEN NULL ELSE temperature_2m[i + 1] END AS temperature_2m,
       CASE WHEN isnan(precipitation[i + 1]) THEN NULL ELSE precipitation[i + 1] END AS precipitation,
       CASE WHEN isnan(rain[i + 1]) THEN NULL ELSE rain[i + 1] END AS rain,
       CASE WHEN isnan(snowfall[i + 1]) THEN NULL ELSE snowfall[i + 1] END AS snowfall
FROM x
