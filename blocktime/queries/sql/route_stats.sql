-- uses: silver_build
SELECT origin_airport_code, destination_airport_code,
       round(sum(distance) * 10 / count(*)) / 10 AS avg_distance,
       round(sum(crs_elapsed_time) * 10 / count(*)) / 10 AS avg_elapsed_time,
       count(*) AS sample_size
FROM silver_build
WHERE origin_airport_code IS NOT NULL AND destination_airport_code IS NOT NULL
  AND NOT isnan(distance) AND NOT isnan(crs_elapsed_time)
GROUP BY ALL
