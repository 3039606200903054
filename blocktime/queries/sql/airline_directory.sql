-- uses: silver_build
SELECT airline_code, min(s.airline_name) AS airline_name, count(DISTINCT s.airline_name) AS name_count,
       count(*) AS flight_count
FROM silver_build s
WHERE airline_code IS NOT NULL AND s.airline_name IS NOT NULL
GROUP BY airline_code
