-- uses: tile_rows
SELECT count(*) AS total_flights, count(*) FILTER (risk_level = 'High') AS high_risk_flights,
       (round(avg(in_h)) / 100)::DECIMAL(5, 2) AS avg_delay_probability,
       count(DISTINCT airline_code) AS total_airlines, count(DISTINCT route) AS total_routes
FROM tile_rows
WHERE prediction_timestamp::DATE = DATE '2024-08-15'
