-- uses: tile_rows
SELECT flight_date, count(*) AS total_flights, (round(avg(in_h)) / 100)::DECIMAL(5, 2) AS avg_delay_prob,
       count(*) FILTER (risk_level = 'High') AS high_risk_flights
FROM tile_rows
WHERE flight_date >= DATE '2024-07-16'
GROUP BY ALL
