-- uses: tile_rows
SELECT airline_name, risk_level, count(*) AS flight_count
FROM tile_rows
GROUP BY ALL
