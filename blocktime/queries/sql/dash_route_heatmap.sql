-- uses: tile_rows
SELECT origin_airport_code, destination_airport_code, count(*) AS flight_count,
       (round(avg(in_h) / 10) / 10)::DECIMAL(4, 1) AS avg_delay_prob
FROM tile_rows
GROUP BY ALL
