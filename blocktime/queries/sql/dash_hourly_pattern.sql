-- uses: tile_rows
SELECT hour(prediction_timestamp)::INT AS hour_of_day, count(*) AS prediction_count,
       (round(avg(in_h)) / 100)::DECIMAL(5, 2) AS avg_delay_prob
FROM tile_rows
GROUP BY ALL
