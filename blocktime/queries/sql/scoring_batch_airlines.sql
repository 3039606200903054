-- uses: tile_rows
SELECT prediction_timestamp, airline_name,
       (round(sum(pre_h) * 10000 / count(pre_h)) / 1000000)::DECIMAL(9, 6) AS avg_delay_prob_pre,
       (round(sum(in_h) * 10000 / count(in_h)) / 1000000)::DECIMAL(9, 6) AS avg_delay_prob_in,
       count(*) AS flight_count,
       (row_number() OVER (
           PARTITION BY prediction_timestamp ORDER BY avg_delay_prob_in DESC NULLS LAST, airline_name NULLS LAST
       ))::INT AS sort_order
FROM tile_rows
GROUP BY prediction_timestamp, airline_name
