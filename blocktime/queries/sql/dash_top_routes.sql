-- uses: tile_rows
SELECT (row_number() OVER (
           ORDER BY round(avg(in_h)) DESC NULLS LAST, origin_airport_code NULLS LAST, destination_airport_code NULLS LAST
       ))::INT AS sort_order,
       route, origin_airport_code, destination_airport_code, count(*) AS flight_count,
       (round(avg(pre_h)) / 100)::DECIMAL(5, 2) AS avg_pre_delay_prob,
       (round(avg(in_h)) / 100)::DECIMAL(5, 2) AS avg_in_delay_prob,
       round(sum(dep_delay) * 10 / count(dep_delay)) / 10 AS avg_departure_delay_mins
FROM tile_rows
GROUP BY route, origin_airport_code, destination_airport_code
HAVING count(*) >= 2
QUALIFY sort_order <= 20
