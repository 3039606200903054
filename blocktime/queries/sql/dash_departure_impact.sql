-- uses: tile_rows
SELECT CASE WHEN dep_delay <= 0 THEN 'On Time / Early' WHEN dep_delay <= 15 THEN '1-15 mins late'
            WHEN dep_delay <= 30 THEN '16-30 mins late' WHEN dep_delay <= 60 THEN '31-60 mins late'
            ELSE '60+ mins late' END AS departure_status,
       count(*) AS flight_count, (round(avg(in_h)) / 100)::DECIMAL(5, 2) AS avg_arrival_delay_prob,
       count(*) FILTER (risk_level = 'High') AS high_risk_arrivals,
       (row_number() OVER (ORDER BY min(dep_delay) NULLS FIRST))::INT AS sort_order
FROM tile_rows
GROUP BY departure_status
