-- uses: tile_rows
SELECT airline_name, count(*) AS total_flights,
       (round(avg(pre_h)) / 100)::DECIMAL(5, 2) AS avg_pre_delay_prob,
       (round(avg(in_h)) / 100)::DECIMAL(5, 2) AS avg_in_delay_prob,
       count(*) FILTER (risk_level = 'High') AS high_risk_count,
       (round(1000 * high_risk_count / total_flights) / 10)::DECIMAL(4, 1) AS high_risk_pct,
       (row_number() OVER (ORDER BY round(avg(in_h)) DESC NULLS LAST, airline_name NULLS LAST))::INT AS sort_order
FROM tile_rows
GROUP BY airline_name
HAVING count(*) >= 3
