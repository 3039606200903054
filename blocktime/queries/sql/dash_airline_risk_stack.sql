-- uses: tile_rows
SELECT airline_name, risk_level, count(*) AS flight_count,
       (sum(count(*)) OVER (PARTITION BY airline_name))::BIGINT AS airline_total, risk_order
FROM tile_rows
GROUP BY airline_name, risk_level, risk_order
QUALIFY airline_total >= 3
