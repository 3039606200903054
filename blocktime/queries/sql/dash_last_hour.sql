-- uses: tile_rows
SELECT (row_number() OVER (ORDER BY prediction_timestamp DESC, score_id))::INT AS sort_order, prediction_timestamp,
       airline_name, flight_number, route, pct AS delay_probability, risk_level
FROM tile_rows
WHERE prediction_timestamp >= TIMESTAMP '2024-08-15 17:00:00'
QUALIFY sort_order <= 50
